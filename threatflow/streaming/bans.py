"""The ban list, kept current while records arrive.

Records can come late, and a late one can start a ban earlier, move later bans or add to what a
ban blocked.  So each batch decides anew from its earliest record of an address on; bans that
began before stay as they are.  Only days from shortly before the batch's first record are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatflow.files import batch_folders
from threatflow.operators.bans import PLACE, BanRule, ban_records, ban_table, count_blocked, find_bans
from threatflow.operators.events import parse_events
from threatflow.session import stored
from threatflow.sources.topic import TopicSource, read_topic_stream
from threatflow.streaming.runner import for_each_batch, read_delta_table, snapshot_path

RECORDS = "ipaddress string, at long, partition int, offset long, high boolean, batch_id long, day date"
KEY = ["ipaddress", "at"]


def read_bans(spark: SparkSession, out: str, rule: BanRule = BanRule()) -> DataFrame:
    """The current ban list; ``compact_delta_table(spark, f"{out}/bans", KEY)`` shortens later reads."""
    return ban_table(read_delta_table(spark, f"{out}/bans", KEY).where(F.col("blocked_events").isNotNull()), rule)


def start_address_bans(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    rule: BanRule = BanRule(),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the ban list under `out`, for ``read_bans``.

    A batch writes its records and the bans it changed under its own number, and looks only at
    earlier batches beside itself.  So one that is replayed after a stop changes nothing.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("day").parquet(snapshot_path(f"{out}/records", batch_id))
        changes = _changed_bans(session, out, batch_id, rule)
        changes.write.mode("overwrite").parquet(snapshot_path(f"{out}/bans", batch_id))

    events = parse_events(read_topic_stream(spark, source), fields=["ipaddress", "score"], with_key=False)
    return for_each_batch(ban_records(events, rule), update, checkpoint, trigger)


def _changed_bans(spark: SparkSession, out: str, batch_id: int, rule: BanRule) -> DataFrame:
    """Bans that a batch adds, changes or withdraws (null `blocked_events`)."""
    known = spark.read.schema(RECORDS).parquet(f"{out}/records").where(F.col("batch_id") <= batch_id)
    new = known.where(F.col("batch_id") == batch_id)
    touched = stored(new.groupBy("ipaddress").agg(F.min("at").alias("since")), "banned-touched")
    back = max(rule.within, rule.length)
    # A day more, as the session's time zone may start days later than UTC.
    first = touched.agg(F.to_date(F.timestamp_micros(F.min("since") - back - 86_400_000_000))).first()[0]
    # An address may send a third of all records, but the touched ones are one row each.
    recent = known.where(F.col("day") >= F.lit(first)).join(touched, "ipaddress").where(F.col("at") >= F.col("since") - back)
    recent = stored(recent.select("ipaddress", *PLACE, "high"), "banned-recent")
    if not [n for n in batch_folders(spark, f"{out}/bans") if n < batch_id]:
        return count_blocked(recent, find_bans(recent, rule), rule)
    held = read_delta_table(spark, f"{out}/bans", KEY, batch_id - 1).where(F.col("blocked_events").isNotNull())
    held = stored(held.join(touched, "ipaddress"), "banned-held")
    before = held.where(F.col("at") < F.col("since"))
    free = before.groupBy("ipaddress").agg((F.max("at") + rule.length).alias("free_from"))
    found = find_bans(recent, rule, free)
    running = before.where(F.col("at") + rule.length > F.col("since")).select(*found.columns)
    withdrawn = held.where(F.col("at") >= F.col("since")).join(found.select(*KEY), KEY, "left_anti")
    counted = count_blocked(recent, running.union(found), rule)
    return counted.unionByName(withdrawn.select(*found.columns, F.lit(None).cast("long").alias("blocked_events")))
