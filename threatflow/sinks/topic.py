"""Publishing records to the topic: Kafka, or a landed Parquet folder.

On a landed folder the job numbers offsets itself, after the partition's
current end, the way a broker appends.  Each publish carries a batch id; the
batch's offsets (base and count) are reserved before any row is written, so later
batches number on after them, and re-running the same batch reuses them and appends
only the identities not yet present.

Kafka numbers offsets itself.  There, the topic's end is noted before a batch is sent,
and a re-run first looks at what was appended after that end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatflow.files import batch_folders, exists
from threatflow.operators.events import VALID, parse_events
from threatflow.operators.ordered import arrival_index
from threatflow.operators.publish import assemble_events, missing_requests, to_topic_records
from threatflow.schema import ENVELOPE_COLUMNS, IDENTITY, THREAT_KIND
from threatflow.sources.topic import TopicSource, kafka_options, offset_ranges, read_log, read_topic
from threatflow.streaming.runner import snapshot_path


def end_offset(spark: SparkSession, source: TopicSource, partition: int, at_least: int = 0) -> int:
    """One past the largest offset of a landed topic partition (0 when empty).

    Only offsets from `at_least` on are read: the filter reaches the Parquet
    scan, whose offset statistics skip older row groups.
    """
    if not exists(spark, source.path):
        return at_least
    log = read_log(spark, source).where(
        (F.col("topic") == source.topic) & (F.col("partition") == partition) & (F.col("offset") >= at_least)
    )
    last = log.agg(F.max("offset")).first()[0]
    return at_least if last is None else max(at_least, int(last) + 1)


def _ledger_floor(spark: SparkSession, ledger: str, partition: int) -> int:
    """One past the last offset this publisher reserved for the partition."""
    if not exists(spark, ledger):
        return 0
    rows = spark.read.parquet(ledger).where(F.col("partition") == partition).agg(F.max(F.col("base_offset") + F.col("records"))).first()[0]
    return 0 if rows is None else int(rows)


def without_held(records: DataFrame, held: DataFrame) -> DataFrame:
    """`key` and `value` of the records that `held` lacks.

    Of equal records, as many are left out as `held` has.
    """
    number = lambda name: F.count(F.lit(1)).cast("int").alias(name)
    asked = records.groupBy("key", "value").agg(number("asked"))
    there = held.groupBy(F.col("key").alias("held_key"), F.col("value").alias("held_value")).agg(number("held"))
    met = F.col("key").eqNullSafe(F.col("held_key")) & F.col("value").eqNullSafe(F.col("held_value"))
    missing = F.col("asked") - F.coalesce("held", F.lit(0))
    left = asked.join(there, met, "left").where(missing > 0)
    return left.select("key", "value", F.explode(F.sequence(F.lit(1), missing))).drop("col")


def _send(records: DataFrame, source: TopicSource) -> None:
    opts = {k: v for k, v in kafka_options(source, False).items() if k.startswith("kafka.")}
    records.select("key", "value").write.format("kafka").options(**opts).option("topic", source.topic).save()


def _unsent(spark: SparkSession, records: DataFrame, source: TopicSource, start: str) -> DataFrame:
    """The records that an earlier try of the batch did not send; `start` keeps the topic's end before it."""
    now = offset_ranges(spark, source)[source.topic]
    if not exists(spark, f"{start}/_SUCCESS"):
        ends = spark.createDataFrame([(p, end) for p, (_, end) in now.items()], "partition int, end long")
        ends.write.mode("overwrite").parquet(start)
        return records
    # One row for each partition of the topic.
    before = {r["partition"]: r["end"] for r in spark.read.parquet(start).collect()}
    since = {p: (max(first, before.get(p, first)), end) for p, (first, end) in now.items()}
    return without_held(records, read_log(spark, replace(source, ranges={source.topic: since})))


def publish_records(
    spark: SparkSession,
    records: DataFrame,
    source: TopicSource,
    batch_id: int,
    ledger: str,
    order: Sequence[str] = ("request_id",),
    partition: int = 0,
) -> int:
    """Append `records` (`key`, `value` and the `order` columns) to the topic.

    Kafka: the broker numbers offsets; the batch is noted in the ledger once it is
    sent, and not sent again after that.  If a run stopped before the note, the next one
    sends only what the topic lacks.  Landed folder: offsets continue after
    the partition's end in `order`; `ledger/batch_id=N` reserves the batch's
    offsets first, and a re-run of batch N appends only missing identities.
    Returns the number of rows appended, -1 for Kafka.
    """
    marker = snapshot_path(ledger, batch_id)
    noted = exists(spark, f"{marker}/_SUCCESS")

    def note(base: int, count: int) -> None:
        row = spark.createDataFrame([(partition, base, count)], "partition int, base_offset long, records long")
        row.write.mode("overwrite").parquet(marker)

    if source.is_kafka:
        if noted:
            return 0
        _send(_unsent(spark, records, source, snapshot_path(f"{ledger}-starts", batch_id)), source)
        note(0, 0)
        return -1
    if noted:
        base = spark.read.parquet(marker).first()["base_offset"]
    else:
        base = end_offset(spark, source, partition, _ledger_floor(spark, ledger, partition))
        note(base, records.count())
    numbered = arrival_index(records.select("key", "value", *order), list(order), name="_seq")
    rows = numbered.select(
        "key",
        "value",
        F.lit(source.topic).alias("topic"),
        F.lit(partition).cast("int").alias("partition"),
        (F.lit(base) + F.col("_seq")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    if exists(spark, source.path):
        present = read_log(spark, source).where(
            (F.col("topic") == source.topic) & (F.col("partition") == partition) & (F.col("offset") >= base)
        ).select(*IDENTITY)
        rows = rows.join(present, IDENTITY, "left_anti")
    # Fix the rows (and their append time) once, in the shared checkpoint
    # folder, so that counting and writing see the same rows.
    rows = rows.select(*ENVELOPE_COLUMNS).checkpoint(eager=True)
    count = rows.count()
    if count:
        rows.write.mode("append").parquet(source.path)
    return count


def publish_missing(spark: SparkSession, scored: DataFrame, source: TopicSource, ledger: str, key: str = THREAT_KIND) -> int:
    """Finish an interrupted publishing run: append the events of those scored requests that
    the landed topic does not hold yet.

    What a stopped run did append is found in the topic, so a re-run never repeats it.
    Returns the number of records appended.
    """
    held = parse_events(read_topic(spark, source, key), with_key=False, with_validity=True).where(VALID)
    missing = missing_requests(scored, held)
    records = to_topic_records(assemble_events(missing), key, source.topic, keep=("request_id",))
    return publish_records(spark, records, source, max(batch_folders(spark, ledger), default=-1) + 1, ledger)
