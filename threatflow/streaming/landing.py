"""Landing the message log once, without copies, for all other jobs to read.

Landed files can hold a record several times, and a copy can come long after the first.
Each batch is compared with the identities stored for its own days, so a copy adds nothing
however late it is, and no state has to be kept or to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threatflow.files import exists, rename
from threatflow.operators.profiles import utc_day
from threatflow.schema import ENVELOPE, ENVELOPE_COLUMNS, IDENTITY
from threatflow.session import stored, work_folder
from threatflow.sources.topic import TopicSource, landed_rows, read_topic_stream, row_place
from threatflow.streaming.runner import for_each_batch, snapshot_path

LANDED = T.StructType([*ENVELOPE.fields, T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())])


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """The clean log: envelope columns and `day`, the UTC date of the transport time."""
    return spark.read.schema(LANDED).parquet(out).select(*ENVELOPE_COLUMNS, "day")


def start_land_log(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep `out` a clean copy of the log: every topic of a landed folder, or one Kafka topic.

    A batch appears whole, as `out/batch_id=N`, and only once: a batch replayed after a
    stop is left alone if it had appeared.  So streams can read `out` while it grows, as
    ``TopicSource(path=out, clean=True)``.
    """
    stream = read_topic_stream(spark, source) if source.is_kafka else landed_rows(spark, source)
    place = F.lit(0).cast("long") if source.is_kafka else row_place()

    def land(batch: DataFrame, batch_id: int) -> None:
        target = snapshot_path(out, batch_id)
        session = batch.sparkSession
        if exists(session, target):
            return
        new = _unseen(batch, read_landed(session, out) if exists(session, out) else None)
        draft = work_folder(session, "landing")
        new.write.partitionBy("day").parquet(f"{draft}/batch")
        rename(session, f"{draft}/batch", target)

    return for_each_batch(stream.select(*ENVELOPE_COLUMNS, place.alias("place")), land, checkpoint, trigger)


def _unseen(batch: DataFrame, landed: DataFrame | None) -> DataFrame:
    """One row for each record of the batch that `landed` lacks, with its `day`.

    Only identities are compared.  The list of copies to leave out is written first, so Spark
    knows its size and can leave the values where they are.
    """
    rows = batch.withColumn("day", utc_day("timestamp"))
    found = rows.groupBy("day", *IDENTITY).agg(F.count(F.lit(1)).alias("copies"), F.min("place").alias("kept"))
    if landed is not None:
        days = [r["day"] for r in rows.select("day").distinct().collect()]  # one value a day
        seen = landed.where(F.col("day").isin(days)).select("day", *IDENTITY, F.lit(True).alias("seen"))
        found = found.join(seen, ["day", *IDENTITY], "left")
    else:
        found = found.withColumn("seen", F.lit(None).cast("boolean"))
    copied = stored(found.where("seen or copies > 1").select(*IDENTITY, "copies", "kept", "seen"), "landed-copies")
    wanted = F.col("copies").isNull() | (F.col("seen").isNull() & (F.col("kept") == F.col("place")))
    return rows.join(copied, IDENTITY, "left").where(wanted).select(*ENVELOPE_COLUMNS, "day")
