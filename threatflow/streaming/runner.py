"""Running and supervising streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threatflow.files import batch_folders


def with_trigger(writer, trigger: dict | None):
    """Apply a trigger such as ``{"processingTime": "1 second"}`` or
    ``{"availableNow": True}`` (the default runs batches back to back)."""
    return writer.trigger(**trigger) if trigger else writer


def for_each_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Hand every micro-batch and its id to `fn`.

    Delivery is at least once: after a failure a batch id may be replayed, so
    `fn` must write what it derives from the id (overwrite a path named by it)
    and accept empty batches.
    """
    writer = stream.writeStream.foreachBatch(fn).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def run_queries(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait for all queries; when any fails, stop the others and raise.

    Awaiting queries one after another would hide a failure of a later query
    while an earlier one keeps running, so every query is checked on each poll.
    """
    active = list(queries)
    try:
        while active:
            for q in list(active):
                if not q.isActive:
                    active.remove(q)
                    if q.exception() is not None:
                        raise q.exception()
            if active:
                active[0].awaitTermination(poll_seconds)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def snapshot_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest per-batch snapshot written under `out`.

    Snapshots are folders `batch_id=N`; the newest is found from the partition
    values, without reading the rows of older snapshots.
    """
    from pyspark.sql import functions as F

    df = spark.read.parquet(out)
    newest = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def _newest_rows(spark: SparkSession, out: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """For each key, the row of the newest batch (at most `upto`), reading the
    newest snapshot and only the changes after it."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(out)
    if upto is not None:
        df = df.where(F.col("batch_id") <= F.lit(upto))
    snapshots = [n for n in batch_folders(spark, f"{out}/_snapshots") if upto is None or n <= upto]
    if snapshots:
        newest = snapshots[-1]
        snap = spark.read.parquet(snapshot_path(f"{out}/_snapshots", newest)).withColumn(
            "batch_id", F.lit(newest).cast(df.schema["batch_id"].dataType)
        )
        df = df.where(F.col("batch_id") > F.lit(newest)).unionByName(snap)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_delta_table(spark: SparkSession, out: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """Current rows of a table kept as per-batch changes (`batch_id=N`
    folders): for each key, the row written by the newest batch, or the
    newest up to batch `upto`.

    When ``compact_delta_table`` has written a snapshot, only that snapshot
    and the changes of later batches are read.  ``max_by`` aggregates
    partially before the shuffle, so a key changed in many batches costs one
    row per map task.
    """
    return _newest_rows(spark, out, keys, upto)


def compact_delta_table(spark: SparkSession, out: str, keys: Sequence[str]) -> int | None:
    """Write the current rows of a change-log table as a snapshot at its
    newest complete batch id (under `out/_snapshots`, which readers of `out`
    do not list), so that later reads skip all older changes.  Safe while the
    stream writes newer batches; nothing is removed.  Returns the snapshot's
    batch id, or None when there is nothing yet."""
    batches = batch_folders(spark, out)
    if not batches:
        return None
    upto = batches[-1]
    _newest_rows(spark, out, keys, upto).write.mode("overwrite").parquet(snapshot_path(f"{out}/_snapshots", upto))
    return upto
