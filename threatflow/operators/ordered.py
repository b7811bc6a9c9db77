"""Ordered scans inside groups that may be very large.

A window partitioned by a hot key (one address sending a third of all events,
one log partition holding most records) puts the whole group into one task.
These helpers split each group into ordered buckets (for example offset
ranges or hours), compute the window inside each bucket, and stitch bucket
boundaries together through a small table with one row per bucket.

Buckets must be monotone in the order: every row of bucket b sorts before
every row of bucket b' > b within the same group.  Group columns must not be
null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatflow.schema import ARRIVAL_ORDER
from threatflow.session import ensure_checkpoint_dir, stored

BUCKET = "_bucket"
_PART = "_part"
_MID = "_mid"


def offset_bucket(offset: Column | str = "offset", width: int = 1 << 20) -> Column:
    """Offset ranges of `width` records: offsets are unique within a log
    partition, so no bucket holds more than `width` rows."""
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(c / F.lit(width))


def time_bucket(ts: Column | str, minutes: int = 60) -> Column:
    """Zone-free buckets of a zoneless timestamp, `minutes` wide."""
    c = F.col(ts) if isinstance(ts, str) else ts
    minute_of_epoch = F.unix_date(F.to_date(c)).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
    return F.floor(minute_of_epoch / F.lit(minutes))


def previous_values(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add `prefix + c` holding column c of the previous row in `order` within
    `group` (null for the group's first row).  `order` must be a total order
    within the group."""
    d = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*group, BUCKET).orderBy(*order)
    inner = d.select(
        "*",
        *[F.lag(c).over(w).alias(prefix + c) for c in cols],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    tails = d.groupBy(*group, BUCKET).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_tail"))
    tails = tails.select(
        *group, BUCKET, F.lag("_tail").over(Window.partitionBy(*group).orderBy(BUCKET)).alias("_prev_tail")
    )
    out = inner.join(tails, [*group, BUCKET], "left")
    for c in cols:
        out = out.withColumn(
            prefix + c, F.when(F.col("_first"), F.col(f"_prev_tail.{c}")).otherwise(F.col(prefix + c))
        )
    return out.drop("_first", "_prev_tail", BUCKET)


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    bucket: Column,
    name: str = "running",
) -> DataFrame:
    """Add `name`: the sum of `value` over the group's rows up to and
    including this one, in `order` (a total order within the group)."""
    v = F.col(value) if isinstance(value, str) else value
    d = df.withColumn(BUCKET, bucket).withColumn("_v", v)
    w = Window.partitionBy(*group, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = d.withColumn("_inner", F.sum("_v").over(w))
    totals = d.groupBy(*group, BUCKET).agg(F.sum("_v").alias("_t"))
    wb = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, BUCKET, F.coalesce(F.sum("_t").over(wb), F.lit(0)).alias("_before"))
    out = inner.join(totals, [*group, BUCKET], "left")
    return out.withColumn(name, F.col("_before") + F.col("_inner")).drop("_v", "_inner", "_before", BUCKET)


def arrival_index(
    df: DataFrame, order: Sequence[Column | str] = ARRIVAL_ORDER, name: str = "seq", with_total: bool = False
) -> DataFrame:
    """Gapless 0-based position of every row in `order` (a total order).

    A window over all rows would move the table into one task.  Instead the
    rows are written (sorting samples them first, and a parse would run twice),
    range-partitioned and sorted, the sorted table is checkpointed
    (so partition contents are fixed, also after an executor loss), each
    partition is counted, and the prefix sums of those counts -- one row per
    partition, a size bounded by the shuffle partition count -- are broadcast
    back.  A row's position is its partition's offset plus its index inside
    the partition.  With ``with_total`` a `total` column holds the row count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        stored(df, "unnumbered")
        .orderBy(*order)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MID))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(_PART)
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_start"),
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), _PART).withColumn(name, F.col("_start") + local)
    cols = [c for c in df.columns] + [name] + (["_total"] if with_total else [])
    out = out.select(*cols)
    return out.withColumnRenamed("_total", "total") if with_total else out
