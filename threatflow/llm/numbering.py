"""Gapless numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatflow.llm.names import free_name


def number_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str, buckets: int = 256
) -> DataFrame:
    """Add `name`: 0, 1, 2, ... within each group.

    Every group is cut into `buckets` by a hash of the `order` columns, rows are
    numbered inside a bucket, and each bucket starts where the one before it
    ends.  So no task sees a whole group, and the numbers depend only on the
    rows.  Rows equal in all `order` columns take neighbouring numbers.  Null
    groups count like others.
    """
    bucket, start, rows, group = (free_name(df, c) for c in ("bucket", "start", "rows", "group"))
    # A struct is never null itself, and equal to another with nulls in the same places.
    dealt = df.withColumn(group, F.struct(*groups)).withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    return add_starts(
        dealt, [group], bucket, F.count(F.lit(1)).alias(rows), rows, start
    ).withColumn(
        name, F.col(start) + F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order)) - 1
    ).drop(bucket, start, group)


def add_starts(
    df: DataFrame, groups: Sequence[str], bucket: str, amount: Column, amount_name: str, start: str
) -> DataFrame:
    """Add `start`: the total `amount` of the group's earlier buckets.

    `amount` is an aggregate named `amount_name`.  The table of totals has one
    row per group and bucket.  Groups must not be null: plain equality lets a
    window over group and bucket use the join's partitions, so rows move once.
    """
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*groups, bucket).agg(amount)
    keys = [*groups, bucket]
    other = [free_name(df, f"{c}_of_start") for c in keys]
    starts = starts.select(
        *[F.col(c).alias(o) for c, o in zip(keys, other)],
        F.coalesce(F.sum(amount_name).over(before), F.lit(0)).alias(start),
    )
    same = [F.col(c) == F.col(o) for c, o in zip(keys, other)]
    joined = df.join(starts, on=same, how="inner")
    return joined.drop(*other)
