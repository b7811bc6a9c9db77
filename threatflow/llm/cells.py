"""Groups cut into cells of bounded size, for comparing their members."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_cells(rows: DataFrame, keys: Sequence[str], member: str, limit: int) -> DataFrame:
    """Cells (`keys` and `members`) in which every two members of a group meet.

    A group of up to `limit` rows is one cell.  A larger one is dealt into
    chunks of about `limit` rows, and each pair of chunks is a cell, so no task
    or list holds a whole large group.  `members` holds structs of the chunk and
    the `member` column.  Cells of one member are left out.
    """
    large = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > limit)
        .select(*keys, F.ceil(F.col("n") / limit).cast("int").alias("chunks"))
    )
    dealt = rows.join(large, [*keys], "left").select(
        *keys,
        F.coalesce("chunks", F.lit(1)).alias("chunks"),
        F.pmod(F.xxhash64(member), F.coalesce("chunks", F.lit(1))).cast("int").alias("chunk"),
        member,
    )
    paired = dealt.select(
        *keys, "chunk", member, F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    )
    return (
        paired.groupBy(*keys, F.least("chunk", "other").alias("chunk_a"), F.greatest("chunk", "other").alias("chunk_b"))
        .agg(F.collect_list(F.struct("chunk", F.col(member).alias("member"))).alias("members"))
        .where(F.size("members") > 1)
        .select(*keys, "members")
    )


def roots(linked: np.ndarray) -> np.ndarray:
    """For each member, the first member that links lead to, given a symmetric matrix of links."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        if root[first] >= 0:
            continue
        root[first] = first
        edge = np.array([first])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
            root[edge] = first
    return root
