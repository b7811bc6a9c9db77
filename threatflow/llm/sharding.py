"""Stable shards by rendezvous hashing.

Every shard draws a random number for a record from a hash of the record's key
and the shard's number, and the highest weighted draw wins.  A record's shard
depends on nothing else, so a new shard takes its share of records from all
others and no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatflow.llm.numbering import number_within


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (int from 0) of a record key, shards being drawn in proportion to `weights`.

    Weight 0 takes nothing.  Null keys share one shard.
    """
    draws = F.transform(
        F.lit([float(w) for w in weights]),
        lambda weight, shard: F.struct(
            (weight / -F.ln((F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / 2.0**53)).alias("draw"),
            (-shard).alias("shard"),
        ),
    )
    return (-F.array_max(draws)["shard"]).cast("int")


def number_shards(docs: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add `shard` and `slot`, the record's gapless place in its shard.

    Repeated keys lie in one shard, in neighbouring slots.  Columns of `docs`
    named `shard` or `slot` are replaced.
    """
    dealt = docs.drop("shard", "slot").withColumn("shard", rendezvous_shard(F.col(key), weights))
    return number_within(dealt, ["shard"], [key], "slot")
