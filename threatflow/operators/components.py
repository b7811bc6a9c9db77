"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatflow.session import ensure_checkpoint_dir

# A busy node's links are spread over this many keys.
PARTS = 64


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """(`node`, `component`) for every node that has a link to another one.

    `component` is the smallest node that links lead to, itself included.  Each
    round first hangs a node's larger neighbours on its smallest one, then its
    smaller neighbours, until nothing moves; the number of rounds grows with the
    logarithm of the longest chain.  Minima are pre-aggregated, and each is sent
    only to the parts of its node's links, so a node with very many links is no
    hot spot.  Null and self links are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.select(F.greatest(source, target).alias("high"), F.least(source, target).alias("low"))
        .where((F.col("high") > F.col("low")) & F.col(source).isNotNull() & F.col(target).isNotNull())
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _signature(links)) != before:
        before = now
        links = _hang_smaller(_hang_larger(links)).checkpoint()
    low = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(low)


def _part(neighbour: str) -> Column:
    """The part of a node's links that holds the one to this neighbour."""
    return F.pmod(F.xxhash64(neighbour), F.lit(PARTS)).cast("int").alias("part")


def _least(near: DataFrame) -> DataFrame:
    """The smallest `near` of each `node`, once for each `part` of its links.

    There are never more of these rows than links.
    """
    least = near.groupBy("node").agg(F.min("near").alias("least"), F.collect_set("part").alias("parts"))
    return least.select("node", "least", F.explode("parts").alias("part"))


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    larger = links.select(F.col("low").alias("node"), F.col("high").alias("near"), _part("high"))
    smaller = links.select(F.col("high").alias("node"), F.col("low").alias("near"), F.lit(None).cast("int").alias("part"))
    return (
        larger.join(_least(larger.union(smaller)), ["node", "part"])
        .select(F.col("near").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smaller = links.select(F.col("high").alias("node"), F.col("low").alias("near"), _part("low"))
    joined = smaller.join(_least(smaller), ["node", "part"])
    moved = joined.where(F.col("near") > F.col("least")).select(F.col("near").alias("high"), F.col("least").alias("low"))
    return moved.union(joined.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first())
