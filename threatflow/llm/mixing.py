"""Mixes of sources by weighted fair queueing.

Each source is a queue of shuffled documents, repeated up to `max_copies` times.
A document copy finishes when its source has sent all words up to its end: those
words divided by the source's target.  Read in the order of finish times, all
sources advance at the pace of their targets, and cutting the mix at the total
budget leaves each near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatflow.llm.names import free_name
from threatflow.llm.numbering import add_starts
from threatflow.llm.words import count_words
from threatflow.session import stored


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_copies: int) -> DataFrame:
    """(`source`, `queue`, `source_size`, `target`, `budget`) from rows of `source` and `size`.

    Sources by code point, null last, weigh `weights`, repeating.  They share
    `budget` times the total size by weight; none gets more than `max_copies`
    times its size, and what that leaves is shared by the others.  The returned
    `budget` is in words, `queue` numbers the sources from 1.  One
    task handles this table of one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("queue", F.row_number().over(by_name))
    weighed = totals.select(
        "source",
        "queue",
        "source_size",
        (F.col("source_size") * max_copies).cast("double").alias("most"),
        F.get(F.lit([float(w) for w in weights]), F.pmod(F.col("queue") - 1, F.lit(len(weights)))).alias("weight"),
    )
    # With the sources that fill up first capped one after another, the share per
    # weight that spends the budget is the largest that any number of caps gives.
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * budget
    left = total - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shared = weighed.withColumn("share", left / open_weight)
    return shared.select(
        "source",
        "queue",
        "source_size",
        F.least("most", F.max("share").over(everything) * F.col("weight")).alias("target"),
        total.alias("budget"),
    )


def mix_schedule(
    sizes: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    buckets: int = 1024,
) -> DataFrame:
    """How often the mix takes each document: (`doc_id`, `source`, `size`, `source_size`, `target`, `copies`).

    `sizes` has `doc_id`, `source` and `size` (in words).  Rows with the same
    `doc_id` and `source` are scheduled together as one document.  Documents
    without words take no budget.  The order comes from a hash of `doc_id`, so
    reruns agree.
    """
    rows = stored(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "mix-sizes")
    targets = stored(source_targets(rows, weights, budget, max_copies), "mix-targets").withColumnRenamed("source", "of")
    order = F.xxhash64("doc_id", F.lit(seed))
    queued = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("place", order)
    queued = queued.withColumn("part", F.floor((F.col("place") / 2.0**64 + 0.5) * buckets))
    queued = add_starts(queued, ["queue"], "part", F.sum("size").alias("words"), "words", "earlier")
    in_part = Window.partitionBy("queue", "part").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    sent = queued.withColumn("sent", F.col("earlier") + F.sum("size").over(in_part))
    copies = sent.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1)))).withColumn(
        "finish", F.coalesce(F.try_divide(F.col("copy") * F.col("source_size") + F.col("sent"), F.col("target")), F.lit(0.0))
    )
    # Finish times have no upper limit; this maps them to `buckets` x 16 ranges in the same order.
    ranged = copies.withColumn("range", F.floor(F.col("finish") / (F.col("finish") + 1) * buckets * 16))
    ranged = ranged.select("doc_id", "source", "size", "source_size", "target", "budget", "finish", "range")
    ranged = add_starts(ranged, [], "range", F.sum("size").alias("words"), "words", "earlier")
    in_range = Window.partitionBy("range").orderBy("finish", "source", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    mixed = ranged.withColumn("end", F.col("earlier") + F.sum("size").over(in_range))
    return mixed.groupBy("doc_id", "source", "size", "source_size", "target").agg(
        F.count_if(F.col("end") <= F.col("budget")).alias("copies")
    )


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` (`doc_id`, `source`, `text`) that the mix takes, repeated as it repeats them.

    Null texts and blank ones have no words; they cost nothing and stay once.
    Settings are those of ``mix_schedule``.
    """
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    wanted = mix_schedule(sizes, **settings).select(
        F.col("doc_id").alias("taken_id"),
        F.col("source").alias("taken_source"),
        F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("copies")).cast("int").alias("copies"),
    )
    row, copy = free_name(docs, "row"), free_name(docs, "copy")
    rows = docs.select(F.struct(*docs.columns).alias(row))
    same = F.col(f"{row}.doc_id").eqNullSafe(F.col("taken_id")) & F.col(f"{row}.source").eqNullSafe(F.col("taken_source"))
    taken = rows.join(wanted.where(F.col("copies") > 0), same)
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(f"{row}.*")
