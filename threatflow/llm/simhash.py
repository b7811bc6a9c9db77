"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; near copies differ in few of them.  To find all pairs
within `max_bits`, distinct fingerprints are first brought together by equal
bits: cut into `max_bits` + 2 blocks, two fingerprints that close agree in at
least two whole blocks.  Inside such a group the Hamming distances to a set of
reference fingerprints (pivots) are tabled once.  Two fingerprints whose
distances to any pivot differ by more than `max_bits` can't be close (triangle
inequality), so only the pairs that survive this are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatflow.llm.cells import bounded_cells, roots
from threatflow.operators.components import connected_components
from threatflow.session import stored

UPPER = bytes(range(ord("A"), ord("Z") + 1))
TO_LOWER = bytes.maketrans(UPPER, UPPER.lower())
HASH_SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text: each bit is the majority over its word shingles.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count
    again.  A text with fewer words is one shingle; one without words gives 0.
    """
    words = text.translate(TO_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a long; null texts count as empty."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return compute(F.coalesce(text, F.lit("")))


def close_pairs(fingerprints: np.ndarray, max_bits: int) -> np.ndarray:
    """Matrix of the pairs that differ in at most `max_bits` bits."""
    table = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    close = np.abs(table[:, None] - table[None]).max(axis=2) <= max_bits
    a, b = np.nonzero(close)
    close[a, b] = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_bits
    return close


def fingerprint_links(fingerprints: DataFrame, max_bits: int, limit: int = 512) -> DataFrame:
    """Links (`a`, `b`) that join all distinct `fingerprint` values within `max_bits` bits.

    Not every close pair is listed: within a cell of at most twice `limit`
    values, each value is linked to the first one that it can reach.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    keyed = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "bits"),
    )

    def link(batches):
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                values = members.values.field("member").to_numpy().view(np.uint64)
                first = values[roots(close_pairs(values, max_bits))]
                moved = first != values
                a.append(values[moved].view(np.int64))
                b.append(first[moved].view(np.int64))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return bounded_cells(keyed, ["mask", "bits"], "fingerprint", limit).select("members").mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(`doc_id`, `fingerprint` long, `component_id`) for every row of `docs` (`doc_id`, `text`).

    Documents whose fingerprints differ in at most `max_bits` bits are linked;
    `component_id` is the smallest `doc_id` that links lead to, itself included.
    Null and empty texts have fingerprint 0 and are linked with each other.
    Rows without `doc_id` take part, and get a null `component_id` only if their
    whole group has none.  Repeated rows are returned as often as they came.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    parts = fingerprint_groups(prints, max_bits)
    least = parts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = parts.join(least, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(`fingerprint`, `first_id`, `component`) for each distinct fingerprint of `doc_id` and `fingerprint` rows."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    return distinct.join(parts, distinct.fingerprint == parts.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of `docs` with one document of each group of near copies.

    The document with the smallest `doc_id` stays, once if its row is repeated;
    one without `doc_id` stays only if its whole group has none.  Different texts
    under one `doc_id` are documents of their own.
    """
    text_hash = F.xxhash64("text")
    prints = stored(
        docs.select("doc_id", text_hash.alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    # The first document of each fingerprint, then of each group.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    parts = fingerprint_groups(prints, max_bits).select("fingerprint", "component")
    kept = firsts.join(parts, "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
    # Keys that are never null let both steps below use the same partitions.
    key = lambda doc_id: F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    kept = kept.select(key("first.doc_id").alias("key"), F.col("first.text_hash").alias("text_hash"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key("doc_id").alias("key"), text_hash.alias("text_hash"))
    return rows.join(kept, ["key", "text_hash"], "left_semi").dropDuplicates(["key", "text_hash"]).select("row.*")
