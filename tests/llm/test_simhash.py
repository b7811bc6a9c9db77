"""SimHash fingerprints and groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.test_components import spread
from threatflow.llm.simhash import drop_near_copies, fingerprint_links, simhash_groups


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over pairs within three bits."""
    ids = sorted(prints)
    edges = [(a, b) for i, a in enumerate(ids) for b in ids[i:] if (prints[a] ^ prints[b]).bit_count() <= 3]
    return spread(edges)


def made_up_texts():
    """Invented texts with exact copies, near copies, empty, null and very long ones."""
    rng = random.Random(3)
    words = [f"W{i}é" if i % 7 else f"w{i}," for i in range(900)]
    texts = {}
    for base in range(25):
        text = [rng.choice(words) for _ in range(rng.randrange(1, 400))]
        for _ in range(4):
            texts[len(texts) * 3] = " ".join(text)
            text = [*text]
            text[rng.randrange(len(text))] = rng.choice(words)
    odd = [None, "", " \n\t", "one", "One two", "one two three", "a b c", "x " * 250_000]
    return texts | {1000 + i: t for i, t in enumerate(odd)}


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash_groups(rows).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)


def test_links_join_a_dense_group_split_into_small_cells(spark):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(0, 2**63))
    flips = [(1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (150, 2))]
    prints = sorted({centre ^ f for f in flips} | {int(x) for x in rng.integers(0, 2**63, 60)})
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3, limit=10).collect()
    got = spread([(signed.index(a), signed.index(b)) for a, b in links])
    want = plain_groups(dict(enumerate(prints)))
    assert {i: got.get(i, i) for i in want} == want


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (2, text + " end"), (2, text + " end"), (9, "something else entirely here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept_id", F.lit("own"))
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 9, None]


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(1, long), (4, long + " end"), (4, "a text of its own"), (4, "a text of its own"), (None, long), (7, "one more text")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, long), (4, "a text of its own"), (7, "one more text")]


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert drop_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
