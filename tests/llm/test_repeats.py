"""Cutting repeated passages, compared with counting every string of the given length."""

import random

import pytest

from threatflow.llm.repeats import COVERS, cut_repeats


def plain_cut(texts, length):
    """(bytes, runs, kept bytes) of each text, from a table of all strings."""
    data = [(t or "").encode() for t in texts]
    count = {}
    for d in data:
        for i in range(len(d) - length + 1):
            count[d[i : i + length]] = count.get(d[i : i + length], 0) + 1
    found = []
    for d in data:
        removed = [False] * len(d)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                removed[i : i + length] = [True] * length
        starts = [i for i in range(len(d)) if removed[i] and not (i and removed[i - 1])]
        ends = [i + 1 for i in range(len(d)) if removed[i] and not (i + 1 < len(d) and removed[i + 1])]
        found.append((len(d), [(a, b - a) for a, b in zip(starts, ends)], bytes(x for x, r in zip(d, removed) if not r)))
    return found


def cut(spark, texts, **options):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in cut_repeats(rows, **options).collect()}
    return [(r["n_bytes"], [(x["start"], x["length"]) for x in r["removed"]], bytes(r["kept"])) for _, r in sorted(got.items())]


@pytest.mark.parametrize("period", COVERS)
def test_cover_has_every_difference(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(range(period))


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_same_bytes_as_plain_count(spark, block_bytes):
    chance = random.Random(block_bytes)
    letters = lambda n: "".join(chance.choice("abcdefgh é") for _ in range(n))
    shared = [letters(n) for n in (19, 20, 21, 60, 200)]
    texts = ["".join(chance.choice([letters(chance.randrange(40)), chance.choice(shared)]) for _ in range(5)) for _ in range(60)]
    texts += [None, "", "x", "a" * 19, "a" * 300, "ab" * 11, texts[0], texts[0], shared[4], shared[4][:150] + "-" + shared[4][150:]]
    assert cut(spark, texts, length=20, block_bytes=block_bytes) == plain_cut(texts, 20)


def test_long_strings(spark):
    chance = random.Random(5)
    letters = lambda n: "".join(chance.choice("etaoin shrdlu") for _ in range(n))
    base = letters(3000)
    texts = [base, letters(50) + base[100:499] + letters(50), letters(77) + base[1000:1400] + letters(9), base[2000:2600] + letters(700), letters(5000)]
    assert cut(spark, texts) == plain_cut(texts, 400)
    assert cut(spark, texts, block_bytes=1000) == plain_cut(texts, 400)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id string, text string, block int, ids int, bucket int, data int, own int"
    assert cut_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([("a", "word " * 100, 1, 1, 1, 1, 1), (None, "word " * 100, 2, 2, 2, 2, 2), ("b", None, 3, 3, 3, 3, 3)], schema)
    got = {r["doc_id"]: len(r["kept"]) for r in cut_repeats(rows).collect()}
    assert got == {"a": 0, None: 0, "b": 0}
