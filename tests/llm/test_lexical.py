"""Ranked search, compared with scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from threatflow.llm.lexical import best_documents

WORDS = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def terms(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id in dict.fromkeys(i for i, _ in items):
        wanted = {t for i, text in items if i == item_id for t in terms(text)}
        scored = []
        for doc_id, c in counted:
            m = 50 + 50 * sum(c.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            scored.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c), doc_id))
        best = sorted(s for s in scored if s[0] < 0)[:k]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("segment_bytes", [2000, 1 << 25])
def test_same_ranks_as_scoring_all(spark, segment_bytes):
    chance = random.Random(3)
    vocabulary = [f"w{chance.randrange(10**4)}" for _ in range(150)] + ["É", "É", "straße", "東京"]
    text = lambda n: chance.choice([" ", ", ", "\n"]).join(chance.choice(vocabulary[: chance.choice([5, 40, 154])]) for _ in range(n))
    documents = [(i, text(chance.choice([1, 20, 60, 400]))) for i in range(900)]
    documents += [(900 + i, documents[0][1].upper()) for i in range(70)] + [(2000, None), (2001, ""), (2002, "... !"), (2003, "ω" * 9999)]
    items = [(i, text(12)) for i in range(12)] + [(12, documents[0][1]), (13, None), (14, "?"), (15, "unheard"), (0, "w1 É"), (16, text(12) + " ω")]
    got = best_documents(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(2),
        spark.createDataFrame(items, "item_id long, text string"),
        k=20,
        segment_bytes=segment_bytes,
        items_at_once=5,
    )
    assert sorted(tuple(r) for r in got.collect()) == plain_search(documents, items, 20)


def test_empty_tables_and_clashing_columns(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([("a", "some words", 1, 2, 3)], "doc_id string, text string, rank int, term int, block int")
    items = spark.createDataFrame([(1, "words", 1, 1)], "item_id long, text string, score int, doc_id int")
    assert best_documents(none, items).count() == 0
    assert best_documents(one, items.limit(0)).count() == 0
    # One document that holds every term: ln(4 / 3) above 0.
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in best_documents(one, items).collect()] == [(1, 1, "a")]
