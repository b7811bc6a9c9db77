"""Connected components and gapless numbers against plain loops."""

from __future__ import annotations

import random

from threatflow.operators.components import connected_components
from threatflow.llm.numbering import number_within


def spread(edges):
    """Smallest reachable node by repeated relaxation."""
    least = {n: n for e in edges for n in e}
    moved = True
    while moved:
        moved = False
        for a, b in edges:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                moved = True
    return least


def test_components_match_relaxation(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(7, n) for n in range(300, 400)]
    sparse = [(rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(90)]
    edges = [e for e in chain + star + sparse + chain[:5] if e[0] != e[1]]
    rng.shuffle(edges)
    rows = spark.createDataFrame([*edges, (None, 5), (6, 6)], "a long, b long")
    got = {r.node: r.component for r in connected_components(rows, "a", "b").collect()}
    assert got == spread(edges)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_numbers_are_gapless_in_every_group(spark):
    rows = [("a", i % 50) for i in range(500)] + [(None, i) for i in range(30)] + [("b", None)]
    got = number_within(spark.createDataFrame(rows, "bucket string, start long"), ["bucket"], ["start"], "n", 8).collect()
    assert len(got) == len(rows)
    for name in ("a", "b", None):
        numbers = sorted(r.n for r in got if r.bucket == name)
        assert numbers == list(range(len(numbers)))
