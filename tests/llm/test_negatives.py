"""Mined negatives, compared with scoring every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from threatflow.llm.negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_mine(rows, positives=5, negatives=10):
    """All rows that a search over every pair gives; ids must be unique."""
    usable = {
        i: ([math.floor(256 * float(x)) for x in v], label)
        for i, v, label in rows
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for anchor, (a, label) in usable.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, of) for i, (v, of) in usable.items() if len(v) == len(a))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            close = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(close, 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [(512, 8192), (7, 40)])
def test_same_as_all_pairs(spark, at_once):
    random = np.random.default_rng(11)
    centres = random.standard_normal((4, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] + random.standard_normal(8) * 0.6], int(random.integers(5))) for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2]) for i in range(0, 60, 3)]  # copies tie
    odd = [(500, None, 1), (510, [1.0] * 8, None), (520, [float("nan")] + [1.0] * 7, 1), (530, [None] + [1.0] * 7, 1), (540, [0.0] * 8, 2), (550, [1.0] * 3, 1)]
    rows += odd + [(551, [2.0] * 3, 1), (552, [1.5] * 3, 2)]
    got = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, anchors_at_once=at_once[0], vectors_at_once=at_once[1])
    assert sorted(tuple(r) for r in got.collect()) == plain_mine(rows)


def test_repeated_rows_empty_tables_and_clashing_columns(spark):
    anchor = F.col("vec_id") % 10 == 0
    assert mine_negatives(spark.createDataFrame([], SCHEMA), anchor).count() == 0
    rows = [(0, [1.0, 0.0], 1, 5, 5), (1, [1.0, 0.0], 1, 5, 5), (2, [0.5, 0.0], 2, 5, 5), (2, [0.5, 0.0], 2, 6, 6), (2, [0.9, 0.0], 3, 6, 6)]
    got = mine_negatives(spark.createDataFrame(rows, SCHEMA + ", id int, tree int"), anchor).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 32768)]
