"""Ordered scans stitched across buckets equal a plain per-group scan, and the
gapless numbering equals a sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from threatflow.operators.monitor import arrival_index
from threatflow.operators.ordered import previous_values, running_sum


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    # Made-up rows: one hot group holding a third of them, gaps in the order.
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 40)}"
        rows.append((g, i * 2 + rnd.randint(0, 1), rnd.random()))
    return spark.createDataFrame(rows, "g string, o long, v double"), rows


def test_previous_values_and_running_sum(spark):
    df, rows = _data(spark)
    bucket = F.floor(F.col("o") / 37)
    prev = {(r["g"], r["o"]): r["prev_v"] for r in previous_values(df, ["g"], ["o"], ["v"], bucket).collect()}
    run = {(r["g"], r["o"]): r["running"] for r in running_sum(df, ["g"], ["o"], "v", bucket).collect()}
    by_group = {}
    for g, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_group.setdefault(g, []).append((o, v))
    for g, items in by_group.items():
        total, last = 0.0, None
        for o, v in items:
            assert prev[(g, o)] == last
            total += v
            assert abs(run[(g, o)] - total) < 1e-9
            last = v


def test_arrival_index_is_gapless_sort_order(spark):
    df, rows = _data(spark)
    got = {(r["g"], r["o"]): r["seq"] for r in arrival_index(df.repartition(5), ["o", "g"]).collect()}
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [got[(g, o)] for g, o, _ in expected] == list(range(len(rows)))


def test_landed_copies_leave_one_row_for_each_record(spark, odd_dir):
    from threatflow.sources import drop_landed_copies, landed_topic, read_log

    log = read_log(spark, landed_topic(odd_dir))
    rows = [tuple(r) for r in drop_landed_copies(log).collect()]
    assert sorted(rows, key=repr) == sorted({tuple(r) for r in log.collect()}, key=repr)
    ids = [r[2:5] for r in rows]
    assert len(ids) == len(set(ids)) < log.count()
