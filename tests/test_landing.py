"""The clean log holds each record once, however late its copies arrive."""

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force as ref
from threatflow.plans import streams
from threatflow.sources import TopicSource, read_topic
from threatflow.streaming import jobs
from threatflow.streaming.landing import read_landed, start_land_log
from threatflow.streaming.runner import run_queries

ONCE = {"availableNow": True}


def identities(df):
    return sorted((r["topic"], r["partition"], r["offset"]) for r in df.collect())


def test_late_copies_add_nothing(spark, odd_dir, scratch):
    w = f"{scratch}/landing-{uuid.uuid4().hex[:8]}"
    os.makedirs(f"{w}/raw")
    table = pq.read_table(f"{odd_dir}/topic_log.parquet")
    half = table.num_rows // 2
    land = lambda: run_queries([start_land_log(spark, TopicSource(path=f"{w}/raw", max_files_per_trigger=1), f"{w}/clean", f"{w}/ckpt", ONCE)])
    clean = TopicSource(path=f"{w}/clean", clean=True)
    archive = lambda: run_queries([jobs.start_document_archiver(spark, clean, f"{w}/archive", f"{w}/ckpt-archive", ONCE)])
    pq.write_table(table.slice(0, half), f"{w}/raw/a.parquet")
    pq.write_table(table.slice(half // 2, half), f"{w}/raw/b.parquet")
    land()
    archive()
    # After a restart, everything comes again with the rest.
    pq.write_table(pa.concat_tables([table, table.slice(half)]), f"{w}/raw/c.parquet")
    land()
    archive()
    land()
    every = {(r["topic"], r["partition"], r["offset"]): r for r in table.to_pylist()}
    landed = read_landed(spark, f"{w}/clean").collect()
    assert len(landed) == len(every)
    for r in landed:
        e = every[r["topic"], r["partition"], r["offset"]]
        assert (r["key"], r["value"], r["day"]) == (e["key"], e["value"], e["timestamp"].date())
    wanted = sorted((r["topic"], r["partition"], r["offset"]) for r in ref.records(f"{odd_dir}/topic_log.parquet"))
    assert identities(spark.read.parquet(f"{w}/archive")) == wanted
    assert identities(read_topic(spark, clean)) == wanted


def test_clean_copy_is_kept_between_jobs(spark, odd_dir):
    first = streams.clean_log(spark, odd_dir)
    assert streams.clean_log(spark, odd_dir) == first
    n = pq.read_table(f"{odd_dir}/topic_log.parquet").group_by(["topic", "partition", "offset"]).aggregate([]).num_rows
    assert streams.land_topic_log(spark, odd_dir).count() == n


def test_values_stay_where_they_are(spark, small_dir):
    """Dropping copies of a log in many files shuffles identities, not values."""
    from threatflow.sources import drop_landed_copies, landed_topic, read_log

    plan = drop_landed_copies(read_log(spark, landed_topic(small_dir)))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "value" in plan
