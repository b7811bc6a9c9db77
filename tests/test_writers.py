"""Durable writers: publishing numbers offsets once per batch, the tail keeps
its first-start positions, and maintenance writers add nothing on a re-run."""

from __future__ import annotations

import os
import shutil
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from threatflow.plans import batch
from threatflow.sinks import tables as writers
from threatflow.sinks.csv import read_csv, write_csv
from threatflow.sinks.topic import publish_records
from threatflow.sources import TopicSource, read_log, read_table
from threatflow.streaming import jobs
from threatflow.streaming.runner import run_queries


@pytest.fixture()
def tables_copy(data_dir, scratch):
    """A writable copy of the smallest tables folder, with the log as a folder."""
    folder = f"{scratch}/tables-{uuid.uuid4().hex[:8]}"
    os.makedirs(f"{folder}/topic_log.parquet")
    src = f"{data_dir}/sf0.001"
    for name in ("scored_requests", "document_archive", "consumer_commits", "ip_profile_state"):
        shutil.copyfile(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    pq.write_table(pq.read_table(f"{src}/topic_log.parquet"), f"{folder}/topic_log.parquet/part-0.parquet")
    return folder


def test_tail_keeps_first_start_positions(spark, tables_copy, scratch):
    source = TopicSource(path=f"{tables_copy}/topic_log.parquet")
    w = f"{scratch}/tail-{uuid.uuid4().hex[:8]}"
    start = "2026-05-11 00:00:00"
    run_queries([jobs.start_tail_topic(spark, source, f"{w}/out", f"{w}/ckpt", f"{w}/pos", start, {"availableNow": True})])
    got = {(r["topic"], r["partition"], r["offset"]) for r in spark.read.parquet(f"{w}/out").collect()}
    exp = {(r["topic"], r["partition"], r["offset"]) for r in batch.tail_topic(spark, tables_copy, start=start).collect()}
    assert got == exp
    positions = sorted(map(tuple, spark.read.parquet(f"{w}/pos").collect()))
    run_queries([jobs.start_tail_topic(spark, source, f"{w}/out", f"{w}/ckpt", f"{w}/pos", None, {"availableNow": True})])
    assert sorted(map(tuple, spark.read.parquet(f"{w}/pos").collect())) == positions


def test_merge_state_once(spark, tables_copy, scratch):
    out = f"{scratch}/state-{uuid.uuid4().hex[:8]}"
    first = sorted(map(tuple, writers.merge_state_once(spark, tables_copy, out).collect()))
    second = sorted(map(tuple, writers.merge_state_once(spark, tables_copy, out).collect()))
    assert first == second
    exp = batch.merge_ip_profiles(spark, tables_copy).select(*writers.STATE_COLUMNS)
    assert first == sorted(map(tuple, exp.collect()))


def test_archive_and_commit_writers_add_nothing_twice(spark, tables_copy, scratch):
    w = f"{scratch}/maint-{uuid.uuid4().hex[:8]}"
    missing = batch.archive_missing_records(spark, tables_copy).count()
    assert writers.append_missing_documents(spark, tables_copy, f"{w}/archive") == missing
    assert writers.append_missing_documents(spark, tables_copy, f"{w}/archive") == 0
    todo = writers.records_to_resume(spark, tables_copy, f"{w}/commits")
    assert todo.count() == batch.resume_from_commits(spark, tables_copy).count()
    assert writers.records_to_resume(spark, tables_copy, f"{w}/commits").count() == todo.count()
    writers.record_commits(spark, todo, "csv-exporter", f"{w}/commits")
    assert writers.records_to_resume(spark, tables_copy, f"{w}/commits").count() == 0
    deduped = writers.rewrite_archive(spark, tables_copy, f"{w}/deduped")
    assert deduped.count() == batch.dedupe_archive(spark, tables_copy).count()
    published, review = writers.route_scored_requests(spark, tables_copy, f"{w}/route")
    checks = batch.scored_request_checks(spark, tables_copy)
    assert published.count() == checks.where(F.size("problems") == 0).count()
    assert review.count() == checks.where(F.size("problems") > 0).count()


def test_interrupted_publish_loses_nothing(spark, scratch, monkeypatch):
    """Batch 0 stops after reserving its offsets, batch 1 is published, then batch 0 runs again."""
    folder = f"{scratch}/reserved-{uuid.uuid4().hex[:8]}"
    source, ledger = TopicSource(path=folder), f"{folder}-ledger"
    batches = [
        spark.createDataFrame([(b"k", f"{b}-{i}".encode(), i) for i in range(5)], "key binary, value binary, request_id long")
        for b in range(2)
    ]
    with monkeypatch.context() as patched:
        patched.setattr("threatflow.sinks.topic.arrival_index", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish_records(spark, batches[0], source, 0, ledger)
    assert publish_records(spark, batches[1], source, 1, ledger) == 5
    assert publish_records(spark, batches[0], source, 0, ledger) == 5
    rows = read_log(spark, source).select("offset", "value").collect()
    assert sorted(r["offset"] for r in rows) == list(range(10))
    assert {bytes(r["value"]).decode() for r in rows} == {f"{b}-{i}" for b in range(2) for i in range(5)}


def test_csv_keeps_text_that_looks_like_null(spark, scratch):
    path = f"{scratch}/csv-{uuid.uuid4().hex[:8]}"
    texts = [None, "", "\\N", "\\\\N", "N", "\\N\n", ' "x", \\']
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, payload string")
    write_csv(rows, path)
    assert dict(map(tuple, read_csv(spark, path, rows.schema).collect())) == dict(enumerate(texts))
