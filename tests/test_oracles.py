"""Jobs whose result plain SQL can state, compared with expected-result SQL run
by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pyarrow.parquet as pq
import pytest

from tests import brute_force as ref
from threatflow.operators import quality
from threatflow.plans import batch

TABLES = ["topic_log", "scored_requests", "document_archive", "consumer_commits", "ip_profile_state"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def test_archive_jobs(spark, odd_dir):
    archive = pq.read_table(f"{odd_dir}/document_archive.parquet").to_pylist()
    first = {}
    for d in archive:
        k = (d["topic"], d["partition"], d["offset"])
        if k not in first or (d["archived_at"], d["doc_id"]) < (first[k]["archived_at"], first[k]["doc_id"]):
            first[k] = d
    got = {(r["topic"], r["partition"], r["offset"]): r["doc_id"] for r in batch.dedupe_archive(spark, odd_dir).collect()}
    assert got == {k: v["doc_id"] for k, v in first.items()}

    recs = ref.records(f"{odd_dir}/topic_log.parquet")
    stored = set(first)
    missing = {(r["topic"], r["partition"], r["offset"]) for r in recs} - stored
    rows = batch.archive_missing_records(spark, odd_dir).collect()
    assert {(r["topic"], r["partition"], r["offset"]) for r in rows} == missing

    log = {}
    for r in pq.read_table(f"{odd_dir}/topic_log.parquet").to_pylist():
        log[(r["topic"], r["partition"], r["offset"])] = r["value"]
    fid = {r["doc_id"]: r["status"] for r in batch.archive_fidelity_check(spark, odd_dir).collect()}
    for d in archive:
        k = (d["topic"], d["partition"], d["offset"])
        if k not in log:
            exp = "orphan"
        else:
            a = ref.typed(ref.parse_object(d["body"].encode("utf-8")))
            b = ref.typed(ref.parse_object(log[k]))
            exp = "same" if all(ref.same(a[f], b[f], 0.0) for f in ref.FIELDS) else "differs"
        assert fid[d["doc_id"]] == exp, d["doc_id"]


def test_documents_keep_raw_text(spark, odd_dir):
    import json

    def strict(text):
        def no_dupes(pairs):
            keys = [k for k, _ in pairs]
            if len(keys) != len(set(keys)):
                raise ValueError("repeated field")
            return dict(pairs)

        def no_nan(token):
            raise ValueError(token)

        try:
            return json.loads(text, object_pairs_hook=no_dupes, parse_constant=no_nan)
        except ValueError:
            return None

    rows = {(r["topic"], r["partition"], r["offset"]): r for r in batch.archive_documents(spark, odd_dir).collect()}
    for r in ref.records(f"{odd_dir}/topic_log.parquet"):
        g = rows[(r["topic"], r["partition"], r["offset"])]
        raw = ref.decode(r["value"])
        assert g["raw"] == raw
        doc = strict(raw) if raw is not None else None
        if isinstance(doc, (dict, list)):
            assert g["doc"] == raw
            assert g["fields"] == (sorted(doc) if isinstance(doc, dict) else [])
        else:
            assert g["doc"] is None and g["fields"] is None


def test_log_lines_and_blank_to_null(spark, odd_dir):
    lines = {(r["topic"], r["partition"], r["offset"]): r["line"] for r in batch.consumer_log_lines(spark, odd_dir).collect()}
    blanks = {(r["topic"], r["partition"], r["offset"]): r for r in batch.blank_to_null_records(spark, odd_dir).collect()}
    for r in ref.records(f"{odd_dir}/topic_log.parquet"):
        k = (r["topic"], r["partition"], r["offset"])
        key = "null" if r["key"] is None else r["key"].decode("utf-8", "replace")
        value = "null" if r["value"] is None else r["value"].decode("utf-8", "replace")
        if ref.decode(r["value"]) is not None or r["value"] is None:
            assert lines[k] == f"{k[0]}:{k[1]}:{k[2]}: key={key} value={value}"
        v = ref.decode(r["value"])
        assert blanks[k]["value"] == (None if v == "" else v)
