"""Streams equal their batch forms, restarts neither lose nor double records,
and exported CSV reads back unchanged."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import math
import os
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from threatflow.plans import batch, streams
from threatflow.schema import ENVELOPE
from threatflow.sinks.csv import read_csv
from threatflow.sources import TopicSource
from threatflow.streaming import jobs
from threatflow.streaming.runner import latest_snapshot, read_delta_table, run_queries

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def landed(odd_dir, scratch):
    """The odd log split into three landed files, plus a fourth kept back."""
    folder = f"{scratch}/landed-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    table = pq.read_table(f"{odd_dir}/topic_log.parquet")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]
    for i, p in enumerate(parts[:3]):
        pq.write_table(p, f"{folder}/part-{i}.parquet")
    return folder, parts[3]


def _key(rows, cols):
    out = {}
    for r in rows:
        d = r.asDict()
        out[tuple(d[c] for c in cols)] = d
    return out


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


def test_running_stats_equal_batch_after_restart(spark, landed, odd_dir, scratch):
    folder, rest = landed
    src = TopicSource(path=folder, max_files_per_trigger=1)
    w = f"{scratch}/running-{uuid.uuid4().hex[:8]}"
    run_queries(jobs.start_running_ip_stats(spark, src, f"{w}/out", f"{w}/ckpt", ONCE))
    pq.write_table(rest, f"{folder}/part-3.parquet")
    run_queries(jobs.start_running_ip_stats(spark, src, f"{w}/out", f"{w}/ckpt", ONCE))
    counts = _key(latest_snapshot(spark, f"{w}/out/counts").collect(), ["ipaddress"])
    avgs = _key(latest_snapshot(spark, f"{w}/out/avg_scores").collect(), ["ipaddress"])
    exp = _key(batch.ip_stats(spark, odd_dir).collect(), ["ipaddress"])
    assert set(counts) == set(exp) == set(avgs)
    for k, e in exp.items():
        assert counts[k]["count"] == e["count"]
        assert (avgs[k]["avg_score"] is None and e["avg_score"] is None) or _eq(avgs[k]["avg_score"], e["avg_score"])


def test_archive_feed_history_alerts_after_restart(spark, odd_dir, scratch):
    folder = f"{scratch}/landed2-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    table = pq.read_table(f"{odd_dir}/topic_log.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/a.parquet")
    src = TopicSource(path=folder)
    w = f"{scratch}/durable-{uuid.uuid4().hex[:8]}"
    starts = {
        "archive": jobs.start_document_archiver,
        "feed": jobs.start_live_feed,
        "history": jobs.start_event_history,
        "alerts": jobs.start_alert_feed,
    }
    for name, start in starts.items():
        run_queries([start(spark, src, f"{w}/{name}", f"{w}/ckpt-{name}", trigger=ONCE)])
    pq.write_table(table.slice(half), f"{folder}/b.parquet")
    for name, start in starts.items():
        run_queries([start(spark, src, f"{w}/{name}", f"{w}/ckpt-{name}", trigger=ONCE)])
    ident = ["topic", "partition", "offset"]
    archive = spark.read.parquet(f"{w}/archive")
    assert archive.count() == archive.select(*ident).distinct().count() == batch.topic_records(spark, odd_dir).count()
    feed = spark.read.parquet(f"{w}/feed")
    assert feed.count() == batch.topic_records(spark, odd_dir).count()
    history = spark.read.parquet(f"{w}/history")
    assert history.count() == history.select(*ident).distinct().count() == feed.count()
    assert history.where("event_date IS NULL").count() == 0
    alerts = spark.read.parquet(f"{w}/alerts").select(*ident, "reasons")
    exp = batch.topic_events(spark, odd_dir)
    from threatflow.operators.monitor import alerts as alert_rows

    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, alert_rows(exp).select(*ident, "reasons").collect()))


def test_csv_export_round_trip_and_restart(spark, odd_dir, scratch):
    folder = f"{scratch}/csv-in-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    table = pq.read_table(f"{odd_dir}/topic_log.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/a.parquet")
    w = f"{scratch}/csv-{uuid.uuid4().hex[:8]}"
    src = TopicSource(path=folder)
    run_queries([jobs.start_threat_csv_export(spark, src, f"{w}/out", f"{w}/ckpt", trigger=ONCE)])
    first_run = read_csv(spark, f"{w}/out/batch_id=*").count()
    pq.write_table(table.slice(half), f"{folder}/b.parquet")
    run_queries([jobs.start_threat_csv_export(spark, src, f"{w}/out", f"{w}/ckpt", trigger=ONCE)])
    assert 0 < first_run < read_csv(spark, f"{w}/out/batch_id=*").count()
    rows = read_csv(spark, f"{w}/out/batch_id=*").orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(len(rows)))
    exp = batch.topic_events(spark, odd_dir, kind="threat_metrix", objects_only=True, with_wire_time=True)
    exp_rows = {(r["partition"], r["offset"]): r for r in exp.collect()}
    assert len(rows) == len(exp_rows)
    # Numbering follows arrival within each run; the second run continues it.
    batches = [table.slice(0, half), table.slice(half)]
    in_first = {(r["partition"], r["offset"]) for r in batches[0].to_pylist()}
    order = sorted(
        exp_rows.values(),
        key=lambda r: ((r["partition"], r["offset"]) not in in_first, r["timestamp"], r["partition"], r["offset"]),
    )
    for got, e in zip(rows, order):
        assert got["time"] == e["wire_time"]
        for f in ("ipaddress", "origin_payload", "decode_payload", "hash", "rbd_xss", "rbd_sqli", "rbd_unknown"):
            assert got[f] == e[f], (got["seq"], f)
        assert (got["score"] is None and e["score"] is None) or _eq(got["score"], e["score"])


def test_rolling_last_events_match_batch(spark, odd_dir, scratch):
    folder = f"{scratch}/rolling-in-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    table = pq.read_table(f"{odd_dir}/topic_log.parquet")
    third = table.num_rows // 3
    for i, start in enumerate((0, third, 2 * third)):
        pq.write_table(table.slice(start, third if i < 2 else table.num_rows - start), f"{folder}/p{i}.parquet")
    w = f"{scratch}/rolling-{uuid.uuid4().hex[:8]}"
    src = TopicSource(path=folder, max_files_per_trigger=1)
    run_queries([jobs.start_rolling_last_events(spark, src, f"{w}/out", f"{w}/ckpt", n=5, trigger=ONCE)])
    snap = latest_snapshot(spark, f"{w}/out").orderBy("rank").collect()
    exp = batch.plot_last_events(spark, odd_dir).orderBy("rank").collect()
    assert [(r["partition"], r["offset"]) for r in snap] == [(r["partition"], r["offset"]) for r in exp]


def test_landed_copies_are_dropped_by_the_stream(spark, scratch):
    from threatflow.schema import ENVELOPE
    import datetime as dt

    folder = f"{scratch}/copies-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    ts = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    # Made-up records for this test: offset 1 is landed twice.
    rows = [(b"k", b'{"ipaddress":"10.0.0.1"}', "request-threats", 0, o, ts) for o in (0, 1, 1, 2)]
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    pq.write_table(pa.Table.from_pylist([dict(zip(ENVELOPE.names, r)) for r in rows], schema), f"{folder}/x.parquet")
    w = f"{scratch}/copies-out-{uuid.uuid4().hex[:8]}"
    run_queries([jobs.start_persist_ip_stats(spark, TopicSource(path=folder), f"{w}/out", f"{w}/ckpt", ONCE)])
    assert read_delta_table(spark, f"{w}/out", ["ipaddress"]).collect()[0]["count"] == 3


def test_first_per_batch_keeps_one_record_per_batch(spark, odd_dir, scratch):
    folder = f"{scratch}/first-in-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    table = pq.read_table(f"{odd_dir}/topic_log.parquet")
    third = table.num_rows // 3
    firsts = set()
    for i in range(3):
        part = table.slice(i * third, third)
        pq.write_table(part, f"{folder}/part-{i}.parquet")
        first = min(part.to_pylist(), key=lambda x: (x["timestamp"], x["partition"], x["offset"]))
        firsts.add((first["partition"], first["offset"]))
    w = f"{scratch}/first-{uuid.uuid4().hex[:8]}"
    src = TopicSource(path=folder, max_files_per_trigger=1, dedupe_delay=None)
    run_queries([jobs.start_first_per_batch(spark, src, f"{w}/out", f"{w}/ckpt", key=None, trigger=ONCE)])
    rows = spark.read.parquet(f"{w}/out").collect()
    assert len({r["batch_id"] for r in rows}) == len(rows) == 3
    assert {(r["partition"], r["offset"]) for r in rows} == firsts


def _landed_file(path, records):
    """Write made-up envelope rows (key, value text, offset, transport time)."""
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    rows = [{"key": b"threat_metrix", "value": v.encode() if v is not None else None, "topic": "request-threats",
             "partition": 0, "offset": o, "timestamp": ts} for v, o, ts in records]
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def test_windowed_counts_finalise_and_drop_late_events(spark, scratch):
    import datetime as dt

    folder = f"{scratch}/windows-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    ts = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)

    def ev(ip, t):
        return '{"ipaddress": "%s", "time": "2026-05-04 %s"}' % (ip, t)

    # Made-up events (producer wall clock, UTC+7).  First file: window 07:00-07:10
    # and an event at 07:40 that moves the watermark past 07:10.
    _landed_file(f"{folder}/a.parquet", [(ev("10.0.0.1", "07:01:00"), 0, ts), (ev("10.0.0.1", "07:05:00"), 1, ts),
                                        (ev("10.0.0.2", "07:40:00"), 2, ts)])
    w = f"{scratch}/windows-out-{uuid.uuid4().hex[:8]}"
    src = TopicSource(path=folder, max_files_per_trigger=1)
    run_queries([jobs.start_windowed_ip_counts(spark, src, f"{w}/out", f"{w}/ckpt", trigger=ONCE)])
    # Second file: a late event for the closed window, and one far later.
    _landed_file(f"{folder}/b.parquet", [(ev("10.0.0.1", "07:02:00"), 3, ts), (ev("10.0.0.3", "09:00:00"), 4, ts)])
    run_queries([jobs.start_windowed_ip_counts(spark, src, f"{w}/out", f"{w}/ckpt", trigger=ONCE)])
    rows = {(r["ipaddress"], r["window_start"].astimezone(dt.timezone.utc).hour, r["window_start"].minute): r["count"]
            for r in spark.read.parquet(f"{w}/out").collect()}
    assert rows[("10.0.0.1", 0, 0)] == 2  # 07:00 at UTC+7 is 00:00 UTC; the late 07:02 event is dropped
    assert rows[("10.0.0.2", 0, 40)] == 1
    assert ("10.0.0.3", 2, 0) not in rows  # its window is still open


def test_quarantine_routes_every_record(spark, odd_dir, scratch):
    folder = f"{scratch}/quarantine-in-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    pq.write_table(pq.read_table(f"{odd_dir}/topic_log.parquet"), f"{folder}/x.parquet")
    w = f"{scratch}/quarantine-{uuid.uuid4().hex[:8]}"
    run_queries([jobs.start_quarantine(spark, TopicSource(path=folder), w, f"{w}-ckpt", ONCE)])
    good = spark.read.parquet(f"{w}/events")
    bad = spark.read.parquet(f"{w}/quarantine")
    reasons = batch.quarantine_bad_records(spark, odd_dir)
    assert good.count() == reasons.where("reason IS NULL").count()
    assert sorted(map(tuple, bad.select("offset", "partition", "reason").collect())) == sorted(
        map(tuple, reasons.where("reason IS NOT NULL").select("offset", "partition", "reason").collect()))
    assert bad.where("value IS NULL AND reason <> 'null_value'").count() == 0


def test_compacted_change_log_reads_the_same_rows(spark, odd_dir, scratch):
    from threatflow.streaming.runner import compact_delta_table

    folder = f"{scratch}/compact-in-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    table = pq.read_table(f"{odd_dir}/topic_log.parquet")
    third = table.num_rows // 3
    src = TopicSource(path=folder, max_files_per_trigger=1)
    w = f"{scratch}/compact-{uuid.uuid4().hex[:8]}"
    for i in range(3):
        part = table.slice(i * third, third if i < 2 else table.num_rows - 2 * third)
        pq.write_table(part, f"{folder}/p{i}.parquet")
        run_queries([jobs.start_persist_ip_stats(spark, src, f"{w}/out", f"{w}/ckpt", ONCE)])
        if i == 1:
            assert compact_delta_table(spark, f"{w}/out", ["ipaddress"]) is not None
    got = _key(read_delta_table(spark, f"{w}/out", ["ipaddress"]).collect(), ["ipaddress"])
    exp = _key(batch.ip_stats(spark, odd_dir).collect(), ["ipaddress"])
    assert set(got) == set(exp)
    for k, e in exp.items():
        assert got[k]["count"] == e["count"]
        assert (got[k]["avg_score"] is None and e["avg_score"] is None) or _eq(got[k]["avg_score"], e["avg_score"])
    compact_delta_table(spark, f"{w}/out", ["ipaddress"])
    again = _key(read_delta_table(spark, f"{w}/out", ["ipaddress"]).collect(), ["ipaddress"])
    assert {k: v["count"] for k, v in again.items()} == {k: v["count"] for k, v in got.items()}


def test_replayed_batch_ids_change_nothing(spark, scratch):
    from threatflow.streaming.jobs import _write_snapshot, write_changes

    # Made-up per-address rows standing in for one micro-batch's output.
    batch_rows = spark.createDataFrame([("10.0.0.1", 3, 50.0), ("10.0.0.2", 1, None)],
                                       "ipaddress string, count long, avg_score double")
    for writer_of, reader in ((_write_snapshot, lambda out: latest_snapshot(spark, out)),
                              (write_changes, lambda out: read_delta_table(spark, out, ["ipaddress"]))):
        out = f"{scratch}/replay-{uuid.uuid4().hex[:8]}"
        write = writer_of(out)
        write(batch_rows, 0)
        first = sorted(map(tuple, reader(out).collect()), key=repr)
        write(batch_rows, 0)
        assert sorted(map(tuple, reader(out).collect()), key=repr) == first
        assert spark.read.parquet(out).count() == 2


def test_tail_reads_new_records_and_new_partitions(spark, scratch):
    import datetime as dt

    folder = f"{scratch}/tail-in-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    t0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    # Made-up records: partition 0 published before the first start.
    _landed_file(f"{folder}/a.parquet", [('{"ipaddress": "10.0.0.1"}', o, t0) for o in range(3)])
    w = f"{scratch}/tail-out-{uuid.uuid4().hex[:8]}"
    src = TopicSource(path=folder)
    start = "2026-05-05 00:00:00"
    run_queries([jobs.start_tail_topic(spark, src, f"{w}/out", f"{w}/ckpt", f"{w}/pos", start, ONCE)])
    assert spark.read.parquet(f"{w}/out").count() == 0
    later = t0 + dt.timedelta(days=2)
    _landed_file(f"{folder}/b.parquet", [('{"ipaddress": "10.0.0.2"}', o, later) for o in (3, 4)])
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    # A partition that appears only after the first start is read from its first record.
    pq.write_table(pa.Table.from_pylist([{"key": None, "value": b"{}", "topic": "request-threats", "partition": 5,
                                          "offset": o, "timestamp": t0} for o in (10, 11)], schema),
                   f"{folder}/c.parquet")
    run_queries([jobs.start_tail_topic(spark, src, f"{w}/out", f"{w}/ckpt", f"{w}/pos", None, ONCE)])
    got = sorted((r["partition"], r["offset"]) for r in spark.read.parquet(f"{w}/out").collect())
    assert got == [(0, 3), (0, 4), (5, 10), (5, 11)]


def test_csv_export_keeps_text_that_looks_like_null(spark, scratch):
    """Payloads invented to collide with the mark for null."""
    w = f"{scratch}/marks-{uuid.uuid4().hex[:8]}"
    payloads = ["\\N", "\\\\N", "", None, " N ", "a,\"b\"\n\\"]
    rows = [(b"threat_metrix", json.dumps({"origin_payload": p}).encode(), "request-threats", 0, k, dt.datetime(2026, 1, 1, 0, 0, k)) for k, p in enumerate(payloads)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{w}/log")
    run_queries([jobs.start_threat_csv_export(spark, TopicSource(path=f"{w}/log"), f"{w}/out", f"{w}/ckpt", trigger=ONCE)])
    assert [r["origin_payload"] for r in sorted(read_csv(spark, f"{w}/out/batch_id=*").collect())] == payloads


def test_whole_aggregate_is_printed_after_each_batch(spark, odd_dir):
    printed = io.StringIO()
    stream = jobs.events.parse_events(jobs.read_topic_stream(spark, TopicSource(path=f"{odd_dir}/topic_log.parquet")), fields=["ipaddress"])
    with contextlib.redirect_stdout(printed):
        run_queries([jobs.start_console_aggregate(jobs.running_ip_counts(stream), f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/ckpt", ONCE)])
    lines = printed.getvalue().split("Batch ")[-1].splitlines()
    assert lines[0].endswith(": ipaddress, count")
    assert sorted(lines[1:]) == sorted(f"{r['ipaddress']} | {r['count']}" for r in batch.ip_counts(spark, odd_dir).collect())


def test_snapshots_equal_the_batch_views(spark, odd_dir):
    plot = batch.plot_last_events(spark, odd_dir)
    assert sorted(streams.rolling_last_events(spark, odd_dir).select(*plot.columns).collect()) == sorted(plot.collect())
    chart = batch.dashboard_chart_points(spark, odd_dir)
    kept = streams.rolling_chart_points(spark, odd_dir)
    assert kept.columns == chart.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, chart.collect()))
