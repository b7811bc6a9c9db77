"""Batch jobs against brute-force Python versions on the odd tables (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from tests import brute_force as ref
from threatflow.plans import batch, streams

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def recs(odd_dir):
    return ref.parsed_records(f"{odd_dir}/topic_log.parquet")


def _rows(df, key):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d[k] for k in key)] = d
    return out


def _check(got: dict, exp: dict, cols):
    assert set(got) == set(exp), (set(got) ^ set(exp))
    for k, e in exp.items():
        for c in cols:
            assert ref.same(got[k][c], e[c]), (k, c, got[k][c], e[c])


def _mean(values):
    vals = [v for v in values if v is not None and not math.isnan(v)]
    return sum(vals) / len(vals) if vals else None


def _high(s):
    return s is not None and not math.isnan(s) and s > 80.0


def _utc(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def test_ip_profile_and_top_ips(spark, odd_dir, recs):
    groups = collections.defaultdict(list)
    for r in recs:
        if r["raw_key"] == b"prediction_data" and r["ipaddress"] is not None:
            groups[r["ipaddress"]].append(r["score"])
    exp = {(ip,): {"count": len(s), "avg_score": _mean(s)} for ip, s in groups.items()}
    _check(_rows(batch.ip_profile(spark, odd_dir), ["ipaddress"]), exp, ["count", "avg_score"])
    top = sorted(exp.items(), key=lambda kv: (-kv[1]["count"], kv[0][0].encode("utf-8")))[:20]
    got = batch.top_ips(spark, odd_dir).orderBy("rank").collect()
    assert [(r["rank"], r["ipaddress"], r["count"]) for r in got] == [
        (i + 1, k[0], v["count"]) for i, (k, v) in enumerate(top)
    ]


def test_all_history_counts_and_means(spark, odd_dir, recs):
    groups = collections.defaultdict(list)
    for r in recs:
        groups[r["ipaddress"]].append(r["score"])
    got = _rows(batch.ip_stats(spark, odd_dir), ["ipaddress"])
    assert sum(g["count"] for g in got.values()) == len(recs)
    for ip, scores in groups.items():
        g = got[(ip,)]
        assert g["count"] == len(scores)
        present = [s for s in scores if s is not None]
        if not present:
            assert g["avg_score"] is None
        elif any(math.isnan(s) for s in present):
            assert math.isnan(g["avg_score"])
        else:
            assert ref.same(g["avg_score"], sum(present) / len(present))


def test_severity_and_rule_hits(spark, odd_dir, recs):
    per_ip = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in recs:
        if r["ipaddress"] is None:
            continue
        p = per_ip[r["ipaddress"]]
        p[0] += 1
        p[1] += _high(r["score"])
        p[2] += r["rbd_xss"] is True
        p[3] += r["rbd_sqli"] is True
        p[4] += r["rbd_unknown"] is True
    sev = _rows(batch.high_severity_by_ip(spark, odd_dir), ["ipaddress"])
    hits = _rows(batch.ip_rule_hits(spark, odd_dir), ["ipaddress"])
    assert set(sev) == {(ip,) for ip in per_ip} == set(hits)
    for ip, p in per_ip.items():
        assert (sev[(ip,)]["events"], sev[(ip,)]["high_events"]) == (p[0], p[1])
        assert ref.same(sev[(ip,)]["high_share"], p[1] / p[0])
        h = hits[(ip,)]
        assert (h["events"], h["xss_hits"], h["sqli_hits"], h["unknown_hits"]) == tuple(p[0:1] + p[2:])


def test_kind_level_counts(spark, odd_dir, recs):
    objs = [r for r in recs if r["is_object"]]
    kinds = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    combos = collections.defaultdict(list)
    buckets = collections.Counter()
    for r in objs:
        k = kinds[r["key"]]
        flags = (r["rbd_xss"], r["rbd_sqli"], r["rbd_unknown"])
        k[0] += 1
        k[1] += flags[0] is True
        k[2] += flags[1] is True
        k[3] += flags[2] is True
        k[4] += any(f is True for f in flags)
        combos[flags].append(r["score"])
        s = ref.usable(r["score"])
        if s is not None:
            b = -1 if s < 0 else 10 if s > 100 else 9 if s == 100 else math.floor(s / 10)
            buckets[(r["key"], b)] += 1
    got = _rows(batch.rule_hit_counts(spark, odd_dir), ["key"])
    assert {k[0]: tuple(v[c] for c in ("events", "xss_hits", "sqli_hits", "unknown_hits", "any_hits"))
            for k, v in got.items()} == {k: tuple(v) for k, v in kinds.items()}
    fc = _rows(batch.flag_combinations(spark, odd_dir), ["rbd_xss", "rbd_sqli", "rbd_unknown"])
    _check(fc, {k: {"events": len(v), "avg_score": _mean(v)} for k, v in combos.items()}, ["events", "avg_score"])
    hist = _rows(batch.score_histogram(spark, odd_dir), ["key", "bucket"])
    assert {k: v["events"] for k, v in hist.items()} == dict(buckets)


def test_marks_and_latest(spark, odd_dir, recs):
    marks = _rows(batch.event_marks(spark, odd_dir), ["topic", "partition", "offset"])
    for r in recs:
        m = marks[(r["topic"], r["partition"], r["offset"])]
        assert m["severity"] == ("high" if _high(r["score"]) else "normal")
        assert m["xss_status"] == ("hit" if r["rbd_xss"] is True else "clear")
    order = sorted(recs, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    latest = {}
    for r in order:
        if r["ipaddress"] is not None:
            latest[r["ipaddress"]] = r
    got = _rows(batch.latest_event_per_ip(spark, odd_dir), ["ipaddress"])
    assert set(got) == {(ip,) for ip in latest}
    for ip, r in latest.items():
        assert got[(ip,)]["offset"] == r["offset"] and got[(ip,)]["partition"] == r["partition"]


def test_arrival_views(spark, odd_dir, recs):
    order = sorted(recs, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    table = batch.dashboard_event_table(spark, odd_dir).collect()
    pos = {(r["partition"], r["offset"]): r["position"] for r in table}
    assert sorted(pos.values()) == list(range(len(order)))
    for i, r in enumerate(order):
        assert pos[(r["partition"], r["offset"])] == len(order) - 1 - i
    points = batch.dashboard_chart_points(spark, odd_dir).orderBy("rank").collect()
    assert [(p["partition"], p["offset"]) for p in points] == [(r["partition"], r["offset"]) for r in order[-16:]]
    threat = [r for r in order if r["raw_key"] == b"threat_metrix" and r["is_object"]]
    plot = batch.plot_last_events(spark, odd_dir).orderBy("rank").collect()
    assert [(p["partition"], p["offset"]) for p in plot] == [(r["partition"], r["offset"]) for r in threat[-5:]]
    for p, r in zip(plot, threat[-5:]):
        assert p["ip_label"] == f"IP: {r['ipaddress'] if r['ipaddress'] is not None else 'null'}"
        assert p["xss_label"] == "XSS: " + ("null" if r["rbd_xss"] is None else str(r["rbd_xss"]))
        assert p["clock"] == (None if r["time"] is None else r["time"].strftime("%H:%M:%S"))


def test_late_events(spark, odd_dir, recs):
    exp = {}
    for r in recs:
        if r["time"] is None:
            continue
        instant = r["time"].replace(tzinfo=UTC) - dt.timedelta(hours=7)
        delay = (r["timestamp"].astimezone(UTC) - instant).total_seconds()
        if delay > 60:
            exp[(r["topic"], r["partition"], r["offset"])] = {"delay_seconds": delay}
    _check(_rows(batch.late_events(spark, odd_dir), ["topic", "partition", "offset"]), exp, ["delay_seconds"])


def test_payload_spread_and_hashes(spark, odd_dir, recs):
    per = collections.defaultdict(lambda: {"events": 0, "ips": set()})
    for r in recs:
        if r["hash"] is None:
            continue
        per[r["hash"]]["events"] += 1
        if r["ipaddress"] is not None:
            per[r["hash"]]["ips"].add(r["ipaddress"])
    exp = {(h,): {"events": v["events"], "distinct_ips": len(v["ips"])} for h, v in per.items() if len(v["ips"]) >= 2}
    _check(_rows(batch.payload_spread(spark, odd_dir), ["hash"]), exp, ["events", "distinct_ips"])
    got = _rows(batch.verify_payload_hash(spark, odd_dir), ["topic", "partition", "offset"])
    objs = [r for r in recs if r["is_object"]]
    assert len(got) == len(objs)
    for r in objs:
        e = ref.sha256(r["origin_payload"])
        st = ("missing_hash" if r["hash"] is None else "missing_payload" if r["origin_payload"] is None
              else "match" if r["hash"] == e else "case_only" if r["hash"].lower() == e else "mismatch")
        assert got[(r["topic"], r["partition"], r["offset"])]["status"] == st


def test_quarantine_reasons(spark, odd_dir):
    got = _rows(batch.quarantine_bad_records(spark, odd_dir), ["topic", "partition", "offset"])
    for r in ref.records(f"{odd_dir}/topic_log.parquet"):
        v = r["value"]
        if v is None or v == b"":
            exp = "null_value"
        elif ref.decode(v) is None:
            exp = "invalid_utf8"
        elif ref.parse_object(v) is None:
            exp = "not_object"
        else:
            exp = None
        assert got[(r["topic"], r["partition"], r["offset"])]["reason"] == exp


def test_state_merge_and_new_addresses(spark, odd_dir, recs):
    state = {r["ipaddress"]: r for r in pq.read_table(f"{odd_dir}/ip_profile_state.parquet").to_pylist()}
    ev = collections.defaultdict(list)
    for r in recs:
        if r["ipaddress"] is not None:
            ev[r["ipaddress"]].append(r)
    got = _rows(batch.merge_ip_profiles(spark, odd_dir), ["ipaddress"])
    assert set(got) == {(ip,) for ip in set(state) | set(ev)}
    for ip in set(state) | set(ev):
        s, rs = state.get(ip), ev.get(ip, [])
        good = [ref.usable(r["score"]) for r in rs if ref.usable(r["score"]) is not None]
        scored = (s["scored_count"] if s else 0) + len(good)
        g = got[(ip,)]
        assert g["event_count"] == (s["event_count"] if s else 0) + len(rs)
        assert g["scored_count"] == scored
        if scored:
            total = ((s["score_sum"] or 0.0) if s else 0.0) + sum(good)
            assert ref.same(g["score_sum"], total) and ref.same(g["avg_score"], total / scored)
        else:
            assert g["score_sum"] is None and g["avg_score"] is None
    new = _rows(batch.new_addresses(spark, odd_dir), ["ipaddress"])
    assert set(new) == {(ip,) for ip in ev if ip not in state}
    for (ip,), g in new.items():
        assert g["events"] == len(ev[ip])


def test_address_forms(spark, odd_dir, recs):
    import ipaddress

    def form(t):
        try:
            ipaddress.IPv4Address(t)
            return "ipv4"
        except ValueError:
            pass
        try:
            ipaddress.IPv6Address(t)
            return "other" if "%" in t else "ipv6"
        except ValueError:
            return "other"

    got = _rows(batch.address_forms(spark, odd_dir), ["ipaddress"])
    counts = collections.Counter(r["ipaddress"] for r in recs if r["ipaddress"] is not None)
    assert set(got) == {(ip,) for ip in counts}
    for (ip,), g in got.items():
        assert (g["form"], g["events"]) == (form(ip), counts[ip]), ip


def test_hourly_and_daily(spark, odd_dir, recs):
    hours = collections.defaultdict(list)
    for r in recs:
        if r["time"] is not None:
            hours[r["time"].replace(minute=0, second=0, microsecond=0)].append(r)
    got = _rows(batch.hourly_threat_summary(spark, odd_dir), ["window_start"])
    assert set(got) == {(h,) for h in hours}
    for h, rs in hours.items():
        g = got[(h,)]
        assert g["events"] == len(rs)
        assert g["high_events"] == sum(_high(r["score"]) for r in rs)
        assert g["distinct_ips"] == len({r["ipaddress"] for r in rs if r["ipaddress"] is not None})
        assert ref.same(g["avg_score"], _mean([r["score"] for r in rs]))
    days = collections.defaultdict(int)
    for r in recs:
        days[r["timestamp"].astimezone(UTC).date()] += 1
    daily = _rows(batch.approx_distinct_ips_daily(spark, odd_dir), ["day"])
    assert {k[0]: v["events"] for k, v in daily.items()} == dict(days)


def test_quantiles_within_rank_tolerance(spark, odd_dir, recs):
    per = collections.defaultdict(list)
    for r in recs:
        if r["is_object"] and ref.usable(r["score"]) is not None:
            per[r["key"]].append(r["score"])
    got = _rows(batch.approx_score_quantiles(spark, odd_dir), ["key"])
    assert set(got) == {(k,) for k in per}
    for k, scores in per.items():
        scores.sort()
        n = len(scores)
        assert got[(k,)]["scored"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(scores) if s == got[(k,)][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_field_inventory(spark, odd_dir):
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

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        return {str: "string", list: "array", dict: "object"}[type(v)]

    exp = collections.defaultdict(lambda: [0, set()])
    for r in ref.records(f"{odd_dir}/topic_log.parquet"):
        text = ref.decode(r["value"])
        doc = strict(text) if text is not None else None
        if isinstance(doc, dict):
            for k, v in doc.items():
                exp[k][0] += 1
                exp[k][1].add(kind(v))
    got = _rows(batch.document_field_inventory(spark, odd_dir), ["field"])
    assert {k[0]: (v["records"], v["types"]) for k, v in got.items()} == {
        k: (n, sorted(t)) for k, (n, t) in exp.items()
    }


def test_daily_profile_and_distinct_estimate(spark, odd_dir, small_dir, recs):
    per = collections.defaultdict(list)
    for r in recs:
        if r["ipaddress"] is not None:
            per[(r["ipaddress"], r["timestamp"].astimezone(UTC).date())].append(r["score"])
    got = _rows(batch.ip_daily_profile(spark, odd_dir), ["ipaddress", "day"])
    _check(
        got,
        {k: {"events": len(v), "high_events": sum(_high(s) for s in v), "avg_score": _mean(v)} for k, v in per.items()},
        ["events", "high_events", "avg_score"],
    )
    for folder, rows in ((odd_dir, recs), (small_dir, ref.parsed_records(f"{small_dir}/topic_log.parquet"))):
        exact = collections.defaultdict(set)
        for r in rows:
            if r["ipaddress"] is not None:
                exact[r["timestamp"].astimezone(UTC).date()].add(r["ipaddress"])
        for (day,), g in _rows(batch.approx_distinct_ips_daily(spark, folder), ["day"]).items():
            n = len(exact[day])
            if n < 100:
                assert g["approx_ips"] == n
            else:
                assert abs(g["approx_ips"] - n) <= 0.05 * n


def test_log_lines_replace_invalid_utf8(spark, odd_dir):
    lines = {(r["topic"], r["partition"], r["offset"]): r["line"] for r in batch.consumer_log_lines(spark, odd_dir).collect()}
    bad = 0
    for r in ref.records(f"{odd_dir}/topic_log.parquet"):
        k = (r["topic"], r["partition"], r["offset"])
        key = "null" if r["key"] is None else r["key"].decode("utf-8", "replace")
        value = "null" if r["value"] is None else r["value"].decode("utf-8", "replace")
        bad += r["value"] is not None and ref.decode(r["value"]) is None
        assert lines[k] == f"{k[0]}:{k[1]}:{k[2]}: key={key} value={value}", k
    assert bad > 0


def test_inferred_schema_names_every_field(spark, odd_dir):
    row = batch.inferred_value_schema(spark, odd_dir).collect()[0]
    fields = {r["field"]: r["records"] for r in batch.document_field_inventory(spark, odd_dir).collect()}
    assert row["objects"] >= max(fields.values())
    assert row["schema"].startswith("OBJECT<")
    for name in fields:
        assert f"{name}:" in row["schema"], name


def test_kind_mix_by_hour(spark, odd_dir):
    per = collections.Counter()
    hours = collections.Counter()
    for r in ref.records(f"{odd_dir}/topic_log.parquet"):
        h = r["timestamp"].astimezone(UTC).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        per[(h, ref.decode(r["key"]))] += 1
        hours[h] += 1
    got = {(_utc(r["hour"]), r["key"]): (r["records"], r["share"]) for r in batch.kind_mix_by_hour(spark, odd_dir).collect()}
    assert set(got) == set(per)
    for (h, k), n in per.items():
        assert got[(h, k)][0] == n and abs(got[(h, k)][1] - n / hours[h]) < 1e-12


def test_simple_views_match_python(spark, odd_dir):
    """Frequencies, means, chart series, flat events and the raw stream against a record-by-record parse."""
    parsed = ref.parsed_records(f"{odd_dir}/topic_log.parquet")
    ident = ["topic", "partition", "offset"]
    key_of = lambda r: tuple(r[c] for c in ident)
    scores = {}
    for e in parsed:
        if e["key"] == "prediction_data" and e["ipaddress"] is not None:
            scores.setdefault(e["ipaddress"], []).append(e["score"])
    frequent = sorted(scores, key=lambda ip: (-len(scores[ip]), ip.encode()))
    assert sorted(tuple(r) for r in batch.ip_frequencies(spark, odd_dir).collect()) == [
        (rank, ip, len(scores[ip])) for rank, ip in enumerate(frequent, 1)
    ]
    means = {r["ipaddress"]: r["avg_score"] for r in batch.ip_mean_scores(spark, odd_dir).collect()}
    assert set(means) == set(scores)
    for ip, found in scores.items():
        usable = [s for s in found if s is not None and s == s]
        assert ref.same(means[ip], sum(usable) / len(usable) if usable else None)
    flat = {key_of(r): r for r in batch.flat_events(spark, odd_dir).collect()}
    assert len(flat) == len(parsed)
    series = batch.score_series(spark, odd_dir)
    assert series.columns == ["seq", *ident, "time", "score", "ipaddress"]
    arrived = sorted(parsed, key=lambda e: (e["timestamp"], e["partition"], e["offset"]))
    points = sorted(series.collect())
    assert [(r["seq"], *key_of(r)) for r in points] == [(k, *key_of(e)) for k, e in enumerate(arrived)]
    assert all(ref.same(r["score"], e["score"]) and r["ipaddress"] == e["ipaddress"] for r, e in zip(points, arrived))
    for e in parsed:
        assert all(ref.same(flat[key_of(e)][f], e[f]) for f in ("time", "ipaddress", "score"))
    raw = streams.raw_records(spark, odd_dir).collect()
    assert len(raw) == len(parsed)
    assert {key_of(r): r["key"] for r in raw} == {key_of(e): e["key"] for e in parsed}
