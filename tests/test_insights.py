"""Reputation, groups, networks, thresholds and history against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import ipaddress
import itertools
import os
import shutil
import uuid

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force as ref
from threatflow.operators import company, thresholds
from threatflow.plans import batch
from threatflow.sinks.topic import publish_missing
from threatflow.sources import TopicSource, read_table

FLAGS = ("rbd_xss", "rbd_sqli", "rbd_unknown")


@pytest.fixture(scope="module")
def recs(odd_dir):
    return ref.parsed_records(f"{odd_dir}/topic_log.parquet")


def _high(r):
    return ref.usable(r["score"]) is not None and r["score"] > 80


def _hit(r):
    return any(r[f] is True for f in FLAGS)


def _same(got, expected):
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert all(ref.same(a, b) for a, b in zip(got[key], values, strict=True)), (key, got[key], values)


def test_request_reputation(spark, odd_dir, recs):
    state = {r["ipaddress"]: r for r in pq.read_table(f"{odd_dir}/ip_profile_state.parquet").to_pylist()}
    by_ip = collections.defaultdict(list)
    for r in recs:
        by_ip[r["ipaddress"]].append(r)
    expected = {}
    for q in pq.read_table(f"{odd_dir}/scored_requests.parquet").to_pylist():
        ip, at = q["client_ip"], q["received_at"]
        if ip is None or at is None:
            expected[q["request_id"]] = (None, None)
            continue
        at = (at - dt.timedelta(hours=7)).replace(tzinfo=dt.timezone.utc)
        before = [r for r in by_ip[ip] if r["timestamp"] < at]
        scores = [r["score"] for r in before if ref.usable(r["score"]) is not None]
        old = state.get(ip, {"event_count": 0, "scored_count": 0, "score_sum": 0})
        n = old["scored_count"] + len(scores)
        expected[q["request_id"]] = (old["event_count"] + len(before), ((old["score_sum"] or 0) + sum(scores)) / n if n else None)
    got = batch.request_reputation(spark, odd_dir).collect()
    assert len(got) == len(expected)
    _same({r["request_id"]: (r["prior_events"], r["prior_avg_score"]) for r in got}, expected)


def test_score_drift(spark, odd_dir, recs):
    daily = collections.defaultdict(list)
    for r in recs:
        if r["ipaddress"] is not None and ref.usable(r["score"]) is not None:
            daily[r["ipaddress"], r["timestamp"].astimezone(dt.timezone.utc).date()].append(r["score"])
    expected = {}
    for (ip, day), scores in daily.items():
        before = [s for k in range(1, 8) for s in daily.get((ip, day - dt.timedelta(days=k)), [])]
        own, trailing = sum(scores) / len(scores), sum(before) / len(before) if before else None
        expected[ip, day] = (own, trailing, None if trailing is None else own - trailing)
    got = {(r["ipaddress"], r["day"]): (r["avg_score"], r["trailing_avg"], r["drift"]) for r in batch.score_drift_by_ip(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert all((a is None) == (b is None) and (a is None or abs(a - b) < 1e-7) for a, b in zip(got[key], values))


def plain_groups(records):
    """Groups of addresses by comparing all pairs of suspicious events."""
    sent = collections.defaultdict(list)
    for r in records:
        if r["ipaddress"] is not None and r["origin_payload"] and (_high(r) or _hit(r)):
            sent[r["origin_payload"]].append(r)
    group = {}
    find = lambda x: x if group.setdefault(x, x) == x else find(group[x])
    linked = set()
    for events in sent.values():
        for a in events:
            for b in events:
                if a["ipaddress"] != b["ipaddress"] and abs(a["timestamp"] - b["timestamp"]) <= dt.timedelta(minutes=10):
                    linked |= {a["ipaddress"], b["ipaddress"]}
                    low, high = sorted([find(a["ipaddress"]), find(b["ipaddress"])])
                    group[high] = low
    sizes = collections.Counter(find(x) for x in linked)
    return {(x, find(x), sizes[find(x)]) for x in linked}


def test_coordinated_addresses(spark, odd_dir, small_dir, recs):
    for folder, records in ((odd_dir, recs), (small_dir, ref.parsed_records(f"{small_dir}/topic_log.parquet"))):
        assert {tuple(r) for r in batch.coordinated_addresses(spark, folder).collect()} == plain_groups(records)
    # Invented events: chains across bucket borders, and one address repeating itself.
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"10.0.0.{k % 7}", "x' or 1=1", 99.0, None, None, None, start + dt.timedelta(minutes=9 * k + (k > 5) * 30)) for k in range(12)]
    rows += [("10.1.1.1", "y", 99.0, None, None, None, start + dt.timedelta(minutes=k)) for k in range(3)]
    names = ["ipaddress", "origin_payload", "score", *FLAGS, "timestamp"]
    events = spark.createDataFrame(rows, "ipaddress string, origin_payload string, score double, rbd_xss boolean, rbd_sqli boolean, rbd_unknown boolean, timestamp timestamp")
    assert {tuple(r) for r in company.coordinated_addresses(events).collect()} == plain_groups([dict(zip(names, r)) for r in rows])


def test_address_risk_solves_its_equation(spark, odd_dir, recs):
    counted = [r for r in recs if r["ipaddress"] is not None and r["origin_payload"] and ref.usable(r["score"]) is not None]
    got = {r["ipaddress"]: (r["own_score"], r["risk"]) for r in batch.address_risk(spark, odd_dir).collect()}
    by_ip, by_payload = collections.defaultdict(list), collections.defaultdict(list)
    for r in counted:
        by_ip[r["ipaddress"]].append(r)
        by_payload[r["origin_payload"]].append(r)
    assert set(got) == set(by_ip)
    heat = {p: sum(got[r["ipaddress"]][1] for r in rs) / len(rs) for p, rs in by_payload.items()}
    for ip, rs in by_ip.items():
        own = sum(r["score"] for r in rs) / len(rs)
        assert ref.same(got[ip][0], own)
        assert abs(got[ip][1] - own / 2 - sum(heat[r["origin_payload"]] for r in rs) / len(rs) / 2) < 1e-5


def plain_networks(records, one_in):
    rows = [(int(ipaddress.IPv4Address(r["ipaddress"])), _high(r)) for r in records if r["form"]]
    total, covered, listed = sum(h for _, h in rows), set(), []
    for bits in range(32, 7, -1):
        groups = collections.defaultdict(list)
        for k, (n, h) in enumerate(rows):
            groups[n >> (32 - bits)].append((k, h))
        new_here = set()
        for prefix, members in groups.items():
            new = [k for k, h in members if h and k not in covered]
            if new and len(new) * one_in >= total:
                name = f"{ipaddress.IPv4Address(prefix << (32 - bits))}/{bits}"
                listed.append((name, len(members), sum(h for _, h in members), len(new)))
                new_here |= set(new)
        covered |= new_here
    return sorted(listed)


def test_attack_networks(spark, odd_dir, recs):
    forms = {r["ipaddress"]: r["form"] for r in batch.address_forms(spark, odd_dir).collect()}
    records = [r | {"form": forms.get(r["ipaddress"]) == "ipv4"} for r in recs]
    for one_in in (100, 7):
        got = batch.attack_networks(spark, odd_dir, one_in=one_in)
        assert sorted(tuple(r) for r in got.collect()) == plain_networks(records, one_in)
    none = spark.createDataFrame([], "ipaddress string, score double")
    assert thresholds.attack_networks(none).count() == 0


def test_threshold_sweep(spark, odd_dir, recs):
    expected = []
    for t in range(101):
        alerts = [r for r in recs if ref.usable(r["score"]) is not None and r["score"] > t]
        hits = sum(map(_hit, alerts))
        expected.append((t, len(alerts), len({r["ipaddress"] for r in alerts} - {None}), hits, sum(map(_hit, recs)) - hits))
    assert sorted(tuple(r) for r in batch.alert_threshold_sweep(spark, odd_dir).collect()) == expected
    empty = spark.createDataFrame([], "ipaddress string, score double, rbd_xss boolean, rbd_sqli boolean, rbd_unknown boolean")
    assert sorted(tuple(r) for r in thresholds.threshold_sweep(empty).collect()) == [(t, 0, 0, 0, 0) for t in range(101)]


def test_complete_history(spark, odd_dir):
    expected = {}
    archive = sorted(pq.read_table(f"{odd_dir}/document_archive.parquet").to_pylist(), key=lambda d: (d["archived_at"], d["doc_id"]), reverse=True)
    for d in archive:
        expected[d["topic"], d["partition"], d["offset"]] = ("archive", d["body"].encode())
    log = pq.read_table(f"{odd_dir}/topic_log.parquet").to_pylist()
    kept_back = {(r["topic"], r["partition"], r["offset"]) for r in log[::5]}
    for r in log:
        if (r["topic"], r["partition"], r["offset"]) not in kept_back:
            expected[r["topic"], r["partition"], r["offset"]] = ("log", r["value"])
    from pyspark.sql import functions as F
    from threatflow.operators.archive import complete_history
    from threatflow.schema import IDENTITY

    gone = spark.createDataFrame(sorted(kept_back), "topic string, partition int, offset long")
    records = batch.read_topic(spark, batch.replace(batch.landed_topic(odd_dir), topic=None)).join(gone, IDENTITY, "left_anti")
    got = complete_history(records, read_table(spark, odd_dir, "document_archive")).collect()
    assert {(r["topic"], r["partition"], r["offset"]): r["source"] for r in got} == {k: v[0] for k, v in expected.items()}
    assert len(got) == len(expected)
    for r in got:
        event = ref.typed(ref.parse_object(expected[r["topic"], r["partition"], r["offset"]][1]))
        assert all(ref.same(r[f], event[f]) for f in ref.FIELDS)
    assert batch.complete_event_history(spark, odd_dir).where(F.col("source") == "log").count() == len({(r["topic"], r["partition"], r["offset"]) for r in log})


def test_missing_requests_are_published_once(spark, odd_dir, scratch):
    folder = f"{scratch}/missing-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    shutil.copy(f"{odd_dir}/topic_log.parquet", f"{folder}/old.parquet")
    source = TopicSource(path=folder)
    scored = read_table(spark, odd_dir, "scored_requests")
    n = batch.publish_missing_requests(spark, odd_dir).count()
    assert 0 < n <= scored.count()
    some = scored.where("request_id % 3 = 0")  # a run that stopped early
    first = publish_missing(spark, some, source, f"{folder}-ledger")
    assert first + publish_missing(spark, scored, source, f"{folder}-ledger") == n
    assert publish_missing(spark, scored, source, f"{folder}-ledger") == 0


def plain_evasions(records, at_least):
    """Every missed payload against every caught one, as a product of 0/1 matrices."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sent = collections.defaultdict(list)
    for r in records:
        if r["origin_payload"] is not None:
            sent[r["origin_payload"]].append(r)
    pieces = {p: {p.translate(lower)[k : k + 4] for k in range(len(p) - 3)} for p in sent}
    place = {piece: k for k, piece in enumerate(set().union(*pieces.values()))}

    def table(texts):
        cells = np.zeros((len(texts), len(place)), np.float32)
        for k, text in enumerate(texts):
            cells[k, [place[piece] for piece in pieces[text]]] = 1
        return cells

    hit = sorted(p for p in sent if pieces[p] and any(map(_hit, sent[p])))
    missed = [p for p in sent if pieces[p] and not any(map(_hit, sent[p]))]
    a, b = table(missed), table(hit)
    shared = (a @ b.T).astype(np.float64)
    similarity = shared / (a.sum(1)[:, None] + b.sum(1)[None, :] - shared)
    best = similarity.argmax(1)  # the first of equals, so the smallest text
    return {
        (p, hit[k], s, len(sent[p]), len({r["ipaddress"] for r in sent[p]} - {None}))
        for p, k, s in zip(missed, best, similarity.max(1))
        if s >= at_least
    }


def test_rule_evasions(spark, odd_dir, small_dir, recs):
    for folder, records in ((odd_dir, recs), (small_dir, ref.parsed_records(f"{small_dir}/topic_log.parquet"))):
        expected = plain_evasions(records, 0.8)
        got = [tuple(r) for r in batch.rule_evasions(spark, folder).collect()]
        assert len(expected) > 10 and len(got) == len(expected) and set(got) == expected
