"""The ban list against a plain walk over each address's records."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force as ref
from threatflow.operators.bans import HOUR, BanRule
from threatflow.plans import streams
from threatflow.sources import TopicSource
from threatflow.streaming.bans import read_bans, start_address_bans
from threatflow.streaming.runner import run_queries


def plain_bans(records, rule=BanRule()):
    by_ip = collections.defaultdict(list)
    for r in records:
        if r["ipaddress"] is not None:
            by_ip[r["ipaddress"]].append(r)
    within, length = (dt.timedelta(microseconds=n) for n in (rule.within, rule.length))
    bans = []
    for ip, own in by_ip.items():
        until, high = None, []
        for r in sorted(own, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
            if until is not None and r["timestamp"] < until:
                bans[-1][3] += 1
                continue
            if ref.usable(r["score"]) is not None and r["score"] > rule.threshold:
                high.append(r["timestamp"])
                if len(high) >= rule.hits and high[-1] - high[-rule.hits] <= within:
                    until, high = high[-1] + length, []
                    bans.append([ip, r["timestamp"], until, 0])
    return sorted(map(tuple, bans))


def listed(bans):
    utc = lambda t: t.astimezone(dt.timezone.utc)
    return sorted((r["ipaddress"], utc(r["banned_at"]), utc(r["banned_until"]), r["blocked_events"]) for r in bans.collect())


def test_bans_of_the_whole_log(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        expected = plain_bans(ref.parsed_records(f"{folder}/topic_log.parquet"))
        assert listed(streams.address_bans(spark, folder)) == expected
    assert expected


def test_late_records_move_bans(spark, scratch):
    """Records made up for the test, landed out of order over several runs of the stream."""
    rng = random.Random(3)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(400):
        score = rng.choice([10.0, 80.0, 95.0, 99.0, None])
        value = {"ipaddress": rng.choice(["10.0.0.1", "10.0.0.1", "10.0.0.2", "10.0.0.3", None]), "score": score}
        at = start + dt.timedelta(minutes=10 * rng.randrange(600))
        rows.append({"key": b"k", "value": json.dumps(value).encode(), "topic": "t", "partition": k % 3, "offset": k, "timestamp": at})
    rule = BanRule(hits=3, within=2 * HOUR, length=5 * HOUR)
    folder = f"{scratch}/bans-{uuid.uuid4().hex[:8]}"
    os.makedirs(f"{folder}/log")
    landed = []
    for k, part in enumerate((rows[:250], rows[250:251], rows[251:])):
        landed += part
        schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC"))])
        pq.write_table(pa.Table.from_pylist(part, schema), f"{folder}/log/{k}.parquet")
        source = TopicSource(path=f"{folder}/log", topic="t", clean=True)
        run_queries([start_address_bans(spark, source, f"{folder}/out", f"{folder}/ckpt", rule, {"availableNow": True})])
        pq.write_table(pa.Table.from_pylist(landed, schema), f"{folder}/all.parquet")
        expected = plain_bans(ref.parsed_records(f"{folder}/all.parquet", "t"), rule)
        assert listed(read_bans(spark, f"{folder}/out", rule)) == expected
    assert len(expected) > 10


def test_no_bans(spark, scratch):
    folder = f"{scratch}/bans-{uuid.uuid4().hex[:8]}"
    os.makedirs(f"{folder}/log")
    row = {"key": None, "value": None, "topic": "t", "partition": 0, "offset": 0, "timestamp": dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)}
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC"))])
    pq.write_table(pa.Table.from_pylist([row], schema), f"{folder}/log/0.parquet")
    source = TopicSource(path=f"{folder}/log", topic="t", clean=True)
    run_queries([start_address_bans(spark, source, f"{folder}/out", f"{folder}/ckpt", trigger={"availableNow": True})])
    assert read_bans(spark, f"{folder}/out").count() == 0
