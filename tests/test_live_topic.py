"""Batch jobs and publishing on a live topic, with a stand-in for the brokers."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from threatflow.plans import batch
from threatflow.schema import DEFAULT_TOPIC, ENVELOPE
from threatflow.sinks import topic as sink
from threatflow.sources import TopicSource, live_tables, offset_ranges, tables
from threatflow.sources import topic as topics

SOURCE = TopicSource(bootstrap_servers="broker:9092", topic=DEFAULT_TOPIC)
LANDED = topics.read_log


class Brokers:
    """Records by topic and partition, read through the options given to Spark's Kafka source."""

    def __init__(self, spark, rows):
        self.spark, self.rows, self.asked = spark, rows, []

    def ranges(self, _spark, source):
        found = {}
        for topic, partition, offset in ((r[2], r[3], r[4]) for r in self.rows):
            if topic in source.topic.split(","):
                first, end = found.setdefault(topic, {}).get(partition, (offset, offset + 1))
                found[topic][partition] = (min(first, offset), max(end, offset + 1))
        return found

    def read(self, spark, source):
        if not source.is_kafka:
            return LANDED(spark, source)
        opts = topics.kafka_options(source, False)
        self.asked.append(opts)
        first, end = json.loads(opts["startingOffsets"]), json.loads(opts["endingOffsets"])
        inside = lambda r: r[2] in end and first[r[2]][str(r[3])] <= r[4] < end[r[2]][str(r[3])]
        return self.spark.createDataFrame([r for r in self.rows if inside(r)], ENVELOPE)

    def append(self, records):
        last = max((r[4] for r in self.rows), default=-1)
        at = self.rows[0][5]
        self.rows += [(r["key"], r["value"], DEFAULT_TOPIC, 0, last + k, at) for k, r in enumerate(records, 1)]


@pytest.fixture
def brokers(spark, odd_dir, monkeypatch):
    log = topics.drop_landed_copies(spark.read.schema(ENVELOPE).parquet(f"{odd_dir}/topic_log.parquet"))
    found = Brokers(spark, [tuple(r) for r in log.collect()])
    for module in (tables, sink):
        monkeypatch.setattr(module, "offset_ranges", found.ranges)
    for module in (topics, sink, batch):
        monkeypatch.setattr(module, "read_log", found.read)
    return found


def test_jobs_see_one_log_however_often_they_scan_it(spark, odd_dir, brokers):
    names = ",".join(sorted({r[2] for r in brokers.rows}))
    live = live_tables(spark, topics.TopicSource(bootstrap_servers="broker:9092", topic=names), odd_dir)
    brokers.append([{"key": b"threat_metrix", "value": b"{}"}] * 3)  # too late for this run
    for job in (batch.ip_profile, batch.kind_counts, batch.merge_ip_profiles, batch.consumer_lag):
        got, expected = job(spark, live), job(spark, odd_dir)
        assert got.count() == expected.count()
        columns = [F.round(c, 6) if t == "double" else F.col(c) for c, t in expected.dtypes]
        assert got.select(*columns).exceptAll(expected.select(*columns)).count() == 0
    for topic in names.split(","):
        ends = {json.dumps(json.loads(o["endingOffsets"])[topic]) for o in brokers.asked if topic in o["subscribe"].split(",")}
        assert len(ends) == 1
    with pytest.raises(ValueError, match="only a topic"):
        batch.merge_ip_profiles(spark, live_tables(spark, SOURCE))


def test_a_stopped_publishing_run_sends_nothing_twice(spark, scratch, brokers, monkeypatch):
    # Invented records, two of them equal.
    rows = [(k, b"threat_metrix", b'{"score": %d}' % min(k, 8)) for k in range(10)] + [(10, None, b"x"), (11, b"k", None)]
    records = spark.createDataFrame(rows, "request_id long, key binary, value binary")
    before, ledger = len(brokers.rows), f"{scratch}/live-ledger"

    def send_some(wanted, source):
        brokers.append([r for r in wanted.collect() if r["value"] != b'{"score": 3}'][:-2])
        raise ConnectionError("stopped")

    monkeypatch.setattr(sink, "_send", send_some)
    with pytest.raises(ConnectionError):
        sink.publish_records(spark, records, SOURCE, 0, ledger)
    assert before < len(brokers.rows) < before + len(rows)
    monkeypatch.setattr(sink, "_send", lambda wanted, source: brokers.append(wanted.collect()))
    for _ in range(2):
        sink.publish_records(spark, records, SOURCE, 0, ledger)
        text = lambda r: (repr(r[0]), repr(r[1]))
        got = [(r[0] and bytes(r[0]), r[1] and bytes(r[1])) for r in brokers.rows[before:]]
        assert sorted(map(text, got)) == sorted(map(text, [r[1:] for r in rows]))


def test_ranges_come_from_the_brokers():
    class Client:
        def __init__(self, settings):
            assert settings["bootstrap.servers"] == "broker:9092"

        partitionsFor = lambda self, topic: [SimpleNamespace(partition=lambda k=k: k) for k in range(2)]
        beginningOffsets = lambda self, places: {p: 5 for p in places}
        endOffsets = lambda self, places: {p: 7 + p[1] for p in places}
        close = lambda self: None

    class Properties(dict):
        setProperty = dict.__setitem__

    kafka = SimpleNamespace(
        clients=SimpleNamespace(consumer=SimpleNamespace(KafkaConsumer=Client)),
        common=SimpleNamespace(TopicPartition=lambda topic, k: (topic, k)),
    )
    jvm = SimpleNamespace(java=SimpleNamespace(util=SimpleNamespace(Properties=Properties)), org=SimpleNamespace(apache=SimpleNamespace(kafka=kafka)))
    session = SimpleNamespace(sparkContext=SimpleNamespace(_jvm=jvm))
    assert offset_ranges(session, SOURCE) == {DEFAULT_TOPIC: {0: (5, 7), 1: (5, 8)}}
