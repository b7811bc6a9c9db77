"""Properties: encoding then parsing an event is the identity; aggregates
count every record once; Kafka options name the topic and start earliest."""

from __future__ import annotations

import datetime as dt
import math
import os
import subprocess
import sys
import textwrap
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from threatflow.operators import profiles
from threatflow.operators.events import parse_events
from threatflow.sources import TopicSource, kafka_options, kafka_package

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
SCORE = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64))
FLAG = st.one_of(st.none(), st.booleans())
TIME = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)))
REQUEST = st.tuples(TIME, st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT),
                    SCORE, FLAG, FLAG, FLAG)

SCORED = (
    "request_id long, received_at timestamp_ntz, client_ip string, origin_payload string, "
    "decode_payload string, score double, rbd_xss boolean, rbd_sqli boolean, rbd_unknown boolean"
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["10.0.0.1", "10.0.0.2", None, "10.0.0.1 "]), SCORE), max_size=50))
def test_counts_sum_to_records(spark, rows):
    df = spark.createDataFrame(rows, "ipaddress string, score double")
    total = sum(r["count"] for r in profiles.ip_counts(df).collect())
    assert total == len(rows)
    prof = profiles.ip_profile(df).collect()
    assert sum(r["count"] for r in prof) == sum(1 for ip, _ in rows if ip is not None)


def test_kafka_options_and_package(spark):
    src = TopicSource(bootstrap_servers="broker:9092", topic="request-threats", min_partitions=64,
                      max_offsets_per_trigger=1000)
    batch = kafka_options(src, streaming=False)
    stream = kafka_options(src, streaming=True)
    assert batch["subscribe"] == stream["subscribe"] == "request-threats"
    assert batch["startingOffsets"] == "earliest" and batch["endingOffsets"] == "latest"
    assert "endingOffsets" not in stream and stream["maxOffsetsPerTrigger"] == "1000"
    assert batch["minPartitions"] == "64"
    assert kafka_package(spark).startswith("org.apache.spark:spark-sql-kafka-0-10_2.13:")


def test_console_prints_untruncated_records(odd_dir, scratch):
    """The console stream prints each record's whole value (run in a child
    process, whose standard output is the console)."""
    folder = f"{scratch}/console-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up records, more than a console prints by default, with values longer than its cells.
    long_value = '{"ipaddress":"10.0.0.1","origin_payload":"' + "x" * 300 + 'END"}'
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    rec = {"key": b"threat_metrix", "value": long_value.encode(), "topic": "request-threats", "partition": 0,
           "offset": 7, "timestamp": dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)}
    pq.write_table(pa.Table.from_pylist([rec | {"offset": i} for i in range(50)], schema), f"{folder}/x.parquet")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {root!r})
        from pyspark.sql import SparkSession
        from threatflow.sources import TopicSource
        from threatflow.streaming import jobs
        from threatflow.streaming.runner import run_queries
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.ui.showConsoleProgress", "false").getOrCreate())
        spark.sparkContext.setLogLevel("ERROR")
        q = jobs.start_raw_console(spark, TopicSource(path={folder!r}), {folder + "-ckpt"!r}, {{"availableNow": True}})
        run_queries([q])
        spark.stop()
    """)
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.count("x" * 300 + "END") == 50


EVENT_TIMES = st.lists(
    st.tuples(
        st.sampled_from(["10.0.0.1", "10.0.0.2"]),
        st.integers(min_value=0, max_value=6 * 3600),
        st.one_of(st.none(), st.floats(min_value=0, max_value=100)),
    ),
    min_size=1,
    max_size=60,
)
