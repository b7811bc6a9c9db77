"""The typed parse agrees with a record-by-record Python parse."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests import brute_force as ref
from threatflow.functions.codec import format_event_time, parse_event_time, parse_strict, payload_hash
from threatflow.operators.events import parse_events
from threatflow.plans import batch
from threatflow.schema import ENVELOPE


def _compare(spark, tables_dir):
    got = {
        (r["topic"], r["partition"], r["offset"]): r.asDict()
        for r in batch.parse_events_full(spark, tables_dir).collect()
    }
    exp = ref.parsed_records(f"{tables_dir}/topic_log.parquet")
    assert len(got) == len(exp)
    bad = []
    for e in exp:
        g = got[(e["topic"], e["partition"], e["offset"])]
        for f in ["key", *ref.FIELDS]:
            if not ref.same(g[f], e[f], tol=0.0):
                bad.append((e["offset"], f, g[f], e[f]))
    assert not bad, bad[:10]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_parse_matches_python(spark, data_dir, folder):
    _compare(spark, f"{data_dir}/{folder}")


def _envelope(spark, values, keys=None):
    keys = keys or [b"threat_metrix"] * len(values)
    ts = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [(k, v, "request-threats", 0, i, ts) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(rows, ENVELOPE)


# Hand-written values, made up for this test: a strict threshold, null and
# mistyped fields, NaN, repeated names, malformed and non-object values.
EDGE_VALUES = [
    b'{"ipaddress":"10.0.0.1","score":80}',
    b'{"ipaddress":"10.0.0.1","score":90}',
    b'{"ipaddress":"10.0.0.2","score":null}',
    b'{"ipaddress":"10.0.0.3","score":NaN}',
    b'{"ip":"10.0.0.9","score":50}',
    b'{"ipaddress":"10.0.0.4","score":"90","rbd_xss":"true","rbd_sqli":1}',
    b'{"time":"bad","ipaddress":"10.0.0.1","score":100,"x":1}',
    b"not json",
    b"",
    None,
    b'  {"ipaddress":"10.0.0.5"}  \n',
    b'[{"ipaddress":"10.0.0.6"}]',
    b'{"ipaddress":"10.0.0.7"} trailing',
    b'{"ipaddress":"a","ipaddress":"b"}',
    b'{"time":"2026-02-30 01:02:03"}',
    b'{"time":"2026-05-04 01:02:03.123456","rbd_unknown":false}',
    b'{"time":"2026-05-04T01:02:03Z"}',
    b'{"ipaddress":1,"hash":{"a":1},"origin_payload":["x"]}',
    b'{"ipaddress":"\xff"}',
    b'{"score":-0.5,"decode_payload":"caf\\u00e9 \\"q\\" \\n"}',
]


def test_edge_values(spark):
    rows = parse_events(_envelope(spark, EDGE_VALUES), with_validity=True).orderBy("offset").collect()
    by = {r["offset"]: r for r in rows}
    assert by[0]["score"] == 80.0 and by[1]["score"] == 90.0
    assert by[2]["score"] is None and by[2]["ipaddress"] == "10.0.0.2"
    assert math.isnan(by[3]["score"])
    assert by[4]["ipaddress"] is None and by[4]["score"] == 50.0
    assert by[5]["score"] is None and by[5]["rbd_xss"] is None and by[5]["rbd_sqli"] is None
    assert by[6]["time"] is None and by[6]["score"] == 100.0
    for i in (7, 8, 9, 11, 12, 18):
        assert not by[i]["is_object"] and by[i]["ipaddress"] is None
    assert by[10]["is_object"] and by[10]["ipaddress"] == "10.0.0.5"
    assert by[13]["ipaddress"] in ("a", "b")
    assert by[14]["time"] is None
    assert by[15]["time"] == dt.datetime(2026, 5, 4, 1, 2, 3, 123456) and by[15]["rbd_unknown"] is False
    assert by[16]["time"] is None
    assert by[17]["ipaddress"] is None and by[17]["hash"] is None and by[17]["origin_payload"] is None
    assert by[19]["score"] == -0.5 and by[19]["decode_payload"] == 'café "q" \n'


# Made up for this test: values that begin with a whole JSON object but go on, or
# that are JSON only to a lenient reader.
NOT_ONE_OBJECT = [
    '{"ipaddress":"a"}}',
    '{"ipaddress":"a"}{"ipaddress":"b"}',
    '{"ipaddress":"a"} {"ipaddress":"b"}',
    '{"ipaddress":"a"},{"ipaddress":"b"}',
    '{"ipaddress":"a"}],[{"ipaddress":"b"}',
    '{"ipaddress":"a"},{"_end":"1"}],[{"ipaddress":"b"}',
    '{"ipaddress":"a"} junk }',
    '{"ipaddress":"a"}]',
    "{'ipaddress':'a'}",
    '{"ipaddress":"a"',
    '{"ipaddress":"a',
    "5",
    "null",
    " ",
]


def test_only_one_whole_object_counts(spark):
    values = [v.encode() for v in NOT_ONE_OBJECT]
    rows = parse_events(_envelope(spark, values), with_validity=True).collect()
    assert [NOT_ONE_OBJECT[r["offset"]] for r in rows if r["is_object"] or r["ipaddress"] is not None] == []
    texts = spark.createDataFrame([(v,) for v in [*NOT_ONE_OBJECT, ' {"a":[1,2]} ', "[1]", '{"a":NaN}', '{"a":1,"a":2}']], "t string")
    read = texts.select("t", F.to_json(parse_strict("t")).alias("doc")).where("doc is not null").collect()
    assert {r["t"]: r["doc"] for r in read} == {"5": "5", "null": "null", ' {"a":[1,2]} ': '{"a":[1,2]}', "[1]": "[1]"}


def test_time_and_hash_functions(spark):
    df = spark.createDataFrame(
        [("2026-05-04 22:24:29.999999", "abc"), ("2024-03-10 02:30:00", ""), (None, None)], "t string, p string"
    )
    out = df.select(
        format_event_time(parse_event_time("t")).alias("wire"), payload_hash("p").alias("h")
    ).collect()
    assert out[0]["wire"] == "2026-05-04 22:24:29"
    assert out[0]["h"] == ref.sha256("abc")
    assert out[1]["wire"] == "2024-03-10 02:30:00" and out[1]["h"] == ref.sha256("")
    assert out[2]["wire"] is None and out[2]["h"] is None


def test_profile_plan_parses_once_and_pushes_the_kind_filter(spark, small_dir):
    """The kind filter reaches the Parquet scan, the value is parsed once, and
    no Python runs per row."""
    qe = batch.ip_profile(spark, small_dir)._jdf.queryExecution()
    plan = qe.executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert qe.optimizedPlan().toString().count("from_json(") == 1
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(key," in pushed and "EqualTo(topic,request-threats)" in pushed
