"""Checks on the landed log and on records: copies, gaps, bad values, hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatflow.functions.addresses import address_form
from threatflow.functions.codec import decode_text, parse_raw, parse_strict, payload_hash
from threatflow.operators.events import observed
from threatflow.operators.ordered import offset_bucket
from threatflow.schema import IDENTITY, PRODUCER_UTC_OFFSET_HOURS

def landed_duplicates(log: DataFrame) -> DataFrame:
    """Identities held by two or more landed rows, with the number of copies."""
    return (
        log.groupBy(*IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Producer retries: the same key and value bytes appended more than once to
    one partition.  Values are grouped by their SHA-256 and length, so the
    shuffle carries 32 bytes per record instead of the whole value."""
    keyed = records.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        "topic",
        "partition",
        "offset",
        "key",
        F.sha2(F.col("value"), 256).alias("_vh"),
        F.length("value").alias("_vl"),
    )
    return (
        keyed.groupBy("topic", "partition", "key", "_vh", "_vl")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select("topic", "partition", "first_offset", "last_offset", "copies")
    )


def partition_offset_gaps(records: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Per topic partition: records, offset bounds, missing offsets inside the
    range, transport time bounds, and records whose transport time is earlier
    than that of the record at the next lower offset present.

    Partitions are very uneven, so records are compared within offset ranges of
    `bucket_width`; each range keeps its first and last time for its neighbours.
    """
    part = ["topic", "partition"]
    in_range = Window.partitionBy(*part, "range").orderBy("offset")
    ranges = (
        records.select(*part, "offset", "timestamp", offset_bucket("offset", bucket_width).alias("range"))
        .withColumn("before", F.lag("timestamp").over(in_range))
        .groupBy(*part, "range")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count_if(F.col("timestamp") < F.col("before")).alias("backwards"),
            F.min_by("timestamp", "offset").alias("head"),
            F.max_by("timestamp", "offset").alias("tail"),
        )
        .withColumn("before", F.lag("tail").over(Window.partitionBy(*part).orderBy("range")))
    )
    return ranges.groupBy(*part).agg(
        F.sum("records").alias("records"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        (F.max("max_offset") - F.min("min_offset") + 1 - F.sum("records")).alias("missing"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        (F.sum("backwards") + F.count_if(F.col("head") < F.col("before"))).alias("backwards"),
    )


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Why a record cannot be an event: 'null_value', 'invalid_utf8',
    'not_object', or null when it is a valid event object.  Field-level
    problems (missing address, null score) do not quarantine a record."""
    text = decode_text("value")
    staged = records.select(*IDENTITY, "key", "value", "timestamp", text.alias("_text")).select(
        "*", parse_raw("_text", ()).alias("_raw")
    )
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("null_value"))
        .when(F.col("_text").isNull(), F.lit("invalid_utf8"))
        .when(F.col("_raw").isNull(), F.lit("not_object"))
    )
    checked = staged.select(*IDENTITY, "key", "value", "timestamp", reason.alias("reason"))
    r = F.col("reason")
    return observed(
        checked,
        "quarantine_reasons",
        null_value=r == "null_value",
        invalid_utf8=r == "invalid_utf8",
        not_object=r == "not_object",
    )


def verify_payload_hash(events: DataFrame) -> DataFrame:
    """Compare each event's hash with the SHA-256 of its origin payload."""
    hashed = events.select(*IDENTITY, "hash", "origin_payload", payload_hash("origin_payload").alias("expected"))
    expected = F.col("expected")
    status = (
        F.when(F.col("hash").isNull(), F.lit("missing_hash"))
        .when(F.col("origin_payload").isNull(), F.lit("missing_payload"))
        .when(F.col("hash") == expected, F.lit("match"))
        .when(F.lower(F.col("hash")) == expected, F.lit("case_only"))
        .otherwise(F.lit("mismatch"))
    )
    return hashed.select(*IDENTITY, status.alias("status"), "expected")


def event_instant(time_col: str = "time", utc_offset_hours: float = PRODUCER_UTC_OFFSET_HOURS):
    """The instant of a zoneless producer wall-clock time at a fixed UTC offset."""
    total = int(round(utc_offset_hours * 60))
    sign = "+" if total >= 0 else "-"
    offset = f"{sign}{abs(total) // 60:02d}:{abs(total) % 60:02d}"
    text = F.concat(F.col(time_col).cast("string"), F.lit(offset))
    return text.try_cast("timestamp")


def late_events(
    events: DataFrame, min_delay_seconds: float = 60.0, utc_offset_hours: float = PRODUCER_UTC_OFFSET_HOURS
) -> DataFrame:
    """Events that reached the log more than `min_delay_seconds` after their
    own event time (producer wall clock at `utc_offset_hours`)."""
    instant = event_instant("time", utc_offset_hours)
    delay = (F.unix_micros("timestamp") - F.unix_micros(instant)) / F.lit(1_000_000.0)
    return (
        events.where(F.col("time").isNotNull())
        .select(*IDENTITY, "time", "timestamp", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > F.lit(min_delay_seconds))
    )


def json_type_name(v) -> F.Column:
    """JSON type of a variant value: array, boolean, null, number, object, string."""
    t = F.schema_of_variant(v)
    return (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def document_field_inventory(records: DataFrame) -> DataFrame:
    """Top-level field names of strict JSON object values: how many records
    carry each, and the sorted JSON types it takes."""
    docs = observed(records.select(parse_strict("raw").alias("_doc")), "strict_documents")
    docs = docs.where(F.schema_of_variant("_doc").startswith("OBJECT"))
    fields = docs.select(F.explode(F.col("_doc").cast("map<string,variant>")).alias("field", "_v"))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set(json_type_name(F.col("_v")))).alias("types"),
    )


def inferred_value_schema(records: DataFrame) -> DataFrame:
    """One row: the schema merged over every strict JSON object value, as
    Spark's variant type text (fields sorted, types widened where values
    disagree), with the number of objects it was inferred from.  The merge is
    an aggregate with partial results, so it runs in one pass at any size."""
    docs = observed(records.select(parse_strict("raw").alias("_doc")), "strict_documents")
    objects = docs.where(F.schema_of_variant("_doc").startswith("OBJECT"))
    return objects.agg(
        F.count(F.lit(1)).alias("objects"), F.schema_of_variant_agg("_doc").alias("schema")
    )


def address_forms(events: DataFrame) -> DataFrame:
    """Distinct address texts with their form (ipv4, ipv6, other) and events."""
    return (
        events.where(F.col("ipaddress").isNotNull())
        .groupBy("ipaddress")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("ipaddress", address_form("ipaddress").alias("form"), "events")
    )


def kind_counts(records: DataFrame) -> DataFrame:
    """Records per topic and key text (null/invalid keys one group, empty keys
    another), with first and last transport times."""
    return records.groupBy("topic", decode_text("key").alias("key")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def kind_mix_by_hour(records: DataFrame) -> DataFrame:
    """Per UTC hour of the transport time and key text (null/invalid keys one
    group, empty keys another): records and their share of the hour.

    The per-(hour, kind) counts are partially aggregated; the share is taken
    over that small table (hours times kinds), partitioned by hour.
    """
    hour_micros = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    counts = records.groupBy(
        F.timestamp_micros(hour_micros).alias("hour"), decode_text("key").alias("key")
    ).agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("hour"))
    return counts.select("hour", "key", "records", (F.col("records") / total).alias("share"))


# Problem codes of a scored request, in sorted order.
SCORED_REQUEST_PROBLEMS = (
    "flag_null",
    "ip_null",
    "payload_null",
    "score_nan",
    "score_null",
    "score_range",
    "time_null",
)


def scored_request_problems() -> F.Column:
    """Sorted list of reasons a scored request would go out null, NaN or out of
    range; empty when none."""
    s = F.col("score")
    checks = {
        "flag_null": F.col("rbd_xss").isNull() | F.col("rbd_sqli").isNull() | F.col("rbd_unknown").isNull(),
        "ip_null": F.col("client_ip").isNull(),
        "payload_null": F.col("origin_payload").isNull(),
        "score_nan": F.isnan(s),
        "score_null": s.isNull(),
        "score_range": ~F.isnan(s) & ((s < 0) | (s > 100)),
        "time_null": F.col("received_at").isNull(),
    }
    found = F.array(*[F.when(F.coalesce(checks[c], F.lit(False)), F.lit(c)) for c in SCORED_REQUEST_PROBLEMS])
    return F.filter(found, lambda x: x.isNotNull())


def scored_request_checks(scored: DataFrame) -> DataFrame:
    return scored.select("request_id", scored_request_problems().alias("problems"))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the
# log checks above return.
LANDED_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_log
GROUP BY topic, "partition", "offset"
HAVING count(*) >= 2
"""

KIND_COUNTS_SQL = """
SELECT topic, try(decode(key)) AS key, count(*) AS records,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT DISTINCT * FROM topic_log)
GROUP BY topic, try(decode(key))
"""

PARTITION_OFFSET_GAPS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log),
p AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts FROM r)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE "timestamp" < prev_ts) AS backwards
FROM p
GROUP BY topic, "partition"
"""

RETRY_DUPLICATES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM (SELECT DISTINCT * FROM topic_log)
WHERE topic = 'request-threats' AND value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, "partition", key, value
HAVING count(*) >= 2
"""

SCORED_REQUEST_CHECKS_SQL = """
SELECT request_id,
       list_filter([
         CASE WHEN rbd_xss IS NULL OR rbd_sqli IS NULL OR rbd_unknown IS NULL THEN 'flag_null' END,
         CASE WHEN client_ip IS NULL THEN 'ip_null' END,
         CASE WHEN origin_payload IS NULL THEN 'payload_null' END,
         CASE WHEN isnan(score) THEN 'score_nan' END,
         CASE WHEN score IS NULL THEN 'score_null' END,
         CASE WHEN NOT isnan(score) AND (score < 0 OR score > 100) THEN 'score_range' END,
         CASE WHEN received_at IS NULL THEN 'time_null' END
       ], lambda x: x IS NOT NULL) AS problems
FROM scored_requests
"""
