"""Named batch jobs over a folder of tables.

Each job is ``job(spark, tables_dir, **params) -> DataFrame``: it reads the
tables it needs from `tables_dir`, composes sources and operators, and returns
a lazy DataFrame.  Reading a topic gives each record once.  To read the topic from
Kafka, give ``sources.live_tables(spark, source, folder)`` in place of the folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatflow.functions.codec import decode_text
from threatflow.operators import (
    archive,
    company,
    consumers,
    evasions,
    events,
    monitor,
    profiles,
    publish,
    quality,
    reputation,
    stats,
    thresholds,
)
from threatflow.schema import (
    ARRIVAL_ORDER,
    CHART_POINTS,
    DEFAULT_TOPIC,
    ENVELOPE_COLUMNS,
    EVENT_FIELDS,
    HIGH_SCORE_THRESHOLD,
    PLOT_EVENTS,
    PREDICTION_KIND,
    PRODUCER_UTC_OFFSET_HOURS,
    THREAT_KIND,
    TOP_IPS,
)
from threatflow.sources import (
    CONSUMER_COMMITS,
    DOCUMENT_ARCHIVE,
    IP_PROFILE_STATE,
    SCORED_REQUESTS,
    drop_landed_copies,
    landed_topic,
    read_log,
    read_table,
    read_topic,
)

# ---------------------------------------------------------------- helpers


def topic_events(
    spark: SparkSession,
    tables_dir: str,
    topic: str = DEFAULT_TOPIC,
    fields: Sequence[str] = EVENT_FIELDS,
    kind: str | None = None,
    objects_only: bool = False,
    with_wire_time: bool = False,
    columns: Sequence[str] = ("timestamp", "key", events.VALID),
) -> DataFrame:
    """Parsed events of a topic, one row per record identity.

    Columns: identity, the record `columns` asked for (any of `timestamp`,
    `key` as text, `is_object`), `wire_time` when asked, and the requested
    event fields.
    """
    records = read_topic(spark, landed_topic(tables_dir, topic), kind)
    keep = ["topic", "partition", "offset", *(["timestamp"] if "timestamp" in columns else [])]
    raw = records.select(*keep, *(["key"] if "key" in columns else []), "value")
    parsed = events.parse_events(
        raw,
        fields=fields,
        keep=keep,
        with_key="key" in columns,
        with_validity=True,
        with_wire_time=with_wire_time,
    )
    if objects_only:
        parsed = parsed.where(F.col(events.VALID))
    wanted = ["topic", "partition", "offset", *columns, *(["wire_time"] if with_wire_time else []), *fields]
    return parsed.select(*dict.fromkeys(wanted))


def every_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope rows of all topics, each record identity once."""
    source = landed_topic(tables_dir)
    log = read_log(spark, source)
    return log if source.is_kafka else drop_landed_copies(log)


def topic_records(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The whole retained topic as envelope rows, each record identity once."""
    return read_topic(spark, landed_topic(tables_dir, topic))


# ---------------------------------------------------------------- records


def parse_events_full(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Typed parse of every record into the nine event fields, with identity,
    key text and transport time; bad values give null fields."""
    ev = topic_events(spark, tables_dir, topic, columns=("timestamp", "key"))
    return ev.select("topic", "partition", "offset", "timestamp", "key", *EVENT_FIELDS)


def filter_kind_records(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, key: str = PREDICTION_KIND
) -> DataFrame:
    """Envelope rows of one record kind (exact key bytes)."""
    return read_topic(spark, landed_topic(tables_dir, topic), key)


def blank_to_null_records(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded key and value with empty text as null, white space kept."""
    return events.blank_to_null_records(topic_records(spark, tables_dir, topic))


def decoded_records(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every record with key and value decoded to text, nothing parsed: what
    the raw console stream prints."""
    return events.decode_envelope(topic_records(spark, tables_dir, topic))


def feed_rows(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Live-feed rows of every record: kind, unparsed value text, identity."""
    return events.feed_messages(topic_records(spark, tables_dir, topic))


def consumer_log_lines(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One audit line per record, as the plain consumer prints it."""
    return events.consumer_log_lines(topic_records(spark, tables_dir, topic))


def flat_events(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Time, address and score of every record next to its identity and transport time."""
    return events.flatten_events(topic_records(spark, tables_dir, topic))


def event_marks(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Severity colour and a hit/clear mark per rule flag for every record."""
    ev = topic_events(spark, tables_dir, topic, fields=["score", "rbd_xss", "rbd_sqli", "rbd_unknown"], columns=())
    return monitor.event_marks(ev, threshold)


def quarantine_bad_records(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per record, why its value cannot be an event (null when it can)."""
    records = read_topic(spark, landed_topic(tables_dir, topic))
    return quality.quarantine_reasons(records).select("topic", "partition", "offset", "reason")


def verify_payload_hash(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Hash check of every event object against its origin payload."""
    ev = topic_events(spark, tables_dir, topic, fields=["origin_payload", "hash"], objects_only=True, columns=())
    return quality.verify_payload_hash(ev)


def late_events(
    spark: SparkSession,
    tables_dir: str,
    topic: str = DEFAULT_TOPIC,
    min_delay_seconds: float = 60.0,
    utc_offset_hours: float = PRODUCER_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Events that reached the log well after their own event time."""
    ev = topic_events(spark, tables_dir, topic, fields=["time"], columns=("timestamp",))
    return quality.late_events(ev, min_delay_seconds, utc_offset_hours)


# ---------------------------------------------------------------- profiles


def ip_profile(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, key: str = PREDICTION_KIND) -> DataFrame:
    """Per known address of one kind: count and mean usable score."""
    ev = topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], kind=key, columns=())
    return profiles.ip_profile(ev)


def ip_counts(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records per address over every kind, null address as its own group."""
    return profiles.ip_counts(topic_events(spark, tables_dir, topic, fields=["ipaddress"], columns=()))


def ip_avg_scores(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Mean score per address over every kind (NaN propagates)."""
    return profiles.ip_avg_scores(topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], columns=()))


def ip_stats(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Count and mean score per address over every kind, null address kept."""
    return profiles.ip_stats(topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], columns=()))


def ip_frequencies(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, key: str = PREDICTION_KIND
) -> DataFrame:
    """Records of one kind per known address."""
    return profiles.ip_frequencies(topic_events(spark, tables_dir, topic, fields=["ipaddress"], kind=key, columns=()))


def ip_mean_scores(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, key: str = PREDICTION_KIND
) -> DataFrame:
    """Mean usable score of one kind per known address."""
    return profiles.ip_mean_scores(topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], kind=key, columns=()))


def top_ips(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, key: str = PREDICTION_KIND, n: int = TOP_IPS
) -> DataFrame:
    """The `n` busiest addresses of the profile of one kind."""
    return profiles.top_ips(ip_profile(spark, tables_dir, topic, key), n)


def ip_profile_by_kind(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The profile of every record kind in one pass."""
    return profiles.ip_profile_by_kind(topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], columns=("key",)))


def ip_rule_hits(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per known address: events and true flags per rule."""
    ev = topic_events(spark, tables_dir, topic, fields=["ipaddress", "rbd_xss", "rbd_sqli", "rbd_unknown"], columns=())
    return profiles.ip_rule_hits(ev)


def high_severity_by_ip(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Per known address: events, high-severity events and their share."""
    ev = topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], columns=())
    return profiles.high_severity_by_ip(ev, threshold)


def ip_daily_profile(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Per known address and UTC day: events, high events and mean score."""
    ev = topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], columns=("timestamp",))
    return profiles.ip_daily_profile(ev, threshold)


def merge_ip_profiles(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The stored per-address state upserted with the events of the log."""
    ev = topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], columns=("timestamp",))
    return profiles.merge_ip_profiles(read_table(spark, tables_dir, IP_PROFILE_STATE), ev)


def new_addresses(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Active addresses the stored state has never seen."""
    ev = topic_events(spark, tables_dir, topic, fields=["ipaddress"], columns=("timestamp",))
    return profiles.new_addresses(ev, read_table(spark, tables_dir, IP_PROFILE_STATE))


def latest_event_per_ip(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Each known address's most recently arrived event."""
    ev = topic_events(spark, tables_dir, topic, fields=["time", "ipaddress", "score"], columns=("timestamp",))
    return monitor.latest_event_per_ip(ev, threshold=threshold)


def request_reputation(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per scored request, what was known of its address when it came in."""
    ev = topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], columns=("timestamp",))
    requests, state = (read_table(spark, tables_dir, t) for t in (SCORED_REQUESTS, IP_PROFILE_STATE))
    return reputation.request_reputation(requests, ev, state)


def score_drift_by_ip(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per address and day, how far its mean score moved from the seven days before."""
    return reputation.score_drift(topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], columns=("timestamp",)))


def coordinated_addresses(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, minutes: float = 10) -> DataFrame:
    """Groups of addresses that send the same suspicious payload within minutes."""
    fields = ["ipaddress", "origin_payload", "score", "rbd_xss", "rbd_sqli", "rbd_unknown"]
    return company.coordinated_addresses(topic_events(spark, tables_dir, topic, fields=fields, columns=("timestamp",)), minutes)


def address_risk(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each address rated by its own scores and by those who send the same payloads."""
    return company.address_risk(topic_events(spark, tables_dir, topic, fields=["ipaddress", "origin_payload", "score"], columns=()))


def attack_networks(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, one_in: int = 100) -> DataFrame:
    """The networks behind high-severity events that are worth blocking."""
    return thresholds.attack_networks(topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], columns=()), one_in)


def alert_threshold_sweep(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """What each alert threshold from 0 to 100 would raise, catch and miss."""
    fields = ["ipaddress", "score", "rbd_xss", "rbd_sqli", "rbd_unknown"]
    return thresholds.threshold_sweep(topic_events(spark, tables_dir, topic, fields=fields, columns=()))


def rule_evasions(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, at_least: float = 0.8) -> DataFrame:
    """Payloads that no rule flagged although they closely resemble one that a rule did flag."""
    fields = ["ipaddress", "origin_payload", "rbd_xss", "rbd_sqli", "rbd_unknown"]
    return evasions.rule_evasions(topic_events(spark, tables_dir, topic, fields=fields, columns=()), at_least)


# ---------------------------------------------------------------- monitors


def plot_last_events(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, key: str = THREAT_KIND, n: int = PLOT_EVENTS
) -> DataFrame:
    """The latest `n` event objects of one kind with the plot's labels."""
    ev = topic_events(spark, tables_dir, topic, kind=key, objects_only=True, columns=("timestamp",))
    return monitor.plot_last_events(ev, n)


def dashboard_chart_points(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, n: int = CHART_POINTS
) -> DataFrame:
    """The latest `n` score points of any kind for the live chart."""
    ev = topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], with_wire_time=True, columns=("timestamp",))
    return monitor.chart_points(ev, n)


def score_series(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One chart point for every record, with the columns that order them."""
    ev = topic_events(spark, tables_dir, topic, fields=["ipaddress", "score"], with_wire_time=True, columns=("timestamp",))
    return monitor.score_series(ev)


def dashboard_event_table(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Every event newest first with position and severity colour."""
    ev = topic_events(spark, tables_dir, topic, fields=["ipaddress", "score", "hash"], with_wire_time=True, columns=("timestamp",))
    return monitor.event_table(ev.select(*ARRIVAL_ORDER, "topic", "wire_time", "ipaddress", "score", "hash"),
                               threshold=threshold)


def first_per_batch(
    spark: SparkSession,
    tables_dir: str,
    topic: str = DEFAULT_TOPIC,
    key: str | None = PREDICTION_KIND,
    batch_seconds: int = 1,
) -> DataFrame:
    """The old profiler's habit, reproduced on a replay: micro-batches are
    `batch_seconds` of transport time; only each batch's first record (by
    arrival) is kept, and the key filter runs after that."""
    identity = ["topic", "partition", "offset"]
    records = read_topic(spark, landed_topic(tables_dir, topic))
    batch_id = F.floor(F.unix_micros("timestamp") / F.lit(int(batch_seconds) * 1_000_000)).alias("batch_id")
    first = monitor.first_per_batch(records.select(*ARRIVAL_ORDER, "topic", batch_id), "batch_id")
    kept = events.filter_kind(records, key).join(first.select(*identity), identity, "left_semi")
    return events.decode_envelope(kept).withColumn("batch_id", batch_id)


# ---------------------------------------------------------------- stats


def score_histogram(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Events per kind and score bucket of width ten."""
    return stats.score_histogram(topic_events(spark, tables_dir, topic, fields=["score"], objects_only=True, columns=("key",)))


def approx_score_quantiles(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Approximate median, 90th and 99th percentile of scores per kind."""
    return stats.approx_score_quantiles(topic_events(spark, tables_dir, topic, fields=["score"], objects_only=True, columns=("key",)))


def approx_distinct_ips_daily(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Events and approximate distinct addresses per UTC day."""
    return stats.approx_distinct_ips_daily(topic_events(spark, tables_dir, topic, fields=["ipaddress"], columns=("timestamp",)))


def flag_combinations(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Events and mean score per combination of the three rule flags."""
    ev = topic_events(
        spark, tables_dir, topic, fields=["score", "rbd_xss", "rbd_sqli", "rbd_unknown"], objects_only=True, columns=()
    )
    return stats.flag_combinations(ev)


def rule_hit_counts(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per kind: events and hits per rule flag."""
    ev = topic_events(spark, tables_dir, topic, fields=["rbd_xss", "rbd_sqli", "rbd_unknown"], objects_only=True, columns=("key",))
    return stats.rule_hit_counts(ev)


def payload_spread(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, min_ips: int = 2) -> DataFrame:
    """Payload hashes sent from several addresses."""
    return stats.payload_spread(topic_events(spark, tables_dir, topic, fields=["ipaddress", "hash"], columns=("timestamp",)), min_ips)


def ip_activity_sessions(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, gap_minutes: float = 30.0
) -> DataFrame:
    """Per address, bursts of events less than `gap_minutes` apart."""
    ev = topic_events(spark, tables_dir, topic, fields=["time", "ipaddress", "score"], columns=())
    return stats.activity_sessions(ev, gap_minutes)


def hourly_threat_summary(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Per event-time hour: events, high events, distinct addresses, mean score."""
    ev = topic_events(spark, tables_dir, topic, fields=["time", "ipaddress", "score"], columns=())
    return stats.hourly_threat_summary(ev, threshold)


def address_forms(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct address texts with their form and event counts."""
    return quality.address_forms(topic_events(spark, tables_dir, topic, fields=["ipaddress"], columns=()))


def document_field_inventory(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Top-level JSON field names actually sent, with record counts and types."""
    records = read_topic(spark, landed_topic(tables_dir, topic)).select("topic", "partition", "offset", "value")
    return quality.document_field_inventory(records.select(decode_text("value").alias("raw")))


def inferred_value_schema(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The schema actually sent, merged over every strict JSON object value."""
    records = read_topic(spark, landed_topic(tables_dir, topic)).select("topic", "partition", "offset", "value")
    return quality.inferred_value_schema(records.select(decode_text("value").alias("raw")))


# ---------------------------------------------------------------- log health


def landed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities landed more than once, over every topic."""
    log = read_log(spark, landed_topic(tables_dir)).select("topic", "partition", "offset")
    return quality.landed_duplicates(log)


def retry_duplicates(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Producer retries: identical records at several offsets of a partition."""
    records = read_topic(spark, landed_topic(tables_dir, topic)).select("topic", "partition", "offset", "key", "value")
    return quality.retry_duplicates(records)


def kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and key text with first and last transport times."""
    log = every_topic(spark, tables_dir).select("topic", "partition", "offset", "key", "timestamp")
    return quality.kind_counts(log)


def kind_mix_by_hour(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per transport-time hour, each record kind's records and share."""
    records = read_topic(spark, landed_topic(tables_dir, topic)).select("topic", "partition", "offset", "key", "timestamp")
    return quality.kind_mix_by_hour(records)


def partition_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, missing offsets, time running backwards."""
    log = every_topic(spark, tables_dir).select("topic", "partition", "offset", "timestamp")
    return quality.partition_offset_gaps(log)


def resolve_start(records: DataFrame, start: str | dt.datetime | None) -> F.Column:
    """The start instant as a literal; by default halfway through the retained
    log (one scalar aggregated on the cluster)."""
    if isinstance(start, dt.datetime):
        return F.lit(start)
    if start is not None:
        return F.lit(start).cast("timestamp")
    mid = records.agg(
        ((F.unix_micros(F.min("timestamp")) + F.unix_micros(F.max("timestamp"))) / 2).cast("long").alias("m")
    ).first()["m"]
    return F.timestamp_micros(F.lit(mid))


def replay_from_time(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, start: str | dt.datetime | None = None
) -> DataFrame:
    """Every record of each partition from its first record (by offset) whose
    transport time is at or after `start` (default: the log's midpoint); later
    offsets are kept even when their transport time is earlier."""
    records = read_topic(spark, landed_topic(tables_dir, topic))
    s = resolve_start(records, start)
    # One row per partition: bounded by the topic's partition count.
    firsts = (
        records.where(F.col("timestamp") >= s)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_from"))
    )
    return (
        records.join(F.broadcast(firsts), ["topic", "partition"])
        .where(F.col("offset") >= F.col("_from"))
        .select(*ENVELOPE_COLUMNS)
    )


def tail_positions(records: DataFrame, start: F.Column) -> DataFrame:
    """Per partition, where a consumer first started at `start` begins: one past
    the largest offset published at or before it, or the earliest record."""
    return records.groupBy("topic", "partition").agg(
        F.coalesce(
            F.max(F.when(F.col("timestamp") <= start, F.col("offset"))) + 1, F.min("offset")
        ).alias("start_offset")
    )


def tail_topic(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, start: str | dt.datetime | None = None
) -> DataFrame:
    """Only the records published after a consumer first started at `start`
    (default: the log's midpoint)."""
    records = read_topic(spark, landed_topic(tables_dir, topic))
    positions = tail_positions(records, resolve_start(records, start))
    # One row per partition: bounded by the topic's partition count.
    return (
        records.join(F.broadcast(positions), ["topic", "partition"])
        .where(F.col("offset") >= F.col("start_offset"))
        .select(*ENVELOPE_COLUMNS)
    )


# ---------------------------------------------------------------- consumers


def consumer_lag(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """How far each consumer group is behind on each partition."""
    records = read_topic(spark, landed_topic(tables_dir, topic)).select("topic", "partition", "offset")
    return consumers.consumer_lag(records, read_table(spark, tables_dir, CONSUMER_COMMITS), topic)


def resume_from_commits(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, group: str = "csv-exporter"
) -> DataFrame:
    """Records a consumer group still has to process after a stop."""
    records = read_topic(spark, landed_topic(tables_dir, topic)).select("topic", "partition", "offset", "timestamp")
    return consumers.resume_from_commits(records, read_table(spark, tables_dir, CONSUMER_COMMITS), group)


def offset_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return consumers.offset_resets(read_table(spark, tables_dir, CONSUMER_COMMITS))


# ---------------------------------------------------------------- archive


def archive_documents(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Archive rows of every record (batch form of the archiver)."""
    return archive.to_documents(topic_records(spark, tables_dir, topic))


def archive_missing_records(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records not yet in the document archive, as archive rows."""
    records = topic_records(spark, tables_dir, topic)
    return archive.missing_from_archive(records, read_table(spark, tables_dir, DOCUMENT_ARCHIVE))


def dedupe_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document archive without copies stored by restarts."""
    return archive.dedupe_archive(read_table(spark, tables_dir, DOCUMENT_ARCHIVE))


def complete_event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of the retained log and, where the log no longer has it, of the archive."""
    log = read_topic(spark, replace(landed_topic(tables_dir), topic=None))
    return archive.complete_history(log, read_table(spark, tables_dir, DOCUMENT_ARCHIVE))


def archive_fidelity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each archived document still says what its log record says."""
    log = every_topic(spark, tables_dir).select("topic", "partition", "offset", "value")
    return archive.archive_fidelity(read_table(spark, tables_dir, DOCUMENT_ARCHIVE), log)


# ---------------------------------------------------------------- publishing


def assemble_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-field wire event of every scored request."""
    return publish.assemble_events(read_table(spark, tables_dir, SCORED_REQUESTS))


def publish_scored_requests(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, key: str = THREAT_KIND
) -> DataFrame:
    """Topic records (key, JSON value, topic) for every scored request."""
    evs = publish.assemble_events(read_table(spark, tables_dir, SCORED_REQUESTS))
    return publish.to_topic_records(evs, key, topic)


def publish_missing_requests(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, key: str = THREAT_KIND
) -> DataFrame:
    """Scored requests that an interrupted publishing run left out; ``sinks.topic.publish_missing`` sends them."""
    held = topic_events(spark, tables_dir, topic, kind=key, objects_only=True, columns=())
    missing = publish.missing_requests(read_table(spark, tables_dir, SCORED_REQUESTS), held)
    return missing.select("request_id", "received_at", "client_ip")


def scored_request_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields of each scored request would go out null, NaN or out of range."""
    return quality.scored_request_checks(read_table(spark, tables_dir, SCORED_REQUESTS))
