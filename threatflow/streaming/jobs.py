"""Long-running Structured Streaming jobs over the threat-event topic.

Each ``start_*`` function builds its query from a ``TopicSource``, writes to a
sink under `out` with its checkpoint under `checkpoint`, and returns the
started ``StreamingQuery``.  The transforms are the same ones the batch jobs
use.  Restarting on the same checkpoint continues where the query stopped:
file sinks commit each batch once, and ``foreachBatch`` writers overwrite a
path named by the batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatflow.files import batch_folders, exists
from threatflow.functions.labels import point_label
from threatflow.operators import archive, events, monitor, profiles, stats
from threatflow.operators.quality import event_instant
from threatflow.schema import (
    ARRIVAL_ORDER,
    EVENT_FIELDS,
    HIGH_SCORE_THRESHOLD,
    PLOT_EVENTS,
    PREDICTION_KIND,
    PRODUCER_UTC_OFFSET_HOURS,
    THREAT_KIND,
)
from threatflow.sinks.csv import export_rows, write_csv
from threatflow.sources.topic import TopicSource, read_topic_stream
from threatflow.streaming.runner import for_each_batch, snapshot_path, with_trigger


def _parsed_stream(spark: SparkSession, source: TopicSource, fields=EVENT_FIELDS, **kw) -> DataFrame:
    return events.parse_events(read_topic_stream(spark, source), fields=fields, **kw)


def _write_snapshot(out: str):
    """foreachBatch writer: the batch's rows (a whole aggregate in complete
    mode) as the snapshot of that batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot_path(out, batch_id))

    return write


# ------------------------------------------------------------ console


def print_rows(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a batch in full, fetching one partition at a time."""
    print(f"Batch {batch_id}: {', '.join(batch.columns)}")
    for row in batch.toLocalIterator():
        print(*row, sep=" | ", flush=True)


def start_raw_console(
    spark: SparkSession, source: TopicSource, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Print each batch's new records, key and value as text, untruncated."""
    return for_each_batch(events.decode_envelope(read_topic_stream(spark, source)), print_rows, checkpoint, trigger)


def start_console_aggregate(agg: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print the whole aggregate after every batch (complete mode)."""
    return for_each_batch(agg, print_rows, checkpoint, trigger, "complete")


# ------------------------------------------------------------ running aggregates


def running_ip_counts(stream: DataFrame) -> DataFrame:
    """All-history records per address (null address as a group); no
    watermark, so state never expires and late events always count."""
    return profiles.ip_counts(stream)


def running_ip_avg_scores(stream: DataFrame) -> DataFrame:
    """All-history mean score per address (NaN propagates)."""
    return profiles.ip_avg_scores(stream)


def start_running_ip_stats(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Both running aggregates from one source definition, each with its own
    checkpoint and progress; every batch publishes the whole aggregate as a
    snapshot under `out/counts` and `out/avg_scores`.  Supervise them with
    ``runner.run_queries`` so that a failure of either stops both."""
    parsed = _parsed_stream(spark, source, fields=["time", "ipaddress", "score"], with_key=False)
    queries = []
    for name, agg in (("counts", running_ip_counts(parsed)), ("avg_scores", running_ip_avg_scores(parsed))):
        queries.append(
            for_each_batch(
                agg, _write_snapshot(f"{out}/{name}"), f"{checkpoint}/{name}", trigger, "complete", None
            )
        )
    return queries


def start_prediction_ip_profile(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    key: str = PREDICTION_KIND,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The per-address count and mean usable score over all records of one
    kind seen so far, published after every batch (one aggregate with both
    measures: a stream-stream join of two aggregates is not allowed)."""
    stream = events.filter_kind(read_topic_stream(spark, source), key)
    parsed = events.parse_events(stream, fields=["ipaddress", "score"], with_key=False)
    return for_each_batch(profiles.ip_profile(parsed), _write_snapshot(out), checkpoint, trigger, "complete")


# ------------------------------------------------------------ upserted tables


def write_changes(out: str):
    """foreachBatch writer for an aggregate in update mode: the batch's changed
    rows (their new totals) go to `out/batch_id=N`, overwriting a replay of
    the same batch.  Each batch writes only what changed, whatever the size of
    the table; ``runner.read_delta_table`` gives the current rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot_path(out, batch_id))

    return write


def _previous_version(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    earlier = [n for n in batch_folders(spark, out) if n < batch_id]
    return spark.read.parquet(snapshot_path(out, earlier[-1])) if earlier else None


def start_persist_ip_stats(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """All-history count and mean score per address (null address kept) as a
    durable table: every batch writes the changed addresses' new totals
    (update mode); ``runner.read_delta_table(spark, out, ["ipaddress"])``
    reads the current table."""
    parsed = _parsed_stream(spark, source, fields=["ipaddress", "score"], with_key=False)
    agg = profiles.ip_stats(parsed)
    return for_each_batch(agg, write_changes(out), checkpoint, trigger, "update")


def start_hourly_partials(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    threshold: float = HIGH_SCORE_THRESHOLD,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per event-time hour and address: events, high events and score sums;
    every batch writes the changed (hour, address) rows.  No watermark: late
    records still count.
    ``stats.rollup_hourly_partials`` turns the table into the hourly summary
    (distinct addresses are exact because the table is keyed by address)."""
    parsed = _parsed_stream(spark, source, fields=["time", "ipaddress", "score"], with_key=False)
    partial = stats.hourly_ip_partials(parsed, threshold)
    return for_each_batch(partial, write_changes(out), checkpoint, trigger, "update")


def start_latest_event_per_ip(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Each known address's last-arrived event, kept current per batch."""
    parsed = _parsed_stream(spark, source, fields=["time", "ipaddress", "score"], with_key=False)
    latest = monitor.latest_event_per_ip(parsed)
    return for_each_batch(latest, write_changes(out), checkpoint, trigger, "update")


# ------------------------------------------------------------ append-only tables


def _append(df: DataFrame, out: str, checkpoint: str, trigger: dict | None, partition_by: list[str] | None = None):
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).start(out)


def start_raw_table(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the rows that the raw console prints to a table, written by the executors."""
    return _append(events.decode_envelope(read_topic_stream(spark, source)), out, checkpoint, trigger)


def start_document_archiver(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    sink_format: str = "parquet",
    sink_options: dict | None = None,
) -> StreamingQuery:
    """Archive every record, whatever its key, as a schemaless document keyed
    by identity, with its raw text; the file sink commits each batch once, so
    a restart adds only records it has not stored.

    With ``sink_format="mongodb"`` (and the MongoDB Spark connector on the
    classpath) the same rows go to a collection named in `sink_options`; the
    identity columns then serve as the document key for idempotent writes.
    """
    docs = archive.to_documents(read_topic_stream(spark, source))
    if sink_format == "parquet":
        return _append(docs, out, checkpoint, trigger)
    writer = (
        docs.writeStream.format(sink_format)
        .options(**(sink_options or {}))
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def start_live_feed(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """A feed table of every record (kind, unparsed value text, identity) that
    monitors read while the stream runs."""
    return _append(events.feed_messages(read_topic_stream(spark, source)), out, checkpoint, trigger)


def start_event_history(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append-only typed event history partitioned by the UTC date of the
    transport time (never null, unlike the event time)."""
    parsed = _parsed_stream(spark, source)
    table = parsed.select(
        "topic", "partition", "offset", "timestamp", "key",
        profiles.utc_day("timestamp").alias("event_date"), *EVENT_FIELDS,
    )
    return _append(table, out, checkpoint, trigger, partition_by=["event_date"])


def start_alert_feed(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    threshold: float = HIGH_SCORE_THRESHOLD,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append events that score high or hit a rule flag, with the reasons."""
    return _append(monitor.alerts(_parsed_stream(spark, source), threshold), out, checkpoint, trigger)


def start_quarantine(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Route each record: valid event objects to `out/events` as typed rows,
    the rest to `out/quarantine` with raw bytes, identity and reason."""
    from threatflow.operators.quality import quarantine_reasons

    def route(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the batch: keep it cached for the second.
        checked = quarantine_reasons(batch).persist()
        try:
            bad = checked.where(F.col("reason").isNotNull())
            good = events.parse_events(checked.where(F.col("reason").isNull()))
            good.write.mode("overwrite").parquet(snapshot_path(f"{out}/events", batch_id))
            bad.write.mode("overwrite").parquet(snapshot_path(f"{out}/quarantine", batch_id))
        finally:
            checked.unpersist()

    return for_each_batch(read_topic_stream(spark, source), route, checkpoint, trigger)


def start_windowed_ip_counts(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    window: str = "10 minutes",
    delay: str = "10 minutes",
    utc_offset_hours: float = PRODUCER_UTC_OFFSET_HOURS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-address counts in event-time windows, each emitted once when the
    watermark (latest event time minus `delay`) passes its end; events later
    than that are dropped.  Event time is the producer's wall clock at
    `utc_offset_hours`, as an instant."""
    # One watermark per query: landed copies share their event time, so they
    # are dropped within the event-time watermark instead of the source's.
    raw = read_topic_stream(spark, replace(source, dedupe_delay=None))
    parsed = events.parse_events(raw, fields=["time", "ipaddress"], with_key=False)
    timed = parsed.select(
        "topic", "partition", "offset", "ipaddress", event_instant("time", utc_offset_hours).alias("event_time")
    ).where(F.col("event_time").isNotNull())
    timed = timed.withWatermark("event_time", delay)
    if source.dedupe_delay and not (source.is_kafka or source.clean):
        timed = timed.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    counts = (
        timed.groupBy(F.window("event_time", window), "ipaddress")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "ipaddress", "count")
    )
    return _append(counts, out, checkpoint, trigger)


# ------------------------------------------------------------ per-batch snapshots and exports


def start_rolling_last_events(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    n: int = PLOT_EVENTS,
    key: str | None = THREAT_KIND,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the latest `n` event objects of one kind (any kind with
    ``key=None``) current: each batch's candidates are merged with the
    previous snapshot and the top `n` by arrival written under the batch id;
    empty batches carry the previous snapshot forward.  Snapshots hold the plot's
    marks and labels and the chart's `label` beside the event."""
    labels = monitor.plot_marks() | {"label": point_label("score", "ipaddress")}
    stream = events.filter_kind(read_topic_stream(spark, source), key)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        parsed = events.parse_events(batch, with_validity=True, with_wire_time=True)
        if key is not None:
            parsed = parsed.where(F.col(events.VALID))
        prev = _previous_version(spark_, out, batch_id)
        cand = parsed if prev is None else prev.drop("rank", *labels).unionByName(parsed)
        monitor.last_events(cand, n).withColumns(labels).write.mode("overwrite").parquet(snapshot_path(out, batch_id))

    return for_each_batch(stream, update, checkpoint, trigger)


def start_threat_csv_export(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    key: str = THREAT_KIND,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Export every event object of one kind to CSV with a gapless 0-based
    `seq` in arrival order.  Batch N continues the numbering from the total
    recorded by batch N-1 and overwrites `out/batch_id=N`, so a replayed batch
    does not duplicate rows and a restart continues `seq`."""
    stream = events.filter_kind(read_topic_stream(spark, source), key)

    def export(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        prev = _previous_version(spark_, f"{out}/_totals", batch_id)
        start = 0 if prev is None else prev.first()["total"]
        parsed = events.parse_events(batch, with_validity=True, with_wire_time=True)
        rows = export_rows(parsed.where(F.col(events.VALID)), start)
        write_csv(rows, snapshot_path(out, batch_id))
        # The numbering reads from a checkpoint, so the count equals the rows written.
        total = rows.count()
        spark_.createDataFrame([(start + total,)], "total long").write.mode("overwrite").parquet(
            snapshot_path(f"{out}/_totals", batch_id)
        )

    return for_each_batch(stream, export, checkpoint, trigger)


__all__ = [
    "start_alert_feed",
    "start_console_aggregate",
    "start_document_archiver",
    "start_event_history",
    "start_hourly_partials",
    "start_latest_event_per_ip",
    "start_live_feed",
    "start_persist_ip_stats",
    "start_prediction_ip_profile",
    "start_quarantine",
    "start_raw_console",
    "start_raw_table",
    "start_rolling_last_events",
    "start_running_ip_stats",
    "start_threat_csv_export",
    "start_windowed_ip_counts",
]


def start_tail_topic(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    positions: str,
    start=None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream only the records published after the consumer first started.

    Kafka starts at the latest offsets and keeps its position in the
    checkpoint.  On a landed folder the start position of every partition
    (one past the largest offset published at or before `start`, default now;
    the earliest record when none was) is saved to `positions` at the first
    start and reused on every restart.  Partitions that appear later are read
    from their first record.
    """
    from threatflow.sources.topic import read_log

    if source.is_kafka:
        tail = replace(source, kafka_options={**source.kafka_options, "startingOffsets": "latest"})
        return _append(read_topic_stream(spark, tail), out, checkpoint, trigger)
    if not exists(spark, f"{positions}/_SUCCESS"):
        s = F.current_timestamp() if start is None else F.lit(start).cast("timestamp")
        log = read_log(spark, source).where(F.col("topic") == source.topic)
        log.groupBy("topic", "partition").agg(
            F.coalesce(F.max(F.when(F.col("timestamp") <= s, F.col("offset"))) + 1, F.min("offset")).alias(
                "start_offset"
            )
        ).write.mode("overwrite").parquet(positions)
    # One row per topic partition: bounded by the partition count.
    starts = F.broadcast(spark.read.parquet(positions))
    stream = read_topic_stream(spark, source).join(starts, ["topic", "partition"], "left")
    tailed = stream.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).drop(
        "start_offset"
    )
    return _append(tailed, out, checkpoint, trigger)


def start_first_per_batch(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    key: str | None = PREDICTION_KIND,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Opt-in reproduction of an old profiler's habit: of each micro-batch only
    the first record by arrival is kept, and the key filter runs after that.
    Empty batches write nothing; a replayed batch id rewrites its own rows."""

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        first = events.filter_kind(batch.orderBy(*ARRIVAL_ORDER).limit(1), key)
        events.decode_envelope(first).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            snapshot_path(out, batch_id)
        )

    return for_each_batch(read_topic_stream(spark, source), keep_first, checkpoint, trigger)
