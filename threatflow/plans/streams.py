"""Streaming jobs run over a tables folder until the landed log is consumed.

Each function first brings the clean copy of ``topic_log`` up to date, then starts
the streaming job from ``streaming.jobs`` on it with ``availableNow`` (every record
present, then stop), writes its sink and checkpoint in a fresh folder under the
session's checkpoint root (``spark.checkpoint.dir``), and returns the sink's final
rows as a DataFrame.  The clean copy serves all jobs of a Spark application.
The same functions with a Kafka ``TopicSource`` and a processing-time trigger
run continuously.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatflow.operators import stats
from threatflow.operators.bans import BanRule
from threatflow.schema import (
    CHART_POINTS,
    DEFAULT_TOPIC,
    EVENT_FIELDS,
    HIGH_SCORE_THRESHOLD,
    PLOT_EVENTS,
    PREDICTION_KIND,
    THREAT_KIND,
)
from threatflow.session import checkpoint_root, work_folder
from threatflow.sinks.csv import read_csv
from threatflow.sources import TopicSource, landed_topic
from threatflow.streaming import bans, jobs, landing
from threatflow.streaming.runner import latest_snapshot, read_delta_table, run_queries

ONCE = {"availableNow": True}


def _run(queries) -> None:
    run_queries(queries if isinstance(queries, list) else [queries])


def clean_log(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> TopicSource:
    """The log of a tables folder, each record once; lands what is new since the last call."""
    source = landed_topic(tables_dir)
    name = hashlib.sha256(source.path.encode()).hexdigest()[:16]
    w = f"{checkpoint_root(spark)}/clean-log-{spark.sparkContext.applicationId}-{name}"
    _run(landing.start_land_log(spark, source, f"{w}/out", f"{w}/ckpt", ONCE))
    return TopicSource(path=f"{w}/out", topic=topic, clean=True)


def land_topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean copy of the whole log, every topic and each record once."""
    return landing.read_landed(spark, clean_log(spark, tables_dir).path)


def running_ip_stats(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> tuple[DataFrame, DataFrame]:
    """Run the two running aggregates side by side; return their final snapshots."""
    w = work_folder(spark, "running-ip-stats")
    _run(jobs.start_running_ip_stats(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", ONCE))
    return latest_snapshot(spark, f"{w}/out/counts"), latest_snapshot(spark, f"{w}/out/avg_scores")


def running_ip_counts(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """All-history record count per address, as the streaming job publishes it."""
    return running_ip_stats(spark, tables_dir, topic)[0]


def running_ip_avg_scores(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """All-history mean score per address, as the streaming job publishes it."""
    return running_ip_stats(spark, tables_dir, topic)[1]


def prediction_ip_profile(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, key: str = PREDICTION_KIND
) -> DataFrame:
    """Per-address count and mean score of one kind, after the last batch."""
    w = work_folder(spark, "prediction-ip-profile")
    _run(jobs.start_prediction_ip_profile(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", key, ONCE))
    return latest_snapshot(spark, f"{w}/out")


def persist_ip_stats(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The durable per-address count and mean score table after the stream."""
    w = work_folder(spark, "persist-ip-stats")
    _run(jobs.start_persist_ip_stats(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", ONCE))
    return read_delta_table(spark, f"{w}/out", ["ipaddress"])


def hourly_threat_summary(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Hourly event-time summary from the streamed per-(hour, address) table."""
    w = work_folder(spark, "hourly-threat-summary")
    _run(jobs.start_hourly_partials(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", threshold, ONCE))
    return stats.rollup_hourly_partials(read_delta_table(spark, f"{w}/out", ["window_start", "ipaddress"]))


def latest_event_per_ip(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each known address's last-arrived event, as kept current by the stream."""
    w = work_folder(spark, "latest-event-per-ip")
    _run(jobs.start_latest_event_per_ip(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", ONCE))
    return read_delta_table(spark, f"{w}/out", ["ipaddress"])


def raw_records(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every record with key and value as text, as a stream appends it; the console prints the same rows."""
    w = work_folder(spark, "raw-records")
    _run(jobs.start_raw_table(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", ONCE))
    return spark.read.parquet(f"{w}/out")


def document_archiver(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The document archive written by the archiving stream."""
    w = work_folder(spark, "document-archive")
    _run(jobs.start_document_archiver(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", ONCE))
    return spark.read.parquet(f"{w}/out")


def live_feed(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The live-feed table written by the feed stream."""
    w = work_folder(spark, "live-feed")
    _run(jobs.start_live_feed(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", ONCE))
    return spark.read.parquet(f"{w}/out")


def event_history_table(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The typed event history (partitioned by day) written by the stream."""
    w = work_folder(spark, "event-history")
    _run(jobs.start_event_history(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", ONCE))
    return spark.read.parquet(f"{w}/out").select(
        "topic", "partition", "offset", "timestamp", "key", "event_date", *EVENT_FIELDS
    )


def alert_feed(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """The alert table written by the alerting stream."""
    w = work_folder(spark, "alert-feed")
    _run(jobs.start_alert_feed(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", threshold, ONCE))
    return spark.read.parquet(f"{w}/out")


def address_bans(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, rule: BanRule = BanRule()) -> DataFrame:
    """Addresses banned for several high-severity events in a short time, and what each ban blocked."""
    w = work_folder(spark, "address-bans")
    _run(bans.start_address_bans(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", rule, ONCE))
    return bans.read_bans(spark, f"{w}/out", rule)


def windowed_ip_counts_with_watermark(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, window: str = "10 minutes", delay: str = "10 minutes"
) -> DataFrame:
    """Per-address counts in event-time windows finalised by the watermark."""
    w = work_folder(spark, "windowed-ip-counts")
    _run(
        jobs.start_windowed_ip_counts(
            spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", window, delay, trigger=ONCE
        )
    )
    return spark.read.parquet(f"{w}/out")


def threat_csv_export(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, key: str = THREAT_KIND
) -> DataFrame:
    """Event objects of one kind exported to CSV by the export stream, read back."""
    w = work_folder(spark, "threat-csv")
    _run(jobs.start_threat_csv_export(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", key, ONCE))
    return read_csv(spark, f"{w}/out/batch_id=*")


def rolling_last_events(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, key: str | None = THREAT_KIND, n: int = PLOT_EVENTS
) -> DataFrame:
    """The latest events snapshot kept current by the stream."""
    w = work_folder(spark, "rolling-last-events")
    _run(jobs.start_rolling_last_events(spark, clean_log(spark, tables_dir, topic), f"{w}/out", f"{w}/ckpt", n, key, ONCE))
    return latest_snapshot(spark, f"{w}/out").orderBy("rank")


def rolling_chart_points(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The browser chart's latest points of any kind, as kept current by the stream."""
    return rolling_last_events(spark, tables_dir, topic, key=None, n=CHART_POINTS).select(
        "rank", "topic", "partition", "offset", F.col("wire_time").alias("time"), "score", "ipaddress", "label"
    )
