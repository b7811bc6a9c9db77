"""The tables that batch jobs read: one folder of Parquet, or side tables beside a live topic."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from threatflow.sources.topic import TopicSource, offset_ranges

# Table names inside a tables folder.
TOPIC_LOG = "topic_log"
SCORED_REQUESTS = "scored_requests"
DOCUMENT_ARCHIVE = "document_archive"
CONSUMER_COMMITS = "consumer_commits"
IP_PROFILE_STATE = "ip_profile_state"


@dataclass(frozen=True)
class LiveTables:
    """A topic that batch jobs read in place of a folder's landed log.

    Every job of ``plans.batch`` takes it instead of a folder; `folder` holds the side tables.
    """

    source: TopicSource
    folder: str | None = None


def live_tables(spark: SparkSession, source: TopicSource, folder: str | None = None) -> LiveTables:
    """The topic as it stands now, for one run of a job: records that arrive later stay out,
    however often the job scans the topic."""
    return LiveTables(replace(source, ranges=offset_ranges(spark, source)) if source.is_kafka else source, folder)


def table_path(tables_dir: str | LiveTables, name: str) -> str:
    folder = tables_dir.folder if isinstance(tables_dir, LiveTables) else tables_dir
    if folder is None:
        raise ValueError(f"{name} is read from a folder, but only a topic is given")
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str | LiveTables, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def landed_topic(tables_dir: str | LiveTables, topic: str | None = None, **kwargs) -> TopicSource:
    """The landed message log of a tables folder, or the live topic, as a topic source."""
    if isinstance(tables_dir, LiveTables):
        return replace(tables_dir.source, topic=topic, **kwargs)
    if topic is not None:
        kwargs["topic"] = topic
    return TopicSource(path=table_path(tables_dir, TOPIC_LOG), **kwargs)
