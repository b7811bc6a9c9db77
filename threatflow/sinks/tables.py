"""Writers that maintain durable tables from the topic and the side tables.

Each writer produces new files under an output folder it is given and never
removes its inputs.  Versioned tables live in `out/batch_id=N` folders; the
newest complete one is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatflow.files import batch_folders, exists
from threatflow.operators import archive, consumers, profiles, publish, quality
from threatflow.operators.events import parse_events
from threatflow.schema import DEFAULT_TOPIC, THREAT_KIND
from threatflow.sources import (
    CONSUMER_COMMITS,
    DOCUMENT_ARCHIVE,
    IP_PROFILE_STATE,
    SCORED_REQUESTS,
    landed_topic,
    read_table,
    read_topic,
)
from threatflow.streaming.runner import snapshot_path

STATE_COLUMNS = ["ipaddress", "event_count", "scored_count", "score_sum", "first_seen", "last_seen"]


def _commit(spark: SparkSession, folder: str) -> None:
    """Mark a version folder complete (written after all of its parts)."""
    spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(f"{folder}/_COMMITTED")


def merge_state_once(spark: SparkSession, tables_dir: str, out: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Upsert the per-address state with the log's events not merged before.

    A version holds the state and the merged position (largest merged offset)
    of every topic partition; the next run merges only records past those
    positions, so running it again adds nothing.  Positions are one row per
    partition, so they are broadcast.  Returns the new state.
    """
    versions = batch_folders(spark, out, "_COMMITTED")
    if versions:
        last = snapshot_path(out, versions[-1])
        state = spark.read.parquet(f"{last}/state")
        merged = spark.read.parquet(f"{last}/positions")
    else:
        state = read_table(spark, tables_dir, IP_PROFILE_STATE).select(*STATE_COLUMNS)
        merged = None
    records = read_topic(spark, landed_topic(tables_dir, topic))
    if merged is not None:
        records = records.join(F.broadcast(merged), ["topic", "partition"], "left").where(
            F.col("merged_offset").isNull() | (F.col("offset") > F.col("merged_offset"))
        )
    unique = records.select("topic", "partition", "offset", "timestamp", "value")
    events = parse_events(unique, fields=["ipaddress", "score"], with_key=False)
    new_state = profiles.merge_ip_profiles(state, events).select(*STATE_COLUMNS)
    seen = records.groupBy("topic", "partition").agg(F.max("offset").alias("merged_offset"))
    if merged is not None:
        seen = seen.unionByName(merged).groupBy("topic", "partition").agg(F.max("merged_offset").alias("merged_offset"))
    target = snapshot_path(out, (versions[-1] + 1) if versions else 0)
    new_state.write.mode("overwrite").parquet(f"{target}/state")
    seen.write.mode("overwrite").parquet(f"{target}/positions")
    _commit(spark, target)
    return spark.read.parquet(f"{target}/state")


def append_missing_documents(spark: SparkSession, tables_dir: str, out: str, topic: str = DEFAULT_TOPIC) -> int:
    """Append to `out` an archive row for every record that neither the stored
    archive nor `out` holds yet (by identity); a re-run appends nothing."""
    records = read_topic(spark, landed_topic(tables_dir, topic))
    stored = read_table(spark, tables_dir, DOCUMENT_ARCHIVE).select("topic", "partition", "offset")
    if exists(spark, f"{out}/_SUCCESS"):
        stored = stored.unionByName(spark.read.parquet(out).select("topic", "partition", "offset"))
    rows = archive.missing_from_archive(records, stored).checkpoint(eager=True)
    count = rows.count()
    if count:
        rows.write.mode("append").parquet(out)
    return count


def rewrite_archive(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the archive without copies stored by restarts to `out` (a new
    folder; the stored archive is left as it is)."""
    archive.dedupe_archive(read_table(spark, tables_dir, DOCUMENT_ARCHIVE)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def record_commits(spark: SparkSession, processed: DataFrame, group: str, out: str) -> DataFrame:
    """Append the group's new positions (one past the largest processed offset
    of each partition) as commit rows to `out`."""
    rows = processed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"),
        "topic",
        "partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
    )
    rows.write.mode("append").parquet(out)
    return rows


def records_to_resume(
    spark: SparkSession, tables_dir: str, commits_dir: str, group: str = "csv-exporter", topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Records the group still has to process, by its stored commits and those
    that ``record_commits`` added to `commits_dir`.  Call that once they are
    processed: a crash before it gives them again."""
    commits = read_table(spark, tables_dir, CONSUMER_COMMITS)
    if exists(spark, f"{commits_dir}/_SUCCESS"):
        commits = commits.unionByName(spark.read.parquet(commits_dir).select(*commits.columns))
    records = read_topic(spark, landed_topic(tables_dir, topic)).select("topic", "partition", "offset", "timestamp")
    return consumers.resume_from_commits(records, commits, group).checkpoint(eager=True)


def route_scored_requests(
    spark: SparkSession, tables_dir: str, out: str, key: str = THREAT_KIND, topic: str = DEFAULT_TOPIC
) -> tuple[DataFrame, DataFrame]:
    """Split scored requests: those without problems become topic records in
    `out/publish`; the others go to `out/review` with their problems."""
    scored = read_table(spark, tables_dir, SCORED_REQUESTS)
    checked = scored.withColumn("problems", quality.scored_request_problems())
    ok = checked.where(F.size("problems") == 0)
    publish.to_topic_records(publish.assemble_events(ok), key, topic).write.mode("overwrite").parquet(f"{out}/publish")
    checked.where(F.size("problems") > 0).write.mode("overwrite").parquet(f"{out}/review")
    return spark.read.parquet(f"{out}/publish"), spark.read.parquet(f"{out}/review")
