"""Consumer-group positions: where groups stand, how far behind, resets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatflow.operators.ordered import previous_values

POSITION_KEYS = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Each group's position per topic partition: the committed offset of its
    latest commit (the larger offset on equal times), even when it moves back."""
    if group is not None:
        commits = commits.where(F.col("group_id") == F.lit(group))
    return commits.groupBy(*POSITION_KEYS).agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("position")
    )


def resume_from_commits(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records the group still has to process: at or after its position in
    each partition; every record where it never committed."""
    pos = latest_commits(commits, group).select("topic", "partition", F.col("position").alias("resume_offset"))
    j = records.select("topic", "partition", "offset", "timestamp").join(pos, ["topic", "partition"], "left")
    return j.where(F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset")))


def consumer_lag(records: DataFrame, commits: DataFrame, topic: str) -> DataFrame:
    """Per group and partition of the topic: position, log end and records left.

    Each record is counted once, at the highest position of any group that it has
    reached; a group is behind by the records counted at its own position or a higher
    one.  A group that never committed on a partition owes all its records.
    """
    part = ["topic", "partition"]
    pos = latest_commits(commits.where(F.col("topic") == F.lit(topic)))
    # One row per partition, holding one position per group at most.
    reached = pos.groupBy(*part).agg(F.collect_set("position").alias("positions"))
    counts = (
        records.join(reached, part, "left")
        .select(*part, "offset", F.array_max(F.filter("positions", lambda p: p <= F.col("offset"))).alias("at"))
        .groupBy(*part, "at")
        .agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("last"))
    )
    parts = counts.groupBy(*part).agg(
        (F.max("last") + 1).alias("end_offset"), F.sum("n").alias("records"), F.collect_list(F.struct("at", "n")).alias("counts")
    )
    # The list of known groups (bounded by how many consumer groups exist),
    # computed once as a scalar subquery and exploded on each partition row.
    known = commits.agg(F.array_sort(F.collect_set("group_id"))).scalar()
    pairs = parts.select(F.explode(known).alias("group_id"), *part, "end_offset", "records", "counts")
    behind = F.aggregate(
        F.filter("counts", lambda c: c["at"] >= F.col("position")), F.lit(0).cast("long"), lambda total, c: total + c["n"]
    )
    lag = F.when(F.col("position").isNull(), F.col("records")).otherwise(behind)
    return pairs.join(pos, POSITION_KEYS, "left").select(
        "group_id", "topic", "partition", "position", "end_offset", lag.alias("lag")
    )


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards on a partition.

    Commits are ordered by time, then offset; exact repeated rows count once.
    Predecessors are found per day bucket (see ``operators.ordered``).
    """
    c = commits.select(*POSITION_KEYS, "committed_at", "committed_offset").distinct()
    day = F.floor(F.unix_micros("committed_at") / F.lit(86_400_000_000))
    with_prev = previous_values(
        c, POSITION_KEYS, ["committed_at", "committed_offset"], ["committed_offset"], day
    )
    return with_prev.where(F.col("committed_offset") < F.col("prev_committed_offset")).select(
        *POSITION_KEYS,
        "committed_at",
        "committed_offset",
        F.col("prev_committed_offset").alias("previous_offset"),
        (F.col("prev_committed_offset") - F.col("committed_offset")).alias("reread"),
    )


# Expected-result SQL (DuckDB, tables as views under their names) for the consumer
# position jobs, on the default topic and group.
_LATEST_COMMITS_SQL = """
SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS position
FROM consumer_commits
GROUP BY group_id, topic, "partition"
"""

CONSUMER_LAG_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log WHERE topic = 'request-threats'),
parts AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY topic, "partition"),
groups AS (SELECT DISTINCT group_id FROM consumer_commits),
pos AS ({_LATEST_COMMITS_SQL})
SELECT g.group_id, p.topic, p."partition", pos.position, p.end_offset,
       (SELECT count(*) FROM r WHERE r.topic = p.topic AND r."partition" = p."partition"
          AND (pos.position IS NULL OR r."offset" >= pos.position)) AS lag
FROM groups g CROSS JOIN parts p
LEFT JOIN pos ON pos.group_id = g.group_id AND pos.topic = p.topic AND pos."partition" = p."partition"
"""

RESUME_FROM_COMMITS_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log WHERE topic = 'request-threats'),
pos AS (SELECT * FROM ({_LATEST_COMMITS_SQL}) WHERE group_id = 'csv-exporter')
SELECT r.topic, r."partition", r."offset", r."timestamp", pos.position AS resume_offset
FROM r LEFT JOIN pos ON pos.topic = r.topic AND pos."partition" = r."partition"
WHERE pos.position IS NULL OR r."offset" >= pos.position
"""

OFFSET_RESETS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM consumer_commits),
p AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY committed_at, committed_offset) AS prev FROM c)
SELECT group_id, topic, "partition", committed_at, committed_offset,
       prev AS previous_offset, prev - committed_offset AS reread
FROM p WHERE committed_offset < prev
"""
