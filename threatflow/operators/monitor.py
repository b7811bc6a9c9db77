"""Views for live monitors: arrival numbering, latest events, marks and alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatflow.functions.labels import (
    FLAG_LABEL_COLUMNS,
    FLAG_STATUS_COLUMNS,
    clock_label,
    flag_label,
    ip_label,
    is_high,
    point_label,
    rule_status,
    severity,
)
from threatflow.operators.ordered import arrival_index
from threatflow.schema import ARRIVAL_ORDER, CHART_POINTS, FLAG_FIELDS, HIGH_SCORE_THRESHOLD, IDENTITY, PLOT_EVENTS

def _ranked_last(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The last `n` rows in `order`, with `rank` 1 (oldest of them) to n."""
    last = df.orderBy(*[F.desc(c) for c in order]).limit(n)
    # At most n rows: a window without partitions is cheap here.
    return last.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def last_events(df: DataFrame, n: int = PLOT_EVENTS, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The latest `n` rows in arrival order, oldest first (top-k, no full sort)."""
    return _ranked_last(df, n, order).orderBy("rank")


def plot_marks() -> dict[str, Column]:
    """The plot's columns beside the score: time of day, address label, and a mark and label per rule flag."""
    return {
        "clock": clock_label("time"),
        "ip_label": ip_label("ipaddress"),
        **{FLAG_STATUS_COLUMNS[f]: rule_status(f) for f in FLAG_FIELDS},
        **{FLAG_LABEL_COLUMNS[f]: flag_label(f) for f in FLAG_FIELDS},
    }


def plot_last_events(events: DataFrame, n: int = PLOT_EVENTS, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The desktop plot's view of the latest events: time-of-day label, address
    label, and a hit/clear mark and a label per rule flag."""
    clock, *marks = [c.alias(name) for name, c in plot_marks().items()]
    return _ranked_last(events, n, order).select("rank", *IDENTITY, clock, "score", *marks)


def chart_points(
    events: DataFrame, n: int = CHART_POINTS, order: Sequence[str] = ARRIVAL_ORDER, time_col: str = "wire_time"
) -> DataFrame:
    """The browser chart's latest `n` score points, oldest first, one point
    per event (equal times stay separate), with the hover label."""
    last = _ranked_last(events, n, order)
    return last.select(
        "rank",
        "topic",
        "partition",
        "offset",
        F.col(time_col).alias("time"),
        "score",
        "ipaddress",
        point_label("score", "ipaddress").alias("label"),
    )


def score_series(events: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, time_col: str = "wire_time") -> DataFrame:
    """One chart point per event, numbered by `seq` in arrival order; no resampling."""
    points = events.select("topic", *order, F.col(time_col).alias("time"), "score", "ipaddress")
    return arrival_index(points, order).select("seq", *IDENTITY, "time", "score", "ipaddress")


def event_table(
    events: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    threshold: float = HIGH_SCORE_THRESHOLD,
    time_col: str = "wire_time",
) -> DataFrame:
    """Every event for the monitor table, newest first: `position` 0 is the
    newest, then 1, 2, ... without gaps; severity colour from the score."""
    indexed = arrival_index(events, order, name="_seq", with_total=True)
    return indexed.select(
        (F.col("total") - 1 - F.col("_seq")).alias("position"),
        severity("score", threshold).alias("severity"),
        F.col(time_col).alias("time"),
        "ipaddress",
        "score",
        "hash",
        "topic",
        "partition",
        "offset",
    )


def event_marks(events: DataFrame, threshold: float = HIGH_SCORE_THRESHOLD) -> DataFrame:
    """Severity colour and a hit/clear status per rule flag, independently."""
    return events.select(
        "topic",
        "partition",
        "offset",
        severity("score", threshold).alias("severity"),
        *[rule_status(f).alias(FLAG_STATUS_COLUMNS[f]) for f in FLAG_FIELDS],
    )


def alert_reasons(threshold: float = HIGH_SCORE_THRESHOLD) -> Column:
    """Reasons that apply, in this order: high_score, xss, sqli, unknown."""
    candidates = F.array(
        F.when(is_high("score", threshold), F.lit("high_score")),
        F.when(F.col("rbd_xss"), F.lit("xss")),
        F.when(F.col("rbd_sqli"), F.lit("sqli")),
        F.when(F.col("rbd_unknown"), F.lit("unknown")),
    )
    return F.filter(candidates, lambda r: r.isNotNull())


def alerts(events: DataFrame, threshold: float = HIGH_SCORE_THRESHOLD) -> DataFrame:
    """Events that score high or hit a rule flag, with their reasons."""
    return (
        events.select(
            "topic", "partition", "offset", "timestamp", "time", "ipaddress", "score", "hash",
            alert_reasons(threshold).alias("reasons"),
        )
        .where(F.size("reasons") > 0)
    )


def latest_event_per_ip(
    events: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Each known address's last-arrived event (whatever its event time).

    ``max_by`` aggregates partially before the shuffle, so a hot address is
    reduced to one row per map task.
    """
    payload = F.struct("topic", "partition", "offset", "timestamp", "time", "score")
    latest = (
        events.where(F.col("ipaddress").isNotNull())
        .groupBy("ipaddress")
        .agg(F.max_by(payload, F.struct(*order)).alias("e"))
    )
    return latest.select(
        "ipaddress", "e.topic", "e.partition", "e.offset", "e.timestamp", "e.time", "e.score",
        severity("e.score", threshold).alias("severity"),
    )


def first_per_batch(df: DataFrame, batch_col: str, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Only the first record of each batch (by `order`), all columns kept."""
    cols = [c for c in df.columns if c != batch_col]
    first = df.groupBy(batch_col).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("r"))
    return first.select(batch_col, *[F.col(f"r.{c}").alias(c) for c in cols])
