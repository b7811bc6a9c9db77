"""Per-address profiles: counts, mean scores, rule hits and stored-state merges.

Inputs are parsed events (see ``operators.events.parse_events``) with one row
per record.  Every aggregate is a single ``groupBy().agg()``: Spark computes a
partial aggregate before the shuffle, so a hot address (a third of all rows)
costs one row per map task in the exchange, not a third of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatflow.functions.labels import is_high
from threatflow.operators.ordered import arrival_index
from threatflow.schema import TOP_IPS


def usable_score(score: Column | str = "score") -> Column:
    """The score when it is neither null nor NaN, else null."""
    s = F.col(score) if isinstance(score, str) else score
    return F.nanvl(s, F.lit(None).cast("double"))


def utc_day(ts: Column | str = "timestamp") -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def ip_counts(events: DataFrame) -> DataFrame:
    """Records per address over all kinds; records without an address form a
    null group."""
    return events.groupBy("ipaddress").agg(F.count(F.lit(1)).alias("count"))


def ip_avg_scores(events: DataFrame) -> DataFrame:
    """Mean score per address: null scores are skipped, a NaN makes the mean
    NaN, a group without scores has a null mean.  The null-address group stays."""
    return events.groupBy("ipaddress").agg(F.avg("score").alias("avg_score"))


def ip_stats(events: DataFrame) -> DataFrame:
    """`ip_counts` and `ip_avg_scores` in one pass (null address included)."""
    return events.groupBy("ipaddress").agg(
        F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score")
    )


def ip_frequencies(events: DataFrame) -> DataFrame:
    """Records per known address, ranked from 1 by count, then address."""
    counts = events.where(F.col("ipaddress").isNotNull()).groupBy("ipaddress").agg(F.count(F.lit(1)).alias("count"))
    ranked = arrival_index(counts, [F.desc("count"), F.asc("ipaddress")], name="before")
    return ranked.select((F.col("before") + 1).alias("rank"), "ipaddress", "count")


def ip_mean_scores(events: DataFrame) -> DataFrame:
    """Mean of usable scores (not null, not NaN) per known address."""
    return (
        events.where(F.col("ipaddress").isNotNull())
        .groupBy("ipaddress")
        .agg(F.avg(usable_score()).alias("avg_score"))
        .orderBy("ipaddress")
    )


def ip_profile(events: DataFrame) -> DataFrame:
    """Count and mean usable score per known address, in one aggregate.

    Equals joining ``ip_frequencies`` with ``ip_mean_scores`` on the address.
    """
    return (
        events.where(F.col("ipaddress").isNotNull())
        .groupBy("ipaddress")
        .agg(F.count(F.lit(1)).alias("count"), F.avg(usable_score()).alias("avg_score"))
    )


def ip_profile_by_kind(events: DataFrame) -> DataFrame:
    """``ip_profile`` for every record kind (decoded key) in one pass."""
    return (
        events.where(F.col("ipaddress").isNotNull())
        .groupBy("key", "ipaddress")
        .agg(F.count(F.lit(1)).alias("count"), F.avg(usable_score()).alias("avg_score"))
    )


def top_ips(profile: DataFrame, n: int = TOP_IPS) -> DataFrame:
    """The `n` busiest addresses of a profile, ranked 1..n by count descending,
    then address ascending (binary order, i.e. code point order)."""
    order = [F.desc("count"), F.asc("ipaddress")]
    top = profile.orderBy(*order).limit(n)
    # `top` holds at most n rows, so a window without partitions is cheap here.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "ipaddress",
        "count",
        "avg_score",
    )


def ip_rule_hits(events: DataFrame) -> DataFrame:
    """Per known address: events, and events whose flag is true, per flag."""
    return (
        events.where(F.col("ipaddress").isNotNull())
        .groupBy("ipaddress")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("rbd_xss")).alias("xss_hits"),
            F.count_if(F.col("rbd_sqli")).alias("sqli_hits"),
            F.count_if(F.col("rbd_unknown")).alias("unknown_hits"),
        )
    )


def high_severity_by_ip(events: DataFrame, threshold: float | None = None) -> DataFrame:
    """Per known address: events, high-severity events and their share."""
    high = is_high("score") if threshold is None else is_high("score", threshold)
    return (
        events.where(F.col("ipaddress").isNotNull())
        .groupBy("ipaddress")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(high).alias("high_events"))
        .withColumn("high_share", F.col("high_events") / F.col("events"))
    )


def ip_daily_profile(events: DataFrame, threshold: float | None = None) -> DataFrame:
    """Per known address and UTC day of the transport time: events, high
    events and mean usable score."""
    high = is_high("score") if threshold is None else is_high("score", threshold)
    return (
        events.where(F.col("ipaddress").isNotNull())
        .groupBy("ipaddress", utc_day("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(high).alias("high_events"),
            F.avg(usable_score()).alias("avg_score"),
        )
    )


def profile_deltas(events: DataFrame) -> DataFrame:
    """Per known address, what a batch of events adds to a stored profile."""
    good = usable_score()
    return (
        events.where(F.col("ipaddress").isNotNull())
        .groupBy("ipaddress")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count(good).alias("scored_count"),
            F.sum(good).alias("score_sum"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def merge_ip_profiles(state: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert stored per-address totals with new events.

    Both sides hold one row per address after aggregation, so the full outer
    join shuffles evenly even when one address sends most of the traffic.
    """
    d = profile_deltas(events).alias("d")
    s = state.select(
        "ipaddress", "event_count", "scored_count", "score_sum", "first_seen", "last_seen"
    ).alias("s")
    j = s.join(d, F.col("s.ipaddress") == F.col("d.ipaddress"), "full_outer")

    def add(c: str) -> Column:
        return F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))

    scored = add("scored_count")
    score_sum = F.when(
        scored > 0,
        F.coalesce(F.col("s.score_sum"), F.lit(0.0)) + F.coalesce(F.col("d.score_sum"), F.lit(0.0)),
    )
    return j.select(
        F.coalesce(F.col("s.ipaddress"), F.col("d.ipaddress")).alias("ipaddress"),
        add("event_count").alias("event_count"),
        scored.alias("scored_count"),
        score_sum.alias("score_sum"),
        F.try_divide(score_sum, scored).alias("avg_score"),
        F.least(F.col("s.first_seen"), F.col("d.first_seen")).alias("first_seen"),
        F.greatest(F.col("s.last_seen"), F.col("d.last_seen")).alias("last_seen"),
    )


def new_addresses(events: DataFrame, state: DataFrame) -> DataFrame:
    """Known addresses of the events that the stored state has never seen."""
    active = (
        events.where(F.col("ipaddress").isNotNull())
        .groupBy("ipaddress")
        .agg(F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_seen"))
    )
    return active.join(state.select("ipaddress"), "ipaddress", "left_anti")

