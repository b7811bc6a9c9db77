"""What is known of an address at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatflow.operators.profiles import usable_score, utc_day
from threatflow.operators.quality import event_instant
from threatflow.schema import PRODUCER_UTC_OFFSET_HOURS

SUMS = ("events", "scored", "score_sum")


def request_reputation(
    requests: DataFrame,
    events: DataFrame,
    state: DataFrame,
    utc_offset_hours: float = PRODUCER_UTC_OFFSET_HOURS,
    bucket_minutes: int = 10,
) -> DataFrame:
    """Per request: events of its address before it came in, and their mean usable score.

    `state` holds totals from before the log.  Requests and events of an address are merged
    by time; events at the very instant of a request don't count.  Sums run inside buckets of
    `bucket_minutes` and each bucket starts from the totals of the earlier ones, so an address
    that sends a third of all events is spread over many tasks.  A request without address or
    time has null for both.
    """
    good = usable_score()
    micros = lambda c: F.unix_micros(c).alias("at")
    zero = [F.lit(0).cast("long").alias("events"), F.lit(0).cast("long").alias("scored"), F.lit(0.0).alias("score_sum")]
    asked = requests.select("request_id", F.col("client_ip").alias("ipaddress"), micros(event_instant("received_at", utc_offset_hours)))
    dated = F.col("ipaddress").isNotNull() & F.col("at").isNotNull()
    happened = (
        events.where(F.col("ipaddress").isNotNull())
        .groupBy("ipaddress", micros("timestamp"))
        .agg(F.count(F.lit(1)).alias("events"), F.count(good).alias("scored"), F.coalesce(F.sum(good), F.lit(0.0)).alias("score_sum"))
    )
    merged = (
        asked.where(dated)
        .select("ipaddress", "at", F.lit(True).alias("asks"), "request_id", *zero)
        .union(happened.select("ipaddress", "at", F.lit(False), F.lit(None).cast("long"), *SUMS))
        .withColumn("bucket", F.floor(F.col("at") / F.lit(bucket_minutes * 60_000_000)))
    )
    earlier = Window.partitionBy("ipaddress", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = merged.select("*", *[F.sum(c).over(earlier).alias(f"{c}_within") for c in SUMS]).where("asks")
    known = state.select(
        "ipaddress",
        F.lit(-(1 << 62)).alias("bucket"),
        F.col("event_count").alias("events"),
        F.col("scored_count").alias("scored"),
        F.coalesce("score_sum", F.lit(0.0)).alias("score_sum"),
    )
    totals = merged.groupBy("ipaddress", "bucket").agg(*[F.sum(c).alias(c) for c in SUMS]).union(known)
    before = Window.partitionBy("ipaddress").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("ipaddress", "bucket", *[F.sum(c).over(before).alias(f"{c}_before") for c in SUMS])
    events_, scored, score = (F.coalesce(f"{c}_within", F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0)) for c in SUMS)
    answered = within.join(carried, ["ipaddress", "bucket"]).select(
        "request_id", events_.cast("long").alias("prior_events"), F.try_divide(score, scored).alias("prior_avg_score")
    )
    unknown = asked.where(~dated).select("request_id", F.lit(None).cast("long"), F.lit(None).cast("double"))
    return answered.union(unknown)


def score_drift(events: DataFrame, days: int = 7) -> DataFrame:
    """Per address and UTC day with usable scores: their mean, the mean over the `days` calendar
    days before (each record weighs the same), and how far the day moved from it."""
    daily = (
        events.where(F.col("ipaddress").isNotNull() & usable_score().isNotNull())
        .groupBy("ipaddress", utc_day("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    )
    trailing = Window.partitionBy("ipaddress").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    means = daily.select(
        "ipaddress", "day", (F.col("total") / F.col("n")).alias("avg_score"),
        (F.sum("total").over(trailing) / F.sum("n").over(trailing)).alias("trailing_avg"),
    )
    return means.withColumn("drift", F.col("avg_score") - F.col("trailing_avg"))
