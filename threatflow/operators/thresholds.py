"""What an alert threshold or a block list would catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatflow.functions.addresses import address_form
from threatflow.functions.labels import is_high
from threatflow.operators.profiles import usable_score
from threatflow.operators.stats import any_flag
from threatflow.schema import HIGH_SCORE_THRESHOLD


def threshold_sweep(events: DataFrame, top: int = 100) -> DataFrame:
    """For each whole threshold from 0 to `top`: alerts (usable scores above it), their distinct
    known addresses, and rule hits among them and among the other records.

    One pass counts records by the largest threshold that they exceed; sums from the top of
    that small table give each row.  An address counts where its highest score does.
    """
    score = usable_score()
    exceeds = F.when(score > 0, F.ceil(F.least(score, F.lit(top + 1.0))) - 1).otherwise(F.lit(-1)).cast("int")
    per_ip = events.groupBy("ipaddress", exceeds.alias("threshold")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(any_flag()).alias("hits")
    )
    # At most one row per threshold and address.
    highest = F.max("threshold").over(Window.partitionBy("ipaddress"))
    first = F.col("ipaddress").isNotNull() & (F.col("threshold") == highest)
    zero = events.sparkSession.range(-1, top + 1).select(F.col("id").cast("int"), *[F.lit(0).cast("long")] * 3)
    counted = (
        per_ip.select("threshold", "alerts", "hits", first.cast("long").alias("ips"))
        .groupBy("threshold")
        .agg(*[F.sum(c).alias(c) for c in ("alerts", "hits", "ips")])
        .union(zero)
        .groupBy("threshold")
        .agg(*[F.sum(c).alias(c) for c in ("alerts", "hits", "ips")])
    )
    above = Window.orderBy(F.desc("threshold"))  # over top + 2 rows
    return counted.select(
        "threshold",
        F.sum("alerts").over(above).alias("alerts"),
        F.sum("ips").over(above).alias("alerted_ips"),
        F.sum("hits").over(above).alias("caught_hits"),
        (F.sum("hits").over(Window.partitionBy()) - F.sum("hits").over(above)).alias("missed_hits"),
    ).where("threshold >= 0")


def attack_networks(
    events: DataFrame, one_in: int = 100, threshold: float = HIGH_SCORE_THRESHOLD, shortest: int = 8
) -> DataFrame:
    """IPv4 networks that send at least 1 in `one_in` of all high events beyond those of the
    smaller networks listed, from single addresses up to networks of `shortest` bits.

    A listed network needs that many high events in all.  So after one aggregate over all
    prefixes, at most `one_in` networks of each length are left to choose from.
    """
    spark = events.sparkSession
    parts = F.split("ipaddress", r"\.")
    number = sum((parts[k].cast("long") * (1 << (24 - 8 * k)) for k in range(4)), F.lit(0).cast("long"))
    per_ip = (
        events.where(address_form("ipaddress") == "ipv4")
        .groupBy("ipaddress")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_high("score", threshold)).alias("high"))
        .select(number.alias("number"), "events", "high")
    )
    lengths = F.explode(F.sequence(F.lit(shortest), F.lit(32))).alias("bits")
    network = F.expr("shiftleft(shiftright(number, 32 - bits), 32 - bits)").alias("network")
    sums = per_ip.select("*", lengths).groupBy("bits", network).agg(F.sum("events").alias("events"), F.sum("high").alias("high"))
    # All events fall into some network of `shortest` bits.
    total = sums.where(F.col("bits") == shortest).agg(F.sum("high")).first()[0] or 0
    large = sums.where((F.col("high") >= 1) & (F.col("high") * one_in >= total)).collect()
    listed: list[tuple[int, int, int, int, int]] = []
    for row in sorted(large, key=lambda r: (-r["bits"], r["network"])):
        size = 1 << (32 - row["bits"])
        new = row["high"] - sum(n[4] for n in listed if row["network"] <= n[1] < row["network"] + size)
        if new >= 1 and new * one_in >= total:
            listed.append((row["bits"], row["network"], row["events"], row["high"], new))
    text = lambda n: ".".join(str(n >> shift & 255) for shift in (24, 16, 8, 0))
    return spark.createDataFrame(
        [(f"{text(network)}/{bits}", *rest) for bits, network, *rest in listed],
        "network string, events long, high_events long, new_high_events long",
    )
