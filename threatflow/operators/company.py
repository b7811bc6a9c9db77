"""Addresses seen through the payloads they share with others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatflow.functions.codec import payload_hash
from threatflow.functions.labels import is_high
from threatflow.operators.components import connected_components
from threatflow.operators.ordered import previous_values
from threatflow.operators.profiles import usable_score
from threatflow.operators.stats import any_flag
from threatflow.schema import HIGH_SCORE_THRESHOLD
from threatflow.session import ensure_checkpoint_dir, stored


def _with_payload(events: DataFrame) -> DataFrame:
    """Events of known addresses with a payload, named by its hash: equal texts, equal names."""
    sent = events.where(F.col("ipaddress").isNotNull() & (F.col("origin_payload") != ""))
    return sent.withColumn("payload", payload_hash("origin_payload"))


def coordinated_addresses(
    events: DataFrame, minutes: float = 10, threshold: float = HIGH_SCORE_THRESHOLD, bucket_minutes: int = 60
) -> DataFrame:
    """(`ipaddress`, `group_ip`, `group_size`) of addresses that send the same suspicious payload
    at most `minutes` apart, directly or through others.

    Suspicious is a high score or a rule hit.  Events of a payload are sorted by time and only
    neighbours are linked: between two events that lie close enough, all neighbours do too, so
    this gives the same groups as all pairs.  A common payload is cut into buckets of time.
    """
    suspicious = _with_payload(events).where(is_high("score", threshold) | any_flag())
    sent = suspicious.select("payload", "ipaddress", F.unix_micros("timestamp").alias("at")).distinct()
    bucket = F.floor(F.col("at") / F.lit(bucket_minutes * 60_000_000))
    chained = previous_values(sent, ["payload"], ["at", "ipaddress"], ["ipaddress", "at"], bucket)
    close = F.col("at") - F.col("prev_at") <= F.lit(int(minutes * 60_000_000))
    parts = connected_components(chained.where(close).select("ipaddress", "prev_ipaddress"), "ipaddress", "prev_ipaddress")
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return parts.join(sizes, "component").select(
        F.col("node").alias("ipaddress"), F.col("component").alias("group_ip"), "group_size"
    )


def address_risk(events: DataFrame, rounds: int = 30, keep_every: int = 6) -> DataFrame:
    """(`ipaddress`, `own_score`, `risk`): half an address's own mean score, half the company it keeps.

    A payload's heat is the mean risk of those who send it, and an address's company the mean
    heat of what it sends, each record counting once.  Every round halves the distance to the
    one solution, so `rounds` leave less than 2 ** -rounds of the range of scores.
    Events are first reduced to one row per address and payload; payloads of a single address
    need no second look, as their heat is its risk.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    sent = _with_payload(events).where(usable_score().isNotNull())
    pairs = stored(sent.groupBy("ipaddress", "payload").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score")), "sent-payloads")
    own = pairs.groupBy("ipaddress").agg(F.sum("n").alias("records"), (F.sum("score") / F.sum("n")).alias("own_score"))
    common = pairs.groupBy("payload").agg(F.count(F.lit(1)).alias("senders")).where("senders > 1").select("payload")
    shared = stored(pairs.join(common, "payload", "left_semi").select("ipaddress", "payload", "n"), "shared-payloads")
    met = shared.groupBy("ipaddress").agg(F.sum("n").alias("shared"))
    own = stored(own.join(met, "ipaddress", "left").fillna(0, ["shared"]), "own-scores")
    # Without shared payloads, risk = own / 2 + risk / 2, so risk = own.
    risk = own.where("shared > 0").withColumn("risk", F.col("own_score"))
    for k in range(1, rounds + 1):
        heat = shared.join(risk.select("ipaddress", "risk"), "ipaddress").groupBy("payload").agg(
            (F.sum(F.col("n") * F.col("risk")) / F.sum("n")).alias("heat")
        )
        company = shared.join(heat, "payload").groupBy("ipaddress").agg(F.sum(F.col("n") * F.col("heat")).alias("warmth"))
        # Its own payloads have its own risk as heat; solved for that part at once.
        alone = F.col("records") - F.col("shared")
        solved = (F.col("own_score") * F.col("records") + F.col("warmth")) / (2 * F.col("records") - alone)
        risk = own.join(company, "ipaddress").withColumn("risk", solved).drop("warmth")
        if k % keep_every == 0:
            risk = risk.checkpoint()
    alone = own.where("shared = 0").select("ipaddress", "own_score", F.col("own_score").alias("risk"))
    return alone.union(risk.select("ipaddress", "own_score", "risk"))
