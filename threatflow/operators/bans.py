"""Banning addresses that send several high-severity events in a short time.

A ban starts at the last of `hits` high events in a row that span at most a given time.
While it lasts, the address's records are blocked and count towards nothing; then
counting starts anew.  Times are microseconds since 1970, so spans compare exactly.

One address may send a third of all records.  Its events are therefore numbered by a sort
over all addresses, and joins spread each address over several keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatflow.functions.labels import is_high
from threatflow.operators.ordered import arrival_index
from threatflow.operators.profiles import utc_day
from threatflow.schema import HIGH_SCORE_THRESHOLD
from threatflow.session import stored

HOUR = 3_600_000_000
PARTS = 16
PLACE = ["at", "partition", "offset"]


@dataclass(frozen=True)
class BanRule:
    """`hits` high events within `within` microseconds ban an address for `length` microseconds."""

    hits: int = 5
    within: int = 24 * HOUR
    length: int = 24 * HOUR
    threshold: float = HIGH_SCORE_THRESHOLD


def ban_records(events: DataFrame, rule: BanRule = BanRule()) -> DataFrame:
    """What bans are decided from: address, time and place of each record with an address, and
    whether it is `high`; `day` is the UTC date."""
    return events.where(F.col("ipaddress").isNotNull()).select(
        "ipaddress",
        F.unix_micros("timestamp").alias("at"),
        "partition",
        "offset",
        is_high("score", rule.threshold).alias("high"),
        utc_day("timestamp").alias("day"),
    )


def find_bans(records: DataFrame, rule: BanRule = BanRule(), free: DataFrame | None = None) -> DataFrame:
    """(`ipaddress`, `at`, `partition`, `offset`) of the records that start a ban.

    `free` (`ipaddress`, `free_from`) tells when earlier bans of some addresses end; events before
    that don't count.  Each round finds every address's next ban, so there are as many rounds as
    an address has bans, at most one for each `length` of time.
    """
    runs = stored(_runs(records, rule), "ban-runs")
    start = runs.select("ipaddress").distinct()
    never = F.lit(-(1 << 62))
    if free is None:
        free = start.withColumn("free_from", never)
    else:
        free = start.join(free, "ipaddress", "left").select("ipaddress", F.coalesce("free_from", never).alias("free_from"))
    found = []
    while True:
        spread = free.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        following = (
            runs.join(spread, ["ipaddress", "part"])
            .where(F.col("first_at") >= F.col("free_from"))
            .groupBy("ipaddress")
            .agg(F.min(F.struct(*PLACE)).alias("start"))
            .select("ipaddress", "start.*")
        )
        following = stored(following, "bans")
        found.append(following)
        if following.isEmpty():
            break
        free = following.select("ipaddress", (F.col("at") + rule.length).alias("free_from"))
    bans = found[0]
    for more in found[1:-1]:
        bans = bans.union(more)
    return bans


def _runs(records: DataFrame, rule: BanRule) -> DataFrame:
    """High events that end a run of `hits` within the time, with the time of the run's first."""
    high = records.where("high").select("ipaddress", *PLACE)
    numbered = arrival_index(high, ["ipaddress", *PLACE])
    firsts = numbered.select(
        (F.col("seq") + (rule.hits - 1)).alias("seq"), F.col("ipaddress").alias("sender"), F.col("at").alias("first_at")
    )
    same = (F.col("sender") == F.col("ipaddress")) & (F.col("at") - F.col("first_at") <= rule.within)
    return numbered.join(firsts, "seq").where(same).select("ipaddress", "first_at", *PLACE, _part())


def _part():
    return F.pmod("offset", F.lit(PARTS)).cast("int").alias("part")


def count_blocked(records: DataFrame, bans: DataFrame, rule: BanRule = BanRule()) -> DataFrame:
    """Add `blocked_events` to bans: the address's records after the one that started the ban, until its end.

    A ban lies in at most two stretches of its own length, so records meet only the bans around them.
    """
    stretch = lambda at: F.floor(at / F.lit(rule.length))
    at = F.col("at")
    spread = bans.select(
        "ipaddress",
        F.struct(*PLACE).alias("start"),
        F.explode(F.array_distinct(F.array(stretch(at), stretch(at + (rule.length - 1))))).alias("stretch"),
    ).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    placed = records.select("ipaddress", F.struct(*PLACE).alias("place"), stretch(at).alias("stretch"), _part())
    inside = (F.col("place") >= F.col("start")) & (F.col("place.at") < F.col("start.at") + rule.length)
    return (
        placed.join(spread, ["ipaddress", "stretch", "part"])
        .where(inside)
        .groupBy("ipaddress", "start")
        .agg((F.count(F.lit(1)) - 1).alias("blocked_events"))
        .select("ipaddress", "start.*", "blocked_events")
    )


def ban_table(counted: DataFrame, rule: BanRule = BanRule()) -> DataFrame:
    """Bans as people read them: from when to when, and what they blocked."""
    return counted.select(
        "ipaddress",
        F.timestamp_micros("at").alias("banned_at"),
        F.timestamp_micros(F.col("at") + rule.length).alias("banned_until"),
        "blocked_events",
    )
