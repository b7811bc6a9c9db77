"""Blocks of queries set against blocks of data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet(data: DataFrame, data_key: str, n_data: int, queries: DataFrame, query_key: str, n_queries: int, most_parts: int = 4096) -> DataFrame:
    """Every row of `data` beside every row of `queries`.

    The rows are blocks of many records; the keys tell them apart, and the counts may be
    rough.  Data rows are dealt into parts and each goes to all places of queries, so that the
    join has a key for each part and place and no task gets more than a few rows.  Queries are
    repeated for each part, which Spark doesn't foresee, so they must not be broadcast.
    """
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    parts, places = max(1, min(n_data, most_parts)), max(1, n_queries)
    dealt = data.withColumn("meeting_part", deal(data_key, parts)).withColumn("meeting_place", each(places))
    asked = queries.withColumn("meeting_place", deal(query_key, places)).withColumn("meeting_part", each(parts))
    return dealt.hint("merge").join(asked, ["meeting_part", "meeting_place"]).drop("meeting_part", "meeting_place")
