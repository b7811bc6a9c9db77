"""CSV export of threat events: header, `seq` first, null distinct from empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatflow.operators.ordered import arrival_index
from threatflow.schema import ARRIVAL_ORDER, WIRE_EVENT

# Options for writing and reading back the same rows: quotes are escaped by
# doubling, null is written as \N so that it differs from empty text, no white
# space is trimmed, and quoted values may span lines.  Text that is itself \N gets
# one more backslash, also if it has several already.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}

EXPORT_SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + list(WIRE_EVENT.fields))


def export_rows(events: DataFrame, start: int = 0, order=ARRIVAL_ORDER, time_col: str = "wire_time") -> DataFrame:
    """`seq` (from `start`, gapless, in arrival order) and the nine fields,
    `time` as the wire text."""
    base = events.select(*order, F.col(time_col).alias("time"), *[f.name for f in WIRE_EVENT.fields[1:]])
    indexed = arrival_index(base, order, name="seq")
    return indexed.select((F.col("seq") + F.lit(start)).alias("seq"), *[f.name for f in WIRE_EVENT.fields])


def _replaced(rows: DataFrame, pattern: str, by: str) -> DataFrame:
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.regexp_replace(c, pattern, by) for c in texts})


def write_csv(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    _replaced(rows, r"\A(\\+N)\z", r"\\$1").write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Read exported files back with the options they were written with."""
    return _replaced(spark.read.options(**CSV_OPTIONS).schema(schema).csv(path), r"\A\\(\\+N)\z", "$1")
