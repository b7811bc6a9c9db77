"""Record-level transforms: decode the envelope, select a kind, parse events.

All functions take and return DataFrames and work the same on streams.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatflow.functions.codec import (
    blank_to_null,
    decode_text,
    decode_text_lossy,
    parse_raw,
    typed_field,
    wire_time,
)
from threatflow.functions.labels import record_log_line
from threatflow.schema import EVENT_FIELDS, IDENTITY, PREDICTION_KIND

_TEXT = "_text"
_RAW = "_raw"
VALID = "is_object"
WIRE_TIME = "wire_time"


def decode_envelope(df: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (null when invalid), metadata kept."""
    return df.select(
        decode_text("key").alias("key"),
        decode_text("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def filter_kind(df: DataFrame, key: str | None = PREDICTION_KIND) -> DataFrame:
    """Records whose key bytes equal the UTF-8 bytes of `key` exactly.

    The comparison is on the binary key, so it can be pushed to the scan; null
    and empty keys never match.  ``key=None`` keeps every record.
    """
    if key is None:
        return df
    return df.where(F.col("key") == F.lit(key.encode("utf-8")))


def blank_to_null_records(df: DataFrame) -> DataFrame:
    """Decoded key and value with empty text as null; white space is kept."""
    return df.select(
        *IDENTITY,
        blank_to_null(decode_text("key")).alias("key"),
        blank_to_null(decode_text("value")).alias("value"),
    )


def feed_messages(df: DataFrame) -> DataFrame:
    """Live-feed rows: the key as `kind`, the unparsed value text, the identity."""
    return df.select(
        decode_text("key").alias("kind"),
        decode_text("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def consumer_log_lines(df: DataFrame) -> DataFrame:
    """One audit line `topic:partition:offset: key=K value=V` per record.

    Invalid UTF-8 is replaced by U+FFFD; null prints as `null`.
    """
    return df.select(
        *IDENTITY,
        record_log_line(
            "topic", "partition", "offset", decode_text_lossy("key"), decode_text_lossy("value")
        ).alias("line"),
    )


def parse_events(
    df: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    keep: Sequence[str] | None = None,
    with_key: bool = True,
    with_validity: bool = False,
    with_wire_time: bool = False,
    value_col: str = "value",
) -> DataFrame:
    """Typed parse of each record's JSON value into event fields.

    One row out per record.  A value that is not valid UTF-8 holding one JSON
    object gives null fields.  Field names match exactly; extra fields are
    ignored; a missing field, JSON null or a value of the wrong JSON type gives
    null (a quoted score or a quoted boolean is null, a bare NaN score is NaN).
    `time` must be `yyyy-MM-dd HH:mm:ss[.ffffff]` naming a valid calendar time.

    The value is parsed once into a struct of variants; the typed columns are
    read from it in a second projection.
    """
    keep = list(IDENTITY) + ["timestamp"] if keep is None else list(keep)
    raw_fields = list(dict.fromkeys(list(fields) + (["time"] if with_wire_time else [])))
    staged = df.select(
        *keep,
        *(["key"] if with_key and "key" not in keep else []),
        decode_text(value_col).alias(_TEXT),
    ).select("*", parse_raw(_TEXT, tuple(raw_fields)).alias(_RAW))
    staged = staged.select("*", F.col(_RAW).isNotNull().alias(VALID))
    raw, ok = F.col(_RAW), F.col(VALID)
    cols = list(keep)
    if with_key:
        cols.append(decode_text("key").alias("key") if "key" not in keep else "key")
    cols.append(VALID)
    if with_wire_time:
        cols.append(wire_time(raw, ok).alias(WIRE_TIME))
    cols += [typed_field(f, raw, ok).alias(f) for f in fields]
    parsed = observed(staged.select(*cols), "parsed_records", not_object=~F.col(VALID))
    return parsed if with_validity else parsed.drop(VALID)


def observed(df: DataFrame, label: str, **conditions) -> DataFrame:
    """Attach observed metrics: the row count and, per keyword, how many rows
    meet the condition; reported per query (per micro-batch on streams).

    Placed right after an expensive projection such as a JSON parse, the
    observation also keeps the optimizer from pushing later filters below
    that projection, which would inline the parse into the filter and run it
    twice per row.
    """
    return df.observe(
        f"{label}_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(c).alias(name) for name, c in conditions.items()],
    )


def flatten_events(df: DataFrame, fields: Sequence[str] = ("time", "ipaddress", "score")) -> DataFrame:
    """Parsed fields lifted to columns next to the record metadata."""
    return parse_events(df, fields=fields, keep=["topic", "partition", "offset", "timestamp"], with_key=False)
