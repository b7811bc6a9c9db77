"""Column expressions that decode, parse and encode threat events.

Everything here is a built-in Spark expression, so it runs inside the JVM and
applies equally to batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatflow.schema import EVENT_FIELDS, FLAG_FIELDS, TEXT_FIELDS

END_MARK = "_end"

# Wire time: `yyyy-MM-dd HH:mm:ss`, optionally with up to six fraction digits.
WIRE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(data: Column | str) -> Column:
    """Bytes as UTF-8 text; null when null or not valid UTF-8."""
    return F.try_validate_utf8(_col(data).cast("string"))


def decode_text_lossy(data: Column | str) -> Column:
    """Bytes as UTF-8 text with invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(data).cast("string"))


def blank_to_null(text: Column | str) -> Column:
    """Empty text becomes null; white space is kept as it is."""
    return F.nullif(_col(text), F.lit(""))


def _single_json(text: Column, parse: Callable[[Column, Column], Column], first: Callable[[Column, Column], Column]) -> Column:
    """Parse `text` as the first element of a JSON array that ends with a hash of `text`.

    Spark's parsers ignore what follows a complete value.  The hash is the second
    element only if `text` is one whole value: with text after it, the array holds
    more elements, closes early or is malformed.  `first` takes the parsed array and
    the hash; the array is bound by `transform`, so it is parsed once.
    """
    mark = F.xxhash64(text).cast("string")
    return F.transform(F.array(parse(text, mark)), lambda parsed: first(parsed, mark))[0]


def raw_event_schema(fields: list[str] | tuple[str, ...] = tuple(EVENT_FIELDS)) -> T.StructType:
    """Parse schema: every wanted field as a variant, plus a slot for the end mark.

    Variants keep the JSON type of each field, so that a quoted number or a
    quoted boolean can be told apart from a real one.
    """
    return T.StructType([T.StructField(f, T.VariantType()) for f in fields] + [T.StructField(END_MARK, T.StringType())])


def parse_raw(text: Column | str, fields=tuple(EVENT_FIELDS)) -> Column:
    """`text` as a struct of variants (see raw_event_schema); null unless it holds
    exactly one JSON object, with white space around it allowed."""
    schema = T.ArrayType(raw_event_schema(fields))
    return _single_json(
        _col(text),
        lambda t, mark: F.from_json(
            F.concat(F.lit("["), t, F.lit(f',{{"{END_MARK}":"'), mark, F.lit('"}]')), schema, {"allowSingleQuotes": "false"}
        ),
        lambda parsed, mark: F.when(F.get(parsed, F.lit(1))[END_MARK] == mark, F.get(parsed, F.lit(0))),
    )


def parse_strict(text: Column | str) -> Column:
    """`text` as a variant; null unless it is exactly one strict JSON value (no bare
    NaN, no field name repeated in an object)."""
    return _single_json(
        _col(text),
        lambda t, mark: F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]'))),
        lambda parsed, mark: F.when(
            F.try_variant_get(parsed, "$[1]", "string") == mark, F.try_variant_get(parsed, "$[0]", "variant")
        ),
    )


def json_type(v: Column) -> Column:
    """Variant type name of one field (STRING, BOOLEAN, DECIMAL(p,s), OBJECT<...>...)."""
    return F.schema_of_variant(v)


def variant_text(v: Column) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def variant_number(v: Column) -> Column:
    """The field as a double when it is a JSON number (bare NaN included), else null."""
    t = json_type(v)
    return F.when(t.startswith("DECIMAL") | t.isin(*_NUMBER_TYPES), F.variant_get(v, "$", "double"))


def variant_boolean(v: Column) -> Column:
    """The field when it is JSON true or false, else null."""
    return F.when(json_type(v) == "BOOLEAN", F.variant_get(v, "$", "boolean"))


def parse_event_time(text: Column | str) -> Column:
    """Wire time text to a zoneless timestamp; null unless it is a valid calendar
    time written `yyyy-MM-dd HH:mm:ss[.ffffff]`."""
    text = _col(text)
    return F.when(text.rlike(WIRE_TIME_PATTERN), text.try_cast(T.TimestampNTZType()))


def typed_field(name: str, raw: Column, valid: Column) -> Column:
    """Typed value of one event field from the raw variant struct."""
    v = raw[name]
    if name == "time":
        out = parse_event_time(variant_text(v))
    elif name == "score":
        out = variant_number(v)
    elif name in FLAG_FIELDS:
        out = variant_boolean(v)
    elif name in TEXT_FIELDS:
        out = variant_text(v)
    else:
        raise ValueError(f"unknown event field {name!r}")
    return F.when(valid, out)


def wire_time(raw: Column, valid: Column) -> Column:
    """The `time` field exactly as sent, when it is a JSON string."""
    return F.when(valid, variant_text(raw["time"]))


def payload_hash(text: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 payload text (64 characters)."""
    return F.sha2(_col(text), 256)


def format_event_time(ts: Column | str) -> Column:
    """Wire form `yyyy-MM-dd HH:mm:ss` of a zoneless timestamp, fraction cut off.

    Casting to text does not route the value through the session time zone,
    unlike ``date_format``.
    """
    return F.substring(_col(ts).cast(T.TimestampNTZType()).cast("string"), 1, 19)


def encode_event(event: Column) -> Column:
    """Serialise an event struct to UTF-8 JSON bytes, writing null fields as null."""
    return F.to_json(event, {"ignoreNullFields": "false"}).cast("binary")


__all__ = [
    "WIRE_TIME_PATTERN",
    "blank_to_null",
    "decode_text",
    "decode_text_lossy",
    "encode_event",
    "format_event_time",
    "json_type",
    "parse_event_time",
    "parse_raw",
    "parse_strict",
    "payload_hash",
    "raw_event_schema",
    "typed_field",
    "variant_boolean",
    "variant_number",
    "variant_text",
    "wire_time",
    "EVENT_FIELDS",
]
