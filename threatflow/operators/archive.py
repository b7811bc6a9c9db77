"""Document archive: schemaless copies of every record, keyed by identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatflow.functions.codec import decode_text, parse_strict
from threatflow.operators.events import parse_events
from threatflow.schema import EVENT_FIELDS, IDENTITY
from threatflow.session import stored

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "key", "raw", "doc", "fields"]


def to_documents(records: DataFrame) -> DataFrame:
    """One archive row per record, whatever its key or value.

    `raw` keeps the value text (null when null or invalid UTF-8); `doc` is the
    raw text when it is a strict JSON object or array (no bare NaN, no field
    name repeated in an object), else null; `fields` lists the sorted distinct
    top-level field names (empty for an array, null without a document).
    Variants sort keys and reject repeated names, which is why the raw text is
    what the archive keeps.
    """
    staged = records.select(
        *IDENTITY, decode_text("key").alias("key"), decode_text("value").alias("raw")
    ).select("*", parse_strict("raw").alias("_v"))
    t = F.schema_of_variant("_v")
    is_obj, is_arr = t.startswith("OBJECT"), t.startswith("ARRAY")
    fields = F.when(is_obj, F.array_sort(F.map_keys(F.col("_v").cast("map<string,variant>")))).when(
        is_arr, F.array().cast("array<string>")
    )
    return staged.select(
        *IDENTITY,
        "key",
        "raw",
        F.when(is_obj | is_arr, F.col("raw")).alias("doc"),
        fields.alias("fields"),
    )


def missing_from_archive(records: DataFrame, archive: DataFrame) -> DataFrame:
    """Records whose identity has no archive row, as archive rows."""
    stored = archive.select(*IDENTITY)
    return to_documents(records.join(stored, IDENTITY, "left_anti"))


def dedupe_archive(archive: DataFrame) -> DataFrame:
    """One document per identity: the earliest archived copy (smallest doc_id
    on ties).  The others are listed first, so bodies stay where they are."""
    surplus = stored(_by_age(archive).where("age > 1").select("doc_id"), "surplus-documents")
    return archive.join(surplus, "doc_id", "left_anti").select("doc_id", *IDENTITY, "body", "archived_at")


def _by_age(archive: DataFrame) -> DataFrame:
    """Documents without their bodies; `age` 1 is the first archived one of its record."""
    order = Window.partitionBy(*IDENTITY).orderBy("archived_at", "doc_id")
    return archive.select("doc_id", *IDENTITY, "archived_at").withColumn("age", F.row_number().over(order))


def complete_history(records: DataFrame, archive: DataFrame) -> DataFrame:
    """The event of every record in the log or the archive, with its `source`.

    The log wins, even if its value can't be parsed; of several documents the first
    archived one counts.  Documents to add are chosen by identity alone, and each text
    that is used is parsed once.
    """
    wanted = _by_age(archive).where("age = 1").join(records.select(*IDENTITY), IDENTITY, "left_anti").select("doc_id")
    added = archive.join(stored(wanted, "wanted-documents"), "doc_id", "left_semi")
    texts = records.select(*IDENTITY, F.lit("log").alias("source"), "value").union(
        added.select(*IDENTITY, F.lit("archive"), F.col("body").cast("binary"))
    )
    return parse_events(texts, keep=[*IDENTITY, "source"], with_key=False)


def archive_fidelity(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Per archived document: 'orphan' without a log record, 'same' when the
    nine parsed fields equal those of the record (null = null, NaN = NaN),
    else 'differs'.  Spacing, field order and escaping do not matter.

    Documents are joined to their log records by identity first, so only the
    log values that have a document are parsed.
    """
    docs = archive.select("doc_id", *IDENTITY, F.col("body").cast("binary").alias("body"))
    logged = records.select(*IDENTITY, F.col("value").alias("_logged"), F.lit(True).alias("_found"))
    j = docs.join(logged, IDENTITY, "left")
    parsed_doc = parse_events(j, keep=["doc_id", *IDENTITY, "_logged", "_found"], with_key=False, value_col="body")
    both = parse_events(
        parsed_doc.select("doc_id", *IDENTITY, "_found", *[F.col(f).alias(f"d_{f}") for f in EVENT_FIELDS],
                          F.col("_logged").alias("value")),
        keep=["doc_id", "_found", *[f"d_{f}" for f in EVENT_FIELDS]],
        with_key=False,
    )
    same = F.lit(True)
    for f in EVENT_FIELDS:
        same = same & F.col(f"d_{f}").eqNullSafe(F.col(f))
    status = (
        F.when(F.col("_found").isNull(), F.lit("orphan"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return both.select("doc_id", status.alias("status"))
