"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder, works on whole tables and
returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatflow.llm import chat, embeddings, lexical, licenses, mixing, negatives, packing, quality_classifier, quality_rules, repeats, sharding, simhash, warc
from threatflow.llm.words import count_words
from threatflow.session import stored, work_folder

SHARDS = 40


def text_bytes() -> Column:
    """The UTF-8 bytes of `text`; none for null."""
    return F.coalesce("text", F.lit("")).cast("binary")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprint and smallest id of the group for each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return simhash.simhash_groups(docs, shingle_words=3, max_bits=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighing 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mixing.mix_schedule(sizes, weights=(5, 2, 1), budget=1.5, max_copies=2).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of each document among 40 shards, and its shard if there were one more."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text_bytes()) + 16).cast("long").alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.number_shards(rows, "doc_id", [1] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as chat texts and digest what reading them back gives."""
    chats = chat.format_chats(chat.turns_as_replies(conversations))
    read = chats.select(
        F.col("tree_id").alias("conv_id"),
        chat.read_turns(F.col("text")).alias("turns"),
        chat.read_loss(F.col("text"), F.col("loss")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def archived_pages(spark: SparkSession, arc_files: DataFrame) -> DataFrame:
    """Convert ARC files to WARC, read those back and report each page.

    The HTTP heads in the files name the page as `X-Page-Id`.
    """
    page = lambda: F.regexp_extract(F.col("head").cast("string"), r"X-Page-Id: (-?\d+)", 1).cast("long")
    out = work_folder(spark, "warc")
    warc.write_warc(warc.read_arc(arc_files), out, prefer=page())
    records = warc.read_warc(spark, out).select(
        page().alias("page_id"), "type", "id", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), "digest",
        F.sha1("payload").alias("read_digest"),
    )
    records = stored(records, "warc-records")
    whole = records.where(F.col("type") == "response").select(
        F.col("id").alias("whole_id"), F.col("page_id").alias("whole_page"), F.col("bytes").alias("whole_bytes"), F.col("read_digest").alias("whole_digest")
    )
    revisits = records.where(F.col("type") == "revisit").join(whole, F.col("refers_to") == F.col("whole_id"), "left")
    return (
        records.where(F.col("type") == "response")
        .select("page_id", F.col("bytes").alias("payload_bytes"), F.col("read_digest").alias("payload_digest"), F.col("type").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
        .union(revisits.select("page_id", "whole_bytes", "whole_digest", "type", "whole_page"))
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and statements in each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", licenses.license_matches(F.col("text"), licenses.PHRASES | licenses.TEMPLATES).alias("matches"))
    is_phrase = lambda m: m["label"].isin(*licenses.PHRASES)
    starts = F.transform(F.filter("matches.found", is_phrase), lambda m: m["first"])
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(F.transform(labels, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        F.col("matches.n_words").alias("n_words"),
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.filter("matches.found", is_phrase)).alias("base_labels"),
        joined(F.col("matches.found")).alias("labels"),
        licenses.covered_share(F.col("matches")).alias("score"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies among sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = packing.token_pieces(docs, vocabulary(), capacity=1024, end_id=2)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


def vocabulary() -> str:
    """The byte-level BPE tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules for each document, and which documents the rules keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    measured = stored(quality_rules.text_measures(docs, "text", "measures").drop("text"), "text-measures")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    cutoffs = quality_rules.fit_cutoffs(measured, "measures", "lang", labels)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.judge(measured, "measures", "lang", cutoffs).select(
        "doc_id", *[F.col(f"measures.{c}").alias(c) for c in counts], "base_failed", "kept"
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return embeddings.embedding_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), least_cosine=0.93)


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is clean, from its text and its source, and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = quality_classifier.judge_documents(docs, labels, host=F.col("source"), path=F.col("lang"), keep=["doc_id"])
    return judged.select("doc_id", "verdict.*")


def passage_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once every string of 400 bytes that occurs twice in the corpus is cut out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return repeats.cut_repeats(docs, length=400).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return lexical.best_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), k=50)


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with every seventh one mislabelled to make close ones."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
