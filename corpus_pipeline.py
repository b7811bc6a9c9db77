"""From raw documents to packed training sequences.

Each stage works on the documents that the one before it kept, and its result is
written before the next stage reads it:

1. documents that the quality classifier finds unclean go,
2. documents that fail the quality rules go,
3. one document of each group of near copies stays,
4. sources are mixed to their target weights, which repeats or leaves out documents,
5. the documents are tokenized and packed into full sequences.

Stages take (spark, docs, tables_dir); the folder gives the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatflow.llm import mixing, packing, quality_classifier, quality_rules, simhash
from threatflow.llm.queries import vocabulary
from threatflow.session import stored


def drop_unclean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = quality_classifier.judge_documents(docs, labels, host=F.col("source"), path=F.col("lang"))
    return judged.where("verdict.kept").select(*docs.columns)


def drop_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix_documents(docs, weights=(5, 2, 1), budget=1.5, max_copies=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in sequences of 1024."""
    return packing.pack(packing.token_pieces(docs, vocabulary()))


STAGES = [
    ("quality classifier", drop_unclean),
    ("quality rules", drop_by_rules),
    ("near copies", drop_copies),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
