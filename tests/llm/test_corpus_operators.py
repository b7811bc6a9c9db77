"""Mixing, sharding, vectors and quality operators against plain versions.

All documents and labels here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from threatflow.llm import embeddings, mixing, quality_classifier, quality_rules, sharding

WORDS = "the of and river stone light walks under green hill while old".split()


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), rng.randrange(40)) for i in range(2000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_schedule(sizes).collect()
    assert len(got) == 2000
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert math.isclose(sum(targets.values()), 1.5 * total)
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert target <= 2 * sum(r.size for r in own) + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - target) <= 40
    assert {r.copies for r in got} <= {0, 1, 2}


def test_mixed_documents_keep_columns_and_repeat(spark):
    rows = [(1, "a", "one two", 5), (1, "a", "one two", 5), (2, None, None, 6), (None, "a", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies long")
    mixed = mixing.mix_documents(docs, budget=2.0)
    assert mixed.columns == docs.columns
    got = sorted((r.copies for r in mixed.collect()))
    assert got == [5, 5, 5, 5, 6, 7, 7]
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_new_shard_only_takes_records(spark):
    keys = spark.range(4000).select(
        sharding.rendezvous_shard(F.col("id"), [1, 2, 1]).alias("old"), sharding.rendezvous_shard(F.col("id"), [1, 2, 1, 1]).alias("new")
    ).collect()
    assert {r.new for r in keys if r.new != r.old} == {3}
    assert abs(sum(r.old == 1 for r in keys) - 2000) < 150
    rows = spark.createDataFrame([(None,), (1,), (1,), (5,)], "key long")
    slots = sharding.number_shards(rows, "key", [1, 1]).collect()
    for shard in {r.shard for r in slots}:
        own = sorted(r.slot for r in slots if r.shard == shard)
        assert own == list(range(len(own)))


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 8))
    vectors = [list(map(float, centres[i % 6] + rng.standard_normal(8) * 0.05)) for i in range(120)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200 + i, vectors[0], 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 8, 0), (302, [math.nan] * 8, 0), (303, vectors[0], None), (304, [None] * 8, 0), (305, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embeddings.embedding_groups(table, limit=7).collect()}
    unit = np.array([v for _, v, _ in rows]) / np.linalg.norm([v for _, v, _ in rows], axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    found = sum(got[i].n_links for i, *_ in rows)
    assert 0.98 * (linked.sum() - len(rows)) <= found <= linked.sum() - len(rows)
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)
    assert {got[i].component_id for i in range(200, 205)} == {0}


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_match_plain_ones(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a b c d e a b c d e", "x " * 40, "l\nl\n\n\nl é|<", "  \x85 x"]
    texts += ["".join(rng.choice(["a", "b", "c", "#"]) + rng.choice([" ", " ", "\n", "\t "]) for _ in range(rng.randrange(90))) for _ in range(60)]
    rows = spark.createDataFrame([(t, "own") for t in texts], "text string, words string")
    for r in quality_rules.text_measures(rows, "text", "m").collect():
        assert (r.m.n_words, r.m.word_chars, r.m.n_symbols, r.m.n_dup_lines, r.m.n_repeat_words) == plain_counts(r.text), r.text
        assert r.words == "own"


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 10, 25, 300, 5000) for k in (0, 1, 3, 10, 40) if k <= n]
    rows = spark.createDataFrame(cases, "k long, n long")
    for r in rows.withColumn("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.01)).collect():
        want = sum(math.comb(r.n, i) * 0.01**i * 0.99 ** (r.n - i) for i in range(r.k + 1)) if r.k < r.n * 0.01 else 1
        assert math.isclose(r.p, want, rel_tol=1e-8)


def made_up_documents(n):
    """Clean prose, of which every fifth document is spoilt with symbols."""
    rng = random.Random(6)
    for i in range(n):
        words = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(30)]
        yield i, " ".join(w + "###" if i % 5 == 0 else w for w in words), f"s{i % 3}", "en", int(i % 5 > 0)


def test_rules_keep_clean_documents(spark):
    rows = spark.createDataFrame(list(made_up_documents(6000)), "doc_id long, text string, source string, lang string, quality int")
    kept = quality_rules.keep_good(rows, rows.select("doc_id", "quality"))
    assert kept.columns == rows.columns
    counts = {r.quality: r["count"] for r in kept.groupBy("quality").count().collect()}
    assert counts == {1: 4800}
    # A short text under the id of a clean one goes alone.
    shared = spark.createDataFrame([(1, "too short", "s1", "en", None)], rows.schema)
    assert quality_rules.keep_good(rows.union(shared), rows.select("doc_id", "quality")).count() == 4800
    few = rows.limit(20)
    assert quality_rules.keep_good(few, few.select("doc_id", "quality")).count() == 20


def test_rules_need_few_labels(spark):
    rows = spark.createDataFrame(list(made_up_documents(400)), "doc_id long, text string, source string, lang string, quality int")
    kept = quality_rules.keep_good(rows, rows.select("doc_id", "quality"))
    assert {r.quality: r["count"] for r in kept.groupBy("quality").count().collect()} == {1: 320}


def test_classifier_on_unseen_documents(spark):
    rows = [*made_up_documents(800), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    labels = docs.where("doc_id < 500").select("doc_id", "quality", F.lit(None).cast("int").alias("toxic"))
    judged = quality_classifier.judge_documents(docs, labels, F.col("source"), F.col("lang")).collect()
    assert len(judged) == 801
    unseen = [r for r in judged if r.doc_id is not None and r.doc_id >= 500]
    assert sum(r.verdict.kept == bool(r.quality) for r in unseen) >= 0.97 * len(unseen)
    unlabelled = quality_classifier.judge_documents(docs, labels.limit(0), F.col("source"), F.col("lang"))
    assert unlabelled.where("verdict.kept").count() == 801
