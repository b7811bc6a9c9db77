"""Document quality from a trained classifier and the record of each document's site.

A logistic model over telling words and marks and a few shares gives the evidence of a
document itself.  Hosts and their paths have rates of good documents,
estimated by hierarchical empirical Bayes: a path's rate is drawn towards its host's
and a host's towards the overall rate, the more so the fewer documents it has and the
less hosts differ.  The odds of document and path are combined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatflow.llm.names import free_name
from threatflow.llm.words import split_words
from threatflow.session import stored

SHARES = ("marks", "capitals", "repeats", "same_lines")


def text_features(text: Column) -> Column:
    """Struct of `tokens` (words in lower case and runs of marks) and of shares.

    The shares are those of marks, of capitals, of words that repeat the word before
    them and of lines that repeat an earlier one.
    """
    text = F.coalesce(text, F.lit(""))
    words = split_words(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))
    marks = F.regexp_extract_all(text, F.lit(r"([^\p{L}\p{N}\s]+)"), F.lit(1))
    parts = F.struct(words.alias("words"), marks.alias("marks"), F.split(text, "\n").alias("lines"))
    # Bound by `transform`, the parts are found once and not again for each share.
    return F.transform(F.array(parts), lambda p: _features(text, p["words"], p["marks"], p["lines"]))[0]


def _features(text: Column, words: Column, marks: Column, lines: Column) -> Column:
    share = lambda part, whole: part / (whole + 1)
    return F.struct(
        F.concat(words, marks).alias("tokens"),
        share(F.size(marks), F.size(words)).alias("marks"),
        share(F.length(F.regexp_replace(text, "[^A-Z]+", "")), F.length(text)).alias("capitals"),
        share(F.size(words) - F.size(_without_repeats(words)), F.size(words)).alias("repeats"),
        share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)).alias("same_lines"),
    )


def _without_repeats(words: Column) -> Column:
    """The words that differ from the word before them."""
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("last"))
    return F.filter(pairs, lambda p: p["word"] != p["last"])


def telling_tokens(sample: DataFrame, label: str, most: int, least_n: int, least_z: float, above: bool = False) -> list[str]:
    """Up to `most` tokens whose documents have the label more or less often than others, beyond chance.

    `sample` has `tokens` and the column `label` of 0 and 1.  A token must be in `least_n`
    documents, and their share with the label must lie `least_z` standard errors from the
    overall share; with `above`, it must be above it.  If all documents have the same label, none tell.
    """
    rate = sample.agg(F.avg(label)).first()[0]
    if rate in (0, 1):
        return []
    counts = (
        sample.select(label, F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("found"))
    )
    z = (F.col("found") - F.col("n") * rate) / (F.col("n") * rate * (1 - rate)) ** 0.5
    far = z if above else F.abs(z)
    found = counts.where((F.col("n") >= least_n) & (far >= least_z)).orderBy(F.desc(far), "token").limit(most)
    return [r.token for r in found.select("token").collect()]


@dataclass
class Classifier:
    """A model over text features and the words that mark toxic documents."""

    toxic_words: list[str]
    model: PipelineModel | None = None

    def features(self, df: DataFrame) -> DataFrame:
        """Add whether a document has one toxic word and whether it has several.

        All toxic words share these two weights, so that a word seen in few labelled
        documents, as in a language with few of them, counts like a common one.
        """
        words = F.array(*[F.lit(w) for w in self.toxic_words]).cast("array<string>")
        n = F.size(F.array_intersect("tokens", words))
        return df.withColumns({"toxic": (n > 0).cast("double"), "very_toxic": (n > 1).cast("double")})


def fit_classifier(docs: DataFrame, labels: DataFrame, most_labels: int, most_tokens: int = 1000) -> Classifier | None:
    """A model of clean documents: `quality` 1 and not `toxic` in `labels`.

    Fitted on at most `most_labels` labelled documents, chosen by a hash of
    `doc_id`.  Labels with null `quality` are left out; null `toxic` means not toxic.
    Returns None if there are not both clean and other documents.
    """
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    chosen = (
        labels.where(F.col("quality").isNotNull())
        .select(F.col("doc_id").alias("labelled_id"), ((F.col("quality") == 1) & ~toxic).cast("double").alias("label"), toxic.cast("double").alias("is_toxic"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(most_labels)
    )
    texts = docs.select("doc_id", "text").join(stored(chosen, "chosen-labels"), F.col("doc_id") == F.col("labelled_id"))
    sample = texts.select("label", "is_toxic", text_features(F.col("text")).alias("of")).select("label", "is_toxic", "of.*")
    sample = stored(sample, "training")
    if sample.select("label").distinct().count() < 2:
        return None
    # Toxic documents are few, so a few documents that share a word already tell.
    classifier = Classifier(telling_tokens(sample, "is_toxic", most_tokens, least_n=3, least_z=4.5, above=True))
    tokens = telling_tokens(sample, "label", most_tokens, least_n=5, least_z=5.0) or ["."]
    counted = CountVectorizerModel.from_vocabulary(tokens, inputCol="tokens", outputCol="found").setBinary(True)
    joined = VectorAssembler(inputCols=["found", *SHARES, "toxic", "very_toxic"], outputCol="features")
    features = PipelineModel([counted, joined])
    training = features.transform(classifier.features(sample)).select("label", "features")
    classifier.model = PipelineModel([counted, joined, LogisticRegression(regParam=0.001, maxIter=25).fit(training)])
    return classifier


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    keep: list[str] | None = None,
    least: float = 0.5,
    most_labels: int = 20_000,
) -> DataFrame:
    """The columns `keep` (all by default) of `docs` (`doc_id`, `text`) and the struct `verdict`.

    These columns are written out once, so name only those that are needed.

    `verdict` has `text_odds` (log odds of a clean document), `host_rate`,
    `path_rate`, `clean` (combined probability) and `kept` (`clean` at least `least`).
    Null hosts and paths count as one each.  Without labels of both kinds, every
    document is kept.
    """
    classifier = fit_classifier(docs, labels, most_labels)
    row = free_name(docs, "row")
    sites = docs.select(F.struct(*(keep or docs.columns)).alias(row), F.col("text").alias("text_"), host.alias("host"), path.alias("path"))
    if classifier is None:
        scored = sites.withColumn("odds", F.lit(float("inf")))
    else:
        featured = sites.select(row, "host", "path", text_features(F.col("text_")).alias("of")).select(row, "host", "path", "of.*")
        scored = classifier.model.transform(classifier.features(featured)).withColumn("odds", vector_to_array("rawPrediction")[1])
    scored = stored(scored.select(row, "host", "path", "odds"), "text-odds")
    rates = stored(site_rates(scored.select("host", "path", (1 / (1 + F.exp(-F.col("odds")))).alias("clean"))), "site-rates")
    of = rates.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "host_rate", "path_rate", "rate")
    joined = scored.join(of, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    log_odds = lambda rate: F.ln((rate + 1e-6) / (1 - rate + 1e-6))
    clean = 1 / (1 + F.exp(-(F.col("odds") + log_odds(F.col("path_rate")) - log_odds(F.col("rate")))))
    verdict = F.struct(
        F.col("odds").alias("text_odds"), "host_rate", "path_rate", clean.alias("clean"), (clean >= least).alias("kept")
    )
    return joined.select(f"{row}.*", verdict.alias("verdict"))


def site_rates(scored: DataFrame) -> DataFrame:
    """(`host`, `path`, `host_rate`, `path_rate`, `rate`) from rows of `host`, `path` and `clean` (0 to 1)."""
    paths = scored.groupBy("host", "path").agg(F.count("clean").alias("n"), F.sum("clean").alias("clean"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("clean").alias("host_clean"))
    # How far hosts differ beyond chance tells how many documents the overall rate is worth.
    mean = F.sum("host_clean") / F.sum("host_n")
    total = hosts.agg(
        mean.alias("rate"), F.sum("host_n").alias("n"), F.count(F.lit(1)).alias("hosts"),
        (F.sum(F.col("host_clean") ** 2 / F.col("host_n")) / F.sum("host_n") - mean * mean).alias("spread"),
    ).first()
    rate = 0.5 if total.rate is None else total.rate
    chance = rate * (1 - rate)
    between = (total.spread or 0.0) - chance * total.hosts / (total.n or 1)
    worth = min(max(chance / between if between > 0 else 1e6, 1.0), 1e6)
    drawn = lambda clean, n, to: (F.col(clean) + worth * to) / (F.col(n) + worth)
    host_rates = hosts.select(F.col("host").alias("of"), drawn("host_clean", "host_n", F.lit(rate)).alias("host_rate"))
    return paths.join(host_rates, F.col("host").eqNullSafe(F.col("of"))).select(
        "host", "path", "host_rate", drawn("clean", "n", F.col("host_rate")).alias("path_rate"), F.lit(rate).alias("rate")
    )
