"""Quality rules whose cutoffs are proven on labelled documents.

Fixed base rules reject very short and very repetitive texts.  Further rules
compare shares of a text (symbols, capitals, repeated words, repeated lines)
with cutoffs found per stratum, such as a language.  The rules of a stratum are
proven together: the number of its good labelled documents alone fixes how many of
them may lie at or beyond the cutoffs, so that the exact binomial distribution rules
out a higher true rate of false rejection than allowed.  These places are dealt to
the measures in turn, and the allowed error is divided among the strata.  As this
holds for the strictest cutoffs within those places, it holds for all looser ones:
each rule takes the one that best separates bad from good documents, the loosest if
several do, or none.  With few good documents only the first measures get a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatflow.llm.names import free_name
from threatflow.llm.words import SPACE, split_words
from threatflow.session import stored

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
STEPS = 50
MEASURES = ("symbol_share", "capital_share", "repeat_share", "dup_line_share")


def text_measures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the struct column `name` with the counts and shares of `text`; null texts count as empty.

    Counts: `n_words`, `word_chars`, `n_symbols`, `n_lines` with a word,
    `n_dup_lines` (equal to an earlier one) and `n_repeat_words`, the words in
    five-word windows that occur again in the text.  Shares lie in 0 to 1.
    """
    words, hashes, windows, ordered, places, value = (
        free_name(rows, c) for c in ("words", "hashes", "windows", "ordered", "places", "value")
    )
    rows = rows.withColumn(value, F.coalesce(text, F.lit(""))).withColumn(words, split_words(F.col(value)))
    rows = rows.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    in_text = F.slice(hashes, 1, F.greatest(F.size(hashes) - WINDOW_WORDS + 1, F.lit(0)))
    joined = F.transform(
        in_text, lambda h, i: F.xxhash64(h, *[F.get(F.col(hashes), i + k) for k in range(1, WINDOW_WORDS)])
    )
    rows = rows.withColumn(windows, joined).withColumn(ordered, _sorted_windows(F.col(windows)))
    rows = rows.withColumn(places, _repeated_places(F.col(ordered)))
    lines = F.filter(F.split(value, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(value, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(value, "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _covered_words(F.col(places)).alias("n_repeat_words"),
    )
    rows = rows.withColumn(name, counts).drop(words, hashes, windows, ordered, places, value)
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(f"{name}.{part}"), F.col(f"{name}.{whole}")), F.lit(0.0))
    return rows.withColumn(
        name,
        F.struct(
            f"{name}.*",
            share("n_symbols", "word_chars").alias("symbol_share"),
            share("n_capitals", "word_chars").alias("capital_share"),
            share("n_repeat_words", "n_words").alias("repeat_share"),
            share("n_dup_lines", "n_lines").alias("dup_line_share"),
        ),
    )


def _sorted_windows(windows: Column) -> Column:
    """Windows with their places, equal ones side by side; null if none occurs twice."""
    placed = F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("place")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(placed))


def _repeated_places(ordered: Column) -> Column:
    """Sorted places of the windows that occur more than once."""
    repeated = F.filter(
        ordered,
        lambda x, i: F.coalesce(x["window"] == F.get(ordered, i - 1)["window"], F.lit(False))
        | F.coalesce(x["window"] == F.get(ordered, i + 1)["window"], F.lit(False)),
    )
    return F.sort_array(F.transform(repeated, lambda x: x["place"]))


def _covered_words(places: Column) -> Column:
    """Words covered by windows at the sorted `places`."""
    steps = F.transform(
        places,
        lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)),
    )
    return F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")


def log_factorial(n: Column) -> Column:
    """ln n!, exact up to 20 and by Stirling's series, to about 1e-10, beyond."""
    series = n * F.ln(n) - n + F.ln(n * 2 * F.pi()) / 2 + 1 / (n * 12) - 1 / (n * n * n * 360)
    return F.when(n <= 20, F.ln(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def binomial_tail(found: Column, trials: Column, rate: float) -> Column:
    """P(X <= found) for X binomial over `trials` at `rate`; 1 if `found` is no less than expected.

    Terms are summed downwards from `found` for twelve standard deviations;
    those below are under 1e-30 of the sum.
    """
    k, n = found.cast("double"), trials.cast("double")
    first = F.exp(
        log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.ln(F.lit(rate)) + (n - k) * F.ln(F.lit(1 - rate))
    )
    terms = F.least(k, 12 * F.sqrt(n * rate) + 40).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), terms),
        F.struct(F.lit(0.0).alias("total"), F.lit(1.0).alias("term")),
        lambda sums, i: F.struct(
            (sums["total"] + sums["term"]).alias("total"),
            (sums["term"] * (k - i) * (1 - rate) / ((n - k + i + 1) * rate)).alias("term"),
        ),
        lambda sums: sums["total"],
    )
    return F.when(k < n * rate, first * total).otherwise(F.lit(1.0))


def safe_cutoffs(labelled: DataFrame, max_false: float = 0.02, error: float = 0.05) -> DataFrame:
    """(`stratum`, and a column per measure) with the cutoff of each rule; null where no cutoff is safe and useful.

    `labelled` has `stratum`, `good` (boolean) and the measures.  With probability
    1 - `error`, the rules together reject at most `max_false` of the good
    documents of every stratum.
    """
    # A document in step b exceeds the cutoffs of all lower steps.
    steps = labelled.where(F.col("good").isNotNull()).select(
        "stratum",
        "good",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.ceil(F.col(m) * STEPS).cast("int").alias("step")) for m in MEASURES])
        ).alias("m"),
    )
    counts = steps.groupBy("stratum", "m.measure", "m.step").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    group = Window.partitionBy("stratum", "measure")
    above = group.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    tried = counts.select(
        "stratum",
        "measure",
        # The loosest cutoff that rejects the same steps.
        ((F.lag("step").over(group.orderBy(F.desc("step"))) - 1) / STEPS).alias("cutoff"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_lost"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_caught"),
        F.sum("good").over(group).alias("good"),
        F.sum("bad").over(group).alias("bad"),
    )
    strata = tried.withColumn("number", F.dense_rank().over(Window.orderBy("stratum")))
    tests = strata.withColumn("tests", F.max("number").over(Window.partitionBy()))
    # A cutoff that rejects k good documents needs k + 1 places.  Dealt in turn, this
    # measure's last one comes after so many others of all measures.
    turn = F.array_position(F.array(*map(F.lit, MEASURES)), F.col("measure")) - 1
    places_before = F.col("good_lost") * len(MEASURES) + turn
    gain = F.coalesce(F.try_divide("bad_caught", "bad"), F.lit(0.0)) - F.try_divide("good_lost", "good")
    safe = tests.where(
        (places_before < F.col("good"))
        & (binomial_tail(places_before, F.col("good"), max_false) <= error / F.col("tests"))
        & (gain > 0)
    )
    best = lambda m: F.max_by(F.when(F.col("measure") == m, F.col("cutoff")), F.when(F.col("measure") == m, F.struct(gain, "cutoff")))
    return safe.groupBy("stratum").agg(*[best(m).alias(m) for m in MEASURES])


def judge(rows: DataFrame, measures: str, stratum: str, cutoffs: DataFrame) -> DataFrame:
    """Add `base_failed` and `kept` to rows with the measures struct."""
    of = free_name(rows, "of_stratum")
    limits = cutoffs.select(F.col("stratum").alias(of), F.struct(*MEASURES).alias(f"{of}_limits"))
    n_words, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    exceeds = [
        F.coalesce(F.col(f"{measures}.{m}") > F.col(f"{of}_limits.{m}"), F.lit(False)) for m in MEASURES
    ]
    failed = (n_words < 10) | (repeated * 100 > n_words * 20)
    joined = rows.join(limits, F.col(stratum).eqNullSafe(F.col(of)), "left")
    return (
        joined.withColumn("base_failed", failed)
        .withColumn("kept", ~(failed | exceeds[0] | exceeds[1] | exceeds[2] | exceeds[3]))
        .drop(of, f"{of}_limits")
    )


def fit_cutoffs(measured: DataFrame, measures: str, stratum: str, labels: DataFrame) -> DataFrame:
    """Safe cutoffs from the documents in `labels` (`doc_id`, `quality`: 1 good, 0 bad, null unknown).

    Written out, so that Spark knows how small the table is when it is joined.
    """
    quality = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = measured.select("doc_id", F.col(stratum).alias("stratum"), f"{measures}.*").join(quality, "doc_id")
    return stored(safe_cutoffs(labelled), "cutoffs")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of `docs` (`doc_id`, `text` and `stratum`) that the rules keep.

    Different texts under one `doc_id` are judged each by itself.
    """
    keyed = docs.select("doc_id", F.col(stratum).alias("stratum"), "text", F.xxhash64("text").alias("text_hash"))
    measured = stored(text_measures(keyed, "text", "measures").drop("text"), "text-measures")
    judged = judge(measured, "measures", "stratum", fit_cutoffs(measured, "measures", "stratum", labels))
    rejected = stored(
        judged.where(~F.col("kept")).select(
            F.col("doc_id").alias("rejected_id"), "stratum", F.col("text_hash").alias("rejected_hash")
        ),
        "rejected",
    )
    same = (
        docs.doc_id.eqNullSafe(rejected.rejected_id)
        & docs[stratum].eqNullSafe(rejected.stratum)
        & (F.xxhash64(docs.text) == rejected.rejected_hash)
    )
    return docs.join(rejected, same, "left_anti")
