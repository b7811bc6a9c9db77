"""Ranked search for texts that share words with given items.

Documents are indexed in segments, each with a posting list per term.  Over every list
that a search needs lies a sparse table, which gives the best posting between any two
documents at once.  For an interval of documents, the sum of these maxima bounds the score
of each document in it.  The search takes the most promising intervals first, splits them
at their document of greatest impact, scores short ones in full, and ends when no bound
reaches the k-th best score so far.  So it returns what scoring every document would.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatflow.llm.pairs import meet
from threatflow.session import stored

# A term is a run of ASCII letters and digits and of all characters beyond ASCII.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
SEGMENT_DOCUMENTS = 1 << 16
CODEC = "zstd"

SHORT = 256  # documents of an interval that is scored in full
AT_ONCE = 64  # intervals taken from the queue together


def item_terms(text: Column) -> Column:
    """The different terms of a text, only A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"), F.lit(1)))


def best_documents(documents: DataFrame, items: DataFrame, k: int = 50, segment_bytes: int = 1 << 25, items_at_once: int = 256) -> DataFrame:
    """(`item_id`, `rank`, `doc_id`, `score`): the `k` best documents of each item.

    `documents` has `doc_id` and `text`, `items` has `item_id` and `text`.  A document scores
    for each term that it shares with the item: w * (10**9 * tf div (1000 * tf + 20 * m)), with
    tf the term's occurrences in it, m = 50 + 50 * n * N div L for its length n among N
    documents of total length L, and w = floor(1000 * ln((2N + 2) / (2 df + 1))) for a term in df
    documents.  Equal scores rank by `doc_id`.  Only scores above 0 count, so null texts and
    those without terms are never found and find nothing.  Items with the same id are one item
    with the terms of all; repeated documents are each ranked.
    """
    segments = stored(index(documents, segment_bytes), "lexical-index")
    n_segments, n_docs, n_terms = segments.agg(F.count(F.lit(1)), F.sum(F.size("ids")), F.sum("n_terms")).first()
    wanted = items.select("item_id", F.explode(item_terms(F.col("text"))).alias("term")).distinct()
    frequency = (
        segments.select(F.explode(F.arrays_zip("terms", "found_in")).alias("t"))
        .select("t.*")
        .withColumnRenamed("terms", "term")
        .join(wanted.select("term").distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("found_in").alias("df"))
    )
    weight = F.floor(1000 * F.log((2.0 * (n_docs or 0) + 2.0) / (2.0 * F.col("df") + 1.0)))
    weighted = stored(
        wanted.join(frequency, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms")),
        "lexical-items",
    )
    n_blocks = max(1, -(-weighted.count() // items_at_once))
    blocks = weighted.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("block")).agg(
        F.collect_list(F.struct("item_id", "terms")).alias("items")
    )
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((items, "item_id"), (documents, "doc_id"))]
    found = meet(segments, "segment", n_segments, blocks, "block", n_blocks).mapInArrow(
        lambda batches: _search(batches, k, n_docs, n_terms), f"item_id {kinds[0]}, doc_id {kinds[1]}, score long"
    )
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


# ------------------------------------------------------------ index


def index(documents: DataFrame, segment_bytes: int = 1 << 25) -> DataFrame:
    """One row per segment of documents of about `segment_bytes` of text.

    `ids` and `sizes` are the documents that have terms and their numbers of terms, `terms` the
    terms found and `found_in` in how many documents.  `postings` and `occurrences` hold, term
    by term, the places of these documents in `ids` and how often each has the term.
    """
    rows = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text")).where(F.col("text").isNotNull())
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _segments(batches, segment_bytes),
        f"segment long, ids array<{kind}>, sizes array<int>, n_terms long, terms array<string>, found_in array<int>, "
        "postings binary, occurrences binary",
    )


def _segments(batches: Iterator[pa.RecordBatch], segment_bytes: int) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 33
    draft, kind = _Draft(), None
    for batch in batches:
        kind = batch.schema.field("id").type
        for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            draft.add(doc_id, text.as_py())
            if draft.bytes >= segment_bytes or len(draft.ids) == SEGMENT_DOCUMENTS:
                yield draft.batch(segment, kind)
                segment, draft = segment + 1, _Draft()
    if draft.ids:
        yield draft.batch(segment, kind)


class _Draft:
    """A segment while documents are added."""

    def __init__(self):
        self.bytes, self.ids, self.sizes, self.different = 0, [], [], []
        self.terms, self.occurrences = array("i"), array("i")
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__

    def add(self, doc_id, text: bytes) -> None:
        terms = TERM.findall(text.lower())  # of bytes, this changes A-Z only
        self.bytes += len(text)
        if terms:
            counts = Counter(terms)
            self.ids.append(doc_id)
            self.sizes.append(len(terms))
            self.different.append(len(counts))
            self.terms.extend(map(self.numbers.__getitem__, counts))
            self.occurrences.extend(counts.values())

    def batch(self, segment: int, kind: pa.DataType) -> pa.RecordBatch:
        term = np.frombuffer(self.terms, np.int32) if self.terms else np.zeros(0, np.int32)
        order = np.argsort(term, kind="stable")
        postings = np.repeat(np.arange(len(self.ids), dtype=np.uint16), self.different)[order]
        occurrences = np.array(self.occurrences, np.int32)[order]
        pack = lambda values: pa.compress(values.tobytes(), CODEC, asbytes=True)
        row = {
            "segment": pa.array([segment], pa.int64()),
            "ids": pa.array([self.ids], pa.list_(kind)),
            "sizes": pa.array([self.sizes], pa.list_(pa.int32())),
            "n_terms": pa.array([sum(self.sizes)], pa.int64()),
            "terms": pa.array([[t.decode(errors="replace") for t in self.numbers]], pa.list_(pa.string())),
            "found_in": pa.array([np.bincount(term, minlength=len(self.numbers))], pa.list_(pa.int32())),
            "postings": pa.array([pack(postings)], pa.binary()),
            "occurrences": pa.array([pack(occurrences)], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(row)


# ------------------------------------------------------------ search


class _Postings:
    """The documents of a term, their impacts, and a sparse table of the best posting in each range."""

    def __init__(self, documents: np.ndarray, impacts: np.ndarray):
        self.documents, self.impacts = documents, impacts
        n = len(documents)
        self.best = np.zeros((n.bit_length(), n), np.int32)
        self.best[0] = np.arange(n)
        for level in range(1, n.bit_length()):
            m = n - (1 << level) + 1
            left, right = self.best[level - 1, :m], self.best[level - 1, 1 << (level - 1) :][:m]
            self.best[level, :m] = np.where(impacts[left] >= impacts[right], left, right)

    def within(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of postings for each interval of documents."""
        return self.documents.searchsorted(low), self.documents.searchsorted(high)

    def maximum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The posting of greatest impact in each range, none of them empty."""
        level = np.frexp(last - first)[1] - 1
        a, b = self.best[level, first], self.best[level, last - (1 << level)]
        return np.where(self.impacts[a] >= self.impacts[b], a, b)


def _search(batches: Iterator[pa.RecordBatch], k: int, n_docs: int, n_terms: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            cell = lambda name: batch.column(name)[row]
            ids, items = cell("ids").values, cell("items").as_py()
            order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            lists = _posting_lists(cell, {t["term"] for item in items for t in item["terms"]}, n_docs, n_terms)
            for item in items:
                terms = [(t["weight"], lists[t["term"]]) for t in item["terms"] if t["weight"] > 0 and t["term"] in lists]
                found, scores = _best(terms, place, k)
                if len(found):
                    item_ids = pa.array([item["item_id"]] * len(found), batch.schema.field("items").type.value_type.field("item_id").type)
                    yield pa.RecordBatch.from_arrays([item_ids, ids.take(pa.array(found)), pa.array(scores)], ["item_id", "doc_id", "score"])


def _posting_lists(cell, wanted: set[str], n_docs: int, n_terms: int) -> dict[str, _Postings]:
    """The lists of the wanted terms that the segment has."""
    found_in = cell("found_in").values.to_numpy()
    ends = np.cumsum(found_in, dtype=np.int64)
    read = lambda name, kind: np.frombuffer(
        pa.decompress(cell(name).as_py(), int(ends[-1]) * np.dtype(kind).itemsize, CODEC, asbytes=True), kind
    )
    postings, occurrences = read("postings", np.uint16), read("occurrences", np.int32)
    length = 50 + 50 * cell("sizes").values.to_numpy().astype(np.int64) * n_docs // n_terms
    terms = sorted(wanted)
    lists = {}
    for term, number in zip(terms, pc.index_in(pa.array(terms, pa.string()), value_set=cell("terms").values).to_pylist()):
        if number is not None:
            part = slice(ends[number] - found_in[number], ends[number])
            documents, tf = postings[part].astype(np.int64), occurrences[part].astype(np.int64)
            lists[term] = _Postings(documents, 10**9 * tf // (1000 * tf + 20 * length[documents]))
    return lists


def _best(terms: list[tuple[int, _Postings]], place: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` best documents and their scores; equal scores rank by `place`."""
    scores = np.zeros(len(place), np.int64)
    found = np.zeros(0, np.int64)
    least = 1
    low, high = np.array([0]), np.array([len(place)])
    bound, split = _bounds(terms, low, high)
    while True:
        open_ = bound >= least
        low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
        if not len(low):
            break
        taken = np.zeros(len(low), bool)
        taken[np.argsort(-bound, kind="stable")[:AT_ONCE]] = True
        a, b, at = low[taken], high[taken], split[taken]
        short = b - a <= SHORT
        # Short intervals are scored whole, of long ones the document that splits them.
        scored = _add_scores(terms, scores, np.where(short, a, at), np.where(short, b, at + 1))
        found = np.concatenate([found, scored[scores[scored] >= least]])
        if len(found) > k:
            found = found[np.lexsort((place[found], -scores[found]))[:k]]
            least = max(1, scores[found[-1]])
        a, b, at = a[~short], b[~short], at[~short]
        new_low, new_high = np.concatenate([a, at + 1]), np.concatenate([at, b])
        new_bound, new_split = _bounds(terms, new_low, new_high)
        low, high = np.concatenate([low[~taken], new_low]), np.concatenate([high[~taken], new_high])
        bound, split = np.concatenate([bound[~taken], new_bound]), np.concatenate([split[~taken], new_split])
    return found, scores[found]


def _bounds(terms: list[tuple[int, _Postings]], low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each interval, a bound of all scores in it and its document of greatest impact."""
    bound, greatest, split = np.zeros(len(low), np.int64), np.zeros(len(low), np.int64), low.copy()
    for weight, postings in terms:
        first, last = postings.within(low, high)
        some = np.flatnonzero(last > first)
        best = postings.maximum(first[some], last[some])
        impact = weight * postings.impacts[best]
        bound[some] += impact
        more = impact > greatest[some]
        greatest[some[more]] = impact[more]
        split[some[more]] = postings.documents[best[more]]
    return bound, split


def _add_scores(terms: list[tuple[int, _Postings]], scores: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Score all documents of disjoint intervals and return them."""
    for weight, postings in terms:
        at = _spread(*postings.within(low, high))
        scores[postings.documents[at]] += weight * postings.impacts[at]
    return _spread(low, high)


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after another."""
    counts = last - first
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
