"""Passages that repeat anywhere in a corpus, found to the byte and cut out.

A string of `length` bytes repeats if it also starts at another place of any text.
Sorting all suffixes of a corpus would need each of them in memory, so a difference
cover chooses a sample of places first: whatever two places strings start at, some
sample place lies as far behind the one as another behind the other, less than a period
on.  Two equal strings therefore hold two equal windows at sample places.

1. The sample's windows are ranked: which of them equal another one.
2. Only suffixes that start less than a period before such a window can tie with another
   one over the whole length.  They are dealt into buckets, sorted one bucket at a time,
   and neighbours that tie mark the places where a repeated string starts.

Only ties matter, so windows and suffixes are sorted by fingerprints of their bytes, not
by the bytes.  Blocks of text are written once; sorting moves fingerprints alone, each at
most once a block, so a passage that a third of all texts share stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatflow.session import stored

# Perfect difference sets: each residue of the period but 0 is the difference of one pair of members.
COVERS = {7: (1, 2, 4), 133: (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)}

STEP = 1 << 18  # places fingerprinted at a time
BUCKET = 1 << 21  # entries that a bucket may have on average
SAMPLE_KEY, SUFFIX_KEY = 5, 7  # bytes of a fingerprint that are sent, besides its bucket


def cut_repeats(
    documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = 1 << 21
) -> DataFrame:
    """One row per document: its id, `n_bytes`, the `removed` runs and the `kept` bytes.

    Removed is every UTF-8 byte that lies in a string of `length` bytes found at two places or
    more, be it in one text (overlaps count) or in several.  `removed` lists the longest runs
    of such bytes as structs of `start` and `length`, ascending.  Null texts are empty, texts
    shorter than `length` stay whole, and repeated rows repeat each other.  Cuts can split a
    character.  A text longer than `block_bytes` is worked on in pieces.
    """
    period = max((p for p in COVERS if 2 * p <= length), default=None)
    if period is None:
        raise ValueError(f"length must be at least {2 * min(COVERS)}")
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    blocks = stored(
        rows.mapInArrow(
            lambda batches: _pack(batches, block_bytes, length + period),
            f"block long, document long, start long, own int, ids array<{kind}>, sizes array<int>, data binary",
        ),
        "text-blocks",
    )
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    bits = [max(1, math.ceil(math.log2(max(1, n) / BUCKET))) for n in (size * len(COVERS[period]) / period, size)]
    search = _Search(length, period, bits)

    keys = "block long, bucket int, keys binary"
    sample = _ties(blocks.mapInArrow(lambda b: _sent(b, search, 1), keys), SAMPLE_KEY, "sample-ranks")
    ranked = blocks.join(sample.withColumnRenamed("ties", "ties_1"), "block", "left")
    suffixes = _ties(ranked.mapInArrow(lambda b: _sent(b, search, 2), keys), SUFFIX_KEY, "suffix-ties")
    marked = ranked.join(suffixes.withColumnRenamed("ties", "ties_2"), "block", "left")

    runs = "removed array<struct<start: long, length: long>>"
    whole = marked.where("own is null").mapInArrow(lambda b: _cut(b, search), f"id {kind}, n_bytes long, {runs}, kept binary")
    pieces = marked.where("own is not null").mapInArrow(
        lambda b: _cut_pieces(b, search), f"document long, id {kind}, start long, {runs}, data binary"
    )
    joined = pieces.groupBy("document").applyInArrow(_join_pieces, whole.schema)
    return whole.union(joined).withColumnRenamed("id", id_column)


# ------------------------------------------------------------ blocks of text


def _pack(batches: Iterator[pa.RecordBatch], block_bytes: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Texts in blocks of about `block_bytes`; a longer text in pieces that each hold the next `overlap` bytes too."""
    block = TaskContext.get().partitionId() << 33
    codec = pa.Codec("zstd", compression_level=6)  # blocks are shuffled twice
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).to_numpy()
        short = batch.filter(pa.array(sizes <= block_bytes))
        sizes = sizes[sizes <= block_bytes].astype(np.int64)
        number = np.cumsum(sizes) // block_bytes
        edges = np.flatnonzero(np.diff(number, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            part = short.slice(a, b - a)
            data = b"".join(part.column("text").to_pylist())
            yield _block(block, None, 0, None, part.column("id"), sizes[a:b], codec.compress(data, asbytes=True))
            block += 1
        for row in np.flatnonzero(pc.binary_length(batch.column("text")).to_numpy() > block_bytes):
            text, document = batch.column("text")[row].as_py(), block
            for start in range(0, len(text), block_bytes):
                data = text[start : start + block_bytes + overlap]
                own = min(block_bytes, len(text) - start)
                yield _block(block, document, start, own, batch.column("id").slice(row, 1), [len(data)], codec.compress(data, asbytes=True))
                block += 1


def _block(block: int, document: int | None, start: int, own: int | None, ids: pa.Array, sizes, data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([block], pa.int64()),
            pa.array([document], pa.int64()),
            pa.array([start], pa.int64()),
            pa.array([own], pa.int32()),
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.array([list(sizes)], pa.list_(pa.int32())),
            pa.array([data], pa.binary()),
        ],
        ["block", "document", "start", "own", "ids", "sizes", "data"],
    )


# ------------------------------------------------------------ fingerprints


@lru_cache
def _tables(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value of each byte, and powers of a random odd number with their inverses."""
    random = np.random.default_rng(seed)
    values = random.integers(0, 1 << 64, 256, dtype=np.uint64)
    base = int(random.integers(0, 1 << 61)) * 8 + 5
    powers = [np.cumprod(np.full(size, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64))]
    return values, *powers


def fingerprints(text: np.ndarray, places: np.ndarray, length: int, seed: int) -> np.ndarray:
    """64-bit fingerprints of the `length` bytes at each of the ascending `places`."""
    values, powers, inverses = _tables(seed, STEP + length)
    found = np.empty(len(places), np.uint64)
    edges = np.searchsorted(places, np.arange(0, len(text) + STEP, STEP))
    for k in np.flatnonzero(np.diff(edges)):
        a, b, low = edges[k], edges[k + 1], k * STEP
        part = values[text[low : low + STEP + length]]
        part *= powers[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        at = places[a:b] - low
        found[a:b] = (sums[at + length] - sums[at]) * inverses[at]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0x9E3779B97F4A7C15)
    return found ^ (found >> np.uint64(29))


class _Entries:
    """Fingerprints dealt into buckets; equal ones are one entry of the bucket's sorted list."""

    def __init__(self, bucket: np.ndarray, key: np.ndarray, bits: int):
        bucket = bucket.astype(np.uint16 if bits <= 16 else np.uint32)
        order = np.lexsort((key, bucket))
        sorted_key, sorted_bucket = key[order], bucket[order]
        new = np.ones(len(order), bool)
        new[1:] = (sorted_key[1:] != sorted_key[:-1]) | (sorted_bucket[1:] != sorted_bucket[:-1])
        self.key, self.bucket = sorted_key[new], sorted_bucket[new]
        self.entry = np.empty(len(order), np.int64)
        self.entry[order] = np.cumsum(new) - 1
        self.count = np.bincount(self.entry, minlength=len(self.key))

    def batch(self, block: int, width: int) -> pa.RecordBatch:
        """One row for each bucket with its keys, `width` bytes each."""
        edges = np.flatnonzero(np.diff(self.bucket.astype(np.int64), prepend=-1, append=-1))
        data = np.ascontiguousarray(self.key.view(np.uint8).reshape(-1, 8)[:, :width])
        offsets = (edges * width).astype(np.int32)
        keys = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        buckets = pa.array(self.bucket[edges[:-1]].astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(buckets), block)), buckets, keys], ["block", "bucket", "keys"])

    def tied(self, ties: bytes) -> np.ndarray:
        """For each fingerprint, whether it occurs again in this block or in another one."""
        return ((self.count > 1) | (np.frombuffer(ties, np.uint8) > 0))[self.entry]


# ------------------------------------------------------------ places in a block


class _Search:
    """The places of a block that each of the two steps looks at."""

    def __init__(self, length: int, period: int, bits: list[int]):
        self.length, self.period, self.bits = length, period, bits
        self.window = length - period + 1

    def text(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of a block and where each of its texts ends."""
        ends = np.cumsum(np.array(row["sizes"], np.int64))
        return np.frombuffer(pa.Codec("zstd").decompress(row["data"], int(ends[-1]), asbytes=True), np.uint8), ends

    def samples(self, row: dict, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, _Entries]:
        places = (np.arange(0, len(text), self.period)[:, None] + np.array(COVERS[self.period])).ravel()
        places = places[places < (len(text) if row["own"] is None else row["own"] + self.period)]
        places = places[places + self.window <= _end(ends, places)]
        found, bits = fingerprints(text, places, self.window, seed=0), self.bits[0]
        key = (found << np.uint64(bits)) >> np.uint64(64 - 8 * SAMPLE_KEY)
        return places, _Entries(found >> np.uint64(64 - bits), key, bits)

    def suffixes(self, row: dict, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, _Entries]:
        """The places that start less than a period before a tied window."""
        places, entries = self.samples(row, text, ends)
        tied = places[entries.tied(row["ties_1"] or b"")]
        begin = np.concatenate([[0], ends])[np.searchsorted(ends, tied, "right")]
        low = np.maximum(np.maximum(tied - self.period, np.concatenate([[-1], tied])[:-1]) + 1, begin)
        counts = tied - low + 1
        starts = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        if row["own"] is not None:
            starts = starts[starts < row["own"]]
        starts = starts[starts + self.length <= _end(ends, starts)]
        bucket = fingerprints(text, starts, self.length, seed=1) >> np.uint64(64 - self.bits[1])
        key = fingerprints(text, starts, self.length, seed=2) >> np.uint64(64 - 8 * SUFFIX_KEY)
        return starts, _Entries(bucket, key, self.bits[1])

    def removed(self, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of a block, the ends of its texts, and first and past-the-last place of each removed run."""
        text, ends = self.text(row)
        starts, entries = self.suffixes(row, text, ends)
        starts = starts[entries.tied(row["ties_2"] or b"")]
        gap = (starts[1:] > starts[:-1] + self.length) | (starts[1:] >= _end(ends, starts[:-1]))
        edge = np.ones(min(len(starts), 1), bool)
        first, last = np.concatenate([edge, gap]), np.concatenate([gap, edge])
        return text, ends, starts[first], starts[last] + self.length


def _end(ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where the text at each place ends."""
    return np.append(ends, 0)[np.searchsorted(ends, places, "right")]


def _sent(batches: Iterator[pa.RecordBatch], search: _Search, step: int) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        text, ends = search.text(row)
        places, entries = search.samples(row, text, ends) if step == 1 else search.suffixes(row, text, ends)
        if len(places):
            yield entries.batch(row["block"], SAMPLE_KEY if step == 1 else SUFFIX_KEY)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Blocks one at a time, their ids left as an array."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k].as_py() for name in batch.schema.names if name != "ids"} | {
                "ids": batch.column("ids")[k].values
            }


def _ties(sent: DataFrame, width: int, name: str) -> DataFrame:
    """For each block, a byte per entry that it sent, in the order of buckets: 1 if another block sent it too."""

    def compare(bucket: pa.Table) -> pa.Table:
        columns = bucket.combine_chunks()
        rows = [np.frombuffer(k, np.uint8) for k in columns["keys"].to_pylist()]
        entries = np.concatenate(rows).reshape(-1, width)
        keys = np.zeros((len(entries), 8), np.uint8)
        keys[:, :width] = entries
        keys = keys.view(np.uint64).ravel()
        ordered = np.sort(keys)
        twice = np.append(ordered[1:][ordered[1:] == ordered[:-1]], np.uint64(0))
        twice = np.sort(twice[:-1])
        tied = np.zeros(len(keys), np.uint8)
        if len(twice):
            tied = (twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys).astype(np.uint8)
        edges = np.cumsum([0] + [len(r) // width for r in rows])
        ties = [tied[a:b].tobytes() for a, b in zip(edges, edges[1:])]
        return pa.table({"block": columns["block"], "bucket": columns["bucket"], "ties": pa.array(ties, pa.binary())})

    found = stored(sent.groupBy("bucket").applyInArrow(compare, "block long, bucket int, ties binary"), name)
    # A block's list is as long as the block at most.
    lists = found.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "ties"))).alias("found"))
    return lists.select("block", F.aggregate("found", F.lit(b""), lambda a, b: F.concat(a, b["ties"])).alias("ties"))


# ------------------------------------------------------------ cutting


def _runs(first: np.ndarray, last: np.ndarray, text_of: np.ndarray, begin: np.ndarray) -> pa.ListArray:
    """The runs of each text, counted from its begin."""
    offsets = np.searchsorted(text_of, np.arange(len(begin) + 1)).astype(np.int32)
    start = pa.array(first - begin[text_of] if len(first) else first.astype(np.int64))
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([start, pa.array(last - first)], ["start", "length"]))


def _cut(batches: Iterator[pa.RecordBatch], search: _Search) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        text, ends, first, last = search.removed(row)
        keep = np.ones(len(text), bool)
        for a, b in zip(first, last):
            keep[a:b] = False
        begin = np.concatenate([[0], ends[:-1]])
        offsets = np.concatenate([[0], np.concatenate([[0], np.cumsum(keep)])[ends]]).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(text[keep])])
        runs = _runs(first, last, np.searchsorted(ends, first, "right"), begin)
        yield pa.RecordBatch.from_arrays([row["ids"], pa.array(ends - begin), runs, kept], ["id", "n_bytes", "removed", "kept"])


def _cut_pieces(batches: Iterator[pa.RecordBatch], search: _Search) -> Iterator[pa.RecordBatch]:
    """The own bytes of each piece of a long text and its removed runs, which can reach into the next piece."""
    for row in _rows(batches):
        text, _, first, last = search.removed(row)
        runs = _runs(first, last, np.zeros(len(first), np.int64), np.array([-row["start"]]))
        columns = [[row["document"]], row["ids"], [row["start"]], runs, [text[: row["own"]].tobytes()]]
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, list) else c for c in columns], ["document", "id", "start", "removed", "data"])


def _join_pieces(pieces: pa.Table) -> pa.Table:
    rows = pieces.sort_by("start")
    text = b"".join(rows["data"].to_pylist())
    runs: list[dict] = []
    for run in (r for of_piece in rows["removed"].to_pylist() for r in of_piece):
        if runs and run["start"] <= runs[-1]["start"] + runs[-1]["length"]:
            runs[-1]["length"] = max(runs[-1]["length"], run["start"] + run["length"] - runs[-1]["start"])
        else:
            runs.append(run)
    edges = [0, *(x for r in runs for x in (r["start"], r["start"] + r["length"])), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return pa.table({"id": rows["id"].slice(0, 1), "n_bytes": [len(text)], "removed": pa.array([runs], kind), "kept": pa.array([kept], pa.binary())})
