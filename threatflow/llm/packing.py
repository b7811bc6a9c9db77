"""Token sequences filled as full as can be.

Documents are tokenized, and only those longer than a sequence are cut.  Which
lengths share a sequence is decided by minimum bin slack: for one sequence after
another, subset sums over the available lengths, kept as the bits of one number,
find the fullest combination, which is then removed as often as it is available.
Insisting on the very fullest uses up the small pieces early, and large ones then stay
alone.  So a few free places may be allowed, in favour of larger pieces; the plan is made
for several such allowances, and the one with the fewest sequences is taken.
This needs only the number of pieces of each length, a table no longer than a
sequence, so it is the same work for any number of documents.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threatflow.llm.numbering import number_within
from threatflow.session import stored

# How byte-level BPE vocabularies of this family split texts before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """Read a byte-level BPE tokenizer file (JSON).

    The file writes each byte as one printable character: itself, or one from
    U+0100 on for those that aren't printable.  The ids are the file's own;
    encoding them this way takes about a seventh of the time.
    """
    with open(vocabulary, encoding="utf-8") as f:
        model = json.load(f)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(map(byte_of.get, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache
def load_tokenizer(vocabulary: str) -> Tokenizer:
    """The slower encoder that reads the file itself."""
    return Tokenizer.from_file(vocabulary)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The token ids of a whole text.

    The fast encoder refuses texts with about a million blanks in a row; the
    slower one takes those and gives the same ids.
    """
    try:
        return load_encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """(`doc_id`, `piece`, `start`, `length`, `ids`) for the tokens of each row's `text`, null being empty.

    `ids` holds the token ids as little-endian unsigned 32-bit numbers; `end_id`
    ends every document.  One longer than `capacity` is cut into pieces of
    `capacity`, of which the first may be shorter.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        end = np.array([end_id], "<u4").tobytes()
        return pa.array([token_ids(t, vocabulary).astype("<u4").tobytes() + end for t in texts.to_pylist()], pa.binary())

    tokens = docs.select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("ids"))
    total = (F.octet_length("ids") / 4).cast("long")
    first = F.pmod(total - 1, F.lit(capacity)) + 1
    cut = tokens.select(
        "doc_id", "ids", first.alias("first"), F.posexplode(F.sequence(first, total, F.lit(capacity).cast("long"))).alias("piece", "end")
    )
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(F.lit(capacity)).cast("long")
    start = F.col("end") - length
    return cut.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substr("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
    )


def fullest(available: dict[int, int], room: int, slack: int = 0) -> Counter:
    """The lengths, none used more often than `available`, with the largest sum of at most `room`.

    Lengths are tried from the longest on; the search ends once a sum leaves at most `slack` free.
    """
    sums, seen = 1, []
    limit = (1 << room + 1) - 1
    for length in sorted((n for n in available if n <= room), reverse=True):
        for _ in range(min(available[length], room // length)):
            grown = (sums | sums << length) & limit
            if grown == sums:
                break
            seen.append((length, sums))
            sums = grown
        if sums >> max(0, room - slack):
            break
    left, chosen = sums.bit_length() - 1, Counter()
    for length, before in reversed(seen):
        if not before >> left & 1:
            chosen[length] += 1
            left -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Combinations of lengths and how many sequences hold each, using up `counts`.

    The shortest of the plans for each slack up to a 32nd of the capacity.  One that needs no more
    sequences than all tokens do can't be beaten and ends the search.
    """
    enough = -(-sum(n * c for n, c in counts.items()) // capacity)
    best, fewest = [], None
    for slack in range(capacity // 32 + 1):
        plan = plan_with_slack(counts, capacity, slack)
        size = sum(times for _, times in plan)
        if fewest is None or size < fewest:
            best, fewest = plan, size
        if fewest <= enough:
            break
    return best


def plan_with_slack(counts: dict[int, int], capacity: int, slack: int) -> list[tuple[Counter, int]]:
    """The plan in which each sequence may leave `slack` places free.

    Each sequence starts with the longest piece left.
    """
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        others = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest(others, capacity - longest, slack) + Counter([longest])
        times = min(left[n] // k for n, k in chosen.items())
        plan.append((chosen, times))
        for n, k in chosen.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (`doc_id`, `piece`, `length`) of 1 to `capacity` tokens.

    Offsets are gapless from 0 in each sequence.  Other columns stay; leave out
    those that aren't needed, as every row is shuffled once.  Repeated rows are
    packed as often as they come.
    """
    pieces = stored(pieces, "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # The plan as runs: pieces of one length, from the nth on, go to these sequences.
    runs, used, sequence = [], Counter(), 0
    for chosen, times in plan_sequences(counts, capacity):
        offset = 0
        for length, each in chosen.items():
            runs.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += length * each
        sequence += times
    lengths, firsts, each, sequences, offsets = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    keys = lengths << 48 | firsts

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        length, nth = length.to_numpy(), nth.to_numpy()
        run = np.searchsorted(keys, length << 48 | nth, side="right") - 1
        in_run = nth - firsts[run]
        ids, at = sequences[run] + in_run // each[run], offsets[run] + in_run % each[run] * length
        return pa.StructArray.from_arrays([pa.array(ids), pa.array(at)], ["sequence_id", "offset"])

    # Buckets of the commonest length stay small enough to sort in one task.
    buckets = max(256, max(counts.values(), default=0) // 20_000)
    numbered = number_within(pieces, ["length"], ["doc_id", "piece"], "nth", buckets)
    return numbered.withColumn("place", place(F.col("length"), F.col("nth"))).select(*pieces.columns, "place.*")
