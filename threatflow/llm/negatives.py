"""Hard negatives for training embeddings: close vectors of other labels.

A vector's score is its inner product with an anchor.  A spanning tree joins the anchors of
a block over short distances.  Where an anchor's scores are known, or bounded, those of the
next anchor down the tree differ by at most the distance of the two times the vector's norm.
So only vectors whose bounds reach into the wanted range of scores are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatflow.llm.pairs import meet
from threatflow.session import stored


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    anchors_at_once: int = 512,
    vectors_at_once: int = 8192,
) -> DataFrame:
    """(`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`).

    `vectors` has `vec_id`, `embedding` and `label`; `is_anchor` tells the anchors from these
    columns.  Each component x counts as floor(scale * x).  An anchor's positives are the
    `positives` best other vectors of its label.  Each has as negatives the `negatives` best
    vectors of other labels that score from share[0] to share[1] per cent of it.  Higher scores
    come first, then smaller ids; `rank` counts from 1.  With fewer vectors, all are taken.

    Rows with a null id or label, a null vector, or a component that is null or not finite take
    no part.  Of several rows with one `vec_id`, the one with the smallest label, then vector,
    counts.  Vectors of different lengths aren't compared.  Scores must fit 62 bits.
    """
    number = lambda v: v.cast("double")
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(number(v)) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = stored(
        rows.groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
        .select(
            F.col("vec_id").alias("id"),
            "label",
            F.transform("embedding", lambda v: F.floor(number(v) * scale).cast("long")).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ),
        "whole-vectors",
    )
    n_vectors, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    id_kind, label_kind = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    n_blocks = -(-n_vectors // vectors_at_once)
    blocks = rows.drop("is_anchor").mapInArrow(
        lambda b: _blocks(b, vectors_at_once), f"block long, ids array<{id_kind}>, labels array<{label_kind}>, vectors binary"
    )
    n_trees = max(1, -(-n_anchors // anchors_at_once))
    tree = F.pmod(F.xxhash64("id"), F.lit(n_trees)).alias("part")
    trees = stored(
        rows.where("is_anchor")
        .groupBy(F.size("vector").alias("dimensions"), tree)
        .applyInArrow(
            _span,
            f"tree long, anchor_ids array<{id_kind}>, anchor_labels array<{label_kind}>, anchors binary, parents array<int>, edges array<double>",
        ),
        "anchor-trees",
    )
    near = meet(blocks, "block", n_blocks, trees, "tree", n_trees).mapInArrow(
        lambda b: _positives(b, positives), f"tree long, anchor int, anchor_id {id_kind}, positive_id {id_kind}, positive_score long"
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    # At most `positives` for each anchor of a tree.
    wanted = stored(near.groupBy("tree").agg(F.collect_list(F.struct("anchor", "positive_id", "positive_score")).alias("positives")), "positives")
    found = meet(blocks, "block", n_blocks, trees.join(wanted, "tree"), "tree", n_trees).mapInArrow(
        lambda b: _negatives(b, negatives, share),
        f"anchor_id {id_kind}, positive_id {id_kind}, negative_id {id_kind}, positive_score long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Up to `size` vectors of one length in a row."""
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        lengths = pc.list_value_length(batch.column("vector"))
        for length in pc.unique(lengths).to_pylist():
            same = batch.filter(pc.equal(lengths, length))
            for first in range(0, same.num_rows, size):
                part = same.slice(first, size)
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([block], pa.int64()),
                        "ids": _one(part.column("id")),
                        "labels": _one(part.column("label")),
                        "vectors": pa.array([_matrix(part.column("vector")).tobytes()]),
                    }
                )
                block += 1


def _one(values: pa.Array) -> pa.ListArray:
    """All values as the list of a single row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _span(key: tuple, anchors: pa.Table) -> pa.Table:
    """A spanning tree of least total distance; each anchor comes after its parent."""
    rows = anchors.sort_by("id").combine_chunks()
    column = lambda name: pa.concat_arrays(rows[name].chunks)
    points = _matrix(column("vector"))
    distance, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    place, order, parents, edges = np.empty(len(points), np.int64), [], [], []
    rest = np.ones(len(points), bool)
    while rest.any():
        new = int(np.flatnonzero(rest)[np.argmin(distance[rest])])
        parents.append(-1 if parent[new] < 0 else int(place[parent[new]]))
        edges.append(0.0 if parent[new] < 0 else float(distance[new]))
        place[new], rest[new] = len(order), False
        order.append(new)
        to_new = np.linalg.norm((points - points[new]).astype(float), axis=1)
        closer = to_new < distance
        distance[closer], parent[closer] = to_new[closer], new
    return pa.table(
        {
            "tree": pa.array([(key[0].as_py() << 32) + key[1].as_py()], pa.int64()),
            "anchor_ids": _one(column("id").take(pa.array(order))),
            "anchor_labels": _one(column("label").take(pa.array(order))),
            "anchors": pa.array([points[order].tobytes()]),
            "parents": pa.array([parents], pa.list_(pa.int32())),
            "edges": pa.array([edges], pa.list_(pa.float64())),
        }
    )


class _Scores:
    """Bounds of the scores of all vectors of a block with one anchor, exact where they meet."""

    def __init__(self, vectors: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.vectors, self.anchor, self.low, self.high = vectors, anchor, low, high

    def best(self, allowed: np.ndarray, least: int, most: int, k: int, place: np.ndarray) -> np.ndarray:
        """The `k` best allowed vectors that score from `least` to `most`; equal scores rank by `place`."""
        sure = self.low[allowed & (self.low >= least) & (self.high <= most)]
        reach = np.partition(sure, -k)[-k] if len(sure) >= k else least
        near = np.flatnonzero(allowed & (self.high >= reach) & (self.low <= most))
        again = near[self.low[near] < self.high[near]]
        self.low[again] = self.high[again] = self.vectors[again] @ self.anchor
        near = near[(self.low[near] >= least) & (self.low[near] <= most)]
        return near[np.lexsort((place[near], -self.low[near]))[:k]]


def _down_the_tree(cell, vectors: np.ndarray) -> Iterator[_Scores]:
    """The scores of each anchor, bounded by what is known of its parent's by then."""
    anchors = np.frombuffer(cell("anchors").as_py(), np.int64).reshape(len(cell("parents")), -1)
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    known: list[_Scores] = []
    for anchor, parent, edge in zip(anchors, cell("parents").as_py(), cell("edges").as_py()):
        if parent < 0:
            low = vectors @ anchor
            high = low.copy()
        else:
            apart = np.ceil(edge * norms * (1 + 1e-9)).astype(np.int64) + 1
            low, high = known[parent].low - apart, known[parent].high + apart
        known.append(_Scores(vectors, anchor, low, high))
        yield known[-1]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each block and tree of vectors of one length: access to the row, the vectors, and the order of their ids."""
    for batch in batches:
        for row in range(batch.num_rows):
            cell = lambda name, row=row: batch.column(name)[row]
            ids = cell("ids").values
            vectors = np.frombuffer(cell("vectors").as_py(), np.int64).reshape(len(ids), -1)
            if len(cell("anchors").as_py()) == 8 * vectors.shape[1] * len(cell("parents")):
                place = np.empty(len(ids), np.int64)
                place[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
                yield cell, ids, vectors, place


def _positives(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    top = np.iinfo(np.int64).max
    for cell, ids, vectors, place in _meetings(batches):
        labels, anchor_ids, anchor_labels = cell("labels").values, cell("anchor_ids").values, cell("anchor_labels").values
        number, found, scores = [], [], []
        for n, known in enumerate(_down_the_tree(cell, vectors)):
            other = pc.and_(pc.equal(labels, anchor_labels[n]), pc.not_equal(ids, anchor_ids[n]))
            best = known.best(other.to_numpy(zero_copy_only=False), -top, top, k, place)
            number.append(np.full(len(best), n))
            found.append(best)
            scores.append(known.low[best])
        number = pa.array(np.concatenate(number))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(number), cell("tree").as_py())),
                number.cast(pa.int32()),
                anchor_ids.take(number),
                ids.take(pa.array(np.concatenate(found))),
                pa.array(np.concatenate(scores)),
            ],
            ["tree", "anchor", "anchor_id", "positive_id", "positive_score"],
        )


def _negatives(batches: Iterator[pa.RecordBatch], k: int, share: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    for cell, ids, vectors, place in _meetings(batches):
        labels, anchor_labels = cell("labels").values, cell("anchor_labels").values
        positives = cell("positives").values
        anchor_of = positives.field("anchor").to_numpy()
        score_of = positives.field("positive_score").to_pylist()
        number, found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n, known in enumerate(_down_the_tree(cell, vectors)):
            other = pc.not_equal(labels, anchor_labels[n]).to_numpy(zero_copy_only=False)
            for positive in np.flatnonzero(anchor_of == n):
                score = score_of[positive]
                best = known.best(other, -(-share[0] * score // 100), share[1] * score // 100, k, place)
                number.append(np.full(len(best), positive))
                found.append(best)
                scores.append(known.low[best])
        number = pa.array(np.concatenate(number))
        yield pa.RecordBatch.from_arrays(
            [
                cell("anchor_ids").values.take(positives.field("anchor").take(number)),
                positives.field("positive_id").take(number),
                ids.take(pa.array(np.concatenate(found))),
                positives.field("positive_score").take(number),
                pa.array(np.concatenate(scores)),
            ],
            ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"],
        )
