"""Near-duplicate vectors by random hyperplanes.

In each of several tables a vector's code says on which side of random hyperplanes
it lies; vectors at a small angle share the code in some table almost surely.
Vectors with the same code and label are compared by exact cosine.  Equal vectors are
compared as one, and no pair leaves the task that finds it: tasks return how many
links each vector has and which vectors hang together.

With `bits` hyperplanes in each of `tables` tables, a pair at angle a is found with
probability 1 - (1 - (1 - a / pi) ** bits) ** tables: 99.5 % at cosine 0.93 for the
defaults, more above.  More bits mean smaller groups, for larger inputs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatflow.llm.cells import bounded_cells, roots
from threatflow.operators.components import connected_components
from threatflow.session import stored


def plane_codes(vector: Column, dimensions: int, bits: int, tables: int, seed: int = 7) -> Column:
    """An array of one code per table."""
    planes = np.random.default_rng(seed).standard_normal((dimensions, tables * bits))
    worth = 1 << np.arange(bits)

    @F.arrow_udf("array<int>")
    def compute(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
        codes = ((values @ planes > 0).reshape(-1, tables, bits) @ worth).astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), pa.array(codes.ravel()))

    return compute(vector)


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def embedding_groups(
    vectors: DataFrame, least_cosine: float = 0.93, bits: int = 10, tables: int = 16, limit: int = 512
) -> DataFrame:
    """(`vec_id`, `n_links`, `component_id`, `kept`) for each row of `vec_id`, `embedding` and `label`.

    Vectors with equal labels are linked if their cosine is at least `least_cosine`.
    `component_id` is the smallest `vec_id` that links lead to and `kept` marks that
    vector.  Rows with a null label or a vector that has no direction are linked with
    nothing; so are vectors of different lengths.  Repeated rows count as vectors.
    """
    rows = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "label"), "vectors")
    valid = F.col("label").isNotNull() & usable(F.col("vector"))
    classes = stored(
        rows.where(valid).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    sizes = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    found = [_links(classes.where(F.size("vector") == n), n, least_cosine, bits, tables, limit) for n in sizes]
    schema = "first_id long, links long, root long"
    links = classes.sparkSession.createDataFrame([], schema)
    for part in found:
        links = links.union(part)
    links = stored(links, "vector-links")
    parts = connected_components(links.where("root != first_id"), "first_id", "root")
    counted = links.groupBy("first_id").agg(F.sum("links").alias("links"))
    grouped = (
        classes.join(counted, "first_id", "left")
        .join(parts.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            F.col("label").alias("of_label"),
            F.col("vector").alias("of_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    same = valid & (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector"))
    return rows.join(grouped, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def _cell_links(table: int, members: pa.StructArray, dimensions: int, least: float) -> tuple[np.ndarray, ...]:
    """Linked vectors of one cell, their numbers of links and the first vector each can reach."""
    chunk, own = members.field("chunk").to_numpy(), members.field("member")
    ids, copies = own.field("first_id").to_numpy(), own.field("copies").to_numpy()
    vectors = own.field("vector").flatten().to_numpy().reshape(-1, dimensions)
    codes = own.field("codes").flatten().to_numpy().reshape(len(ids), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    if chunk.min() != chunk.max():
        linked &= chunk[:, None] != chunk
    # A pair counts in the first table where it meets.
    counted = linked.copy()
    for earlier in range(table):
        counted &= codes[:, None, earlier] != codes[:, earlier]
    some = linked.any(axis=1)
    return ids[some], (counted @ copies)[some], ids[roots(linked)][some]


def _links(classes: DataFrame, dimensions: int, least: float, bits: int, tables: int, limit: int) -> DataFrame:
    """(`first_id`, `links`, `root`) per vector and cell; the sum of `links` counts each linked vector once."""
    coded = classes.withColumn("codes", plane_codes(F.col("vector"), dimensions, bits, tables))
    member = F.struct("first_id", "copies", "vector", "codes").alias("vector")
    keyed = coded.select("label", member, F.posexplode("codes").alias("table", "code"))

    def link(batches):
        for batch in batches:
            cells = zip(batch.column("table").to_pylist(), batch.column("members"))
            found = [_cell_links(table, members.values, dimensions, least) for table, members in cells]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["first_id", "links", "root"])

    cells = bounded_cells(keyed, ["label", "table", "code"], "vector", limit)
    return cells.mapInArrow(link, "first_id long, links long, root long")
