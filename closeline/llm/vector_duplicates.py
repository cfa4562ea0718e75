"""Near-duplicate embeddings through a pivot-permutation index.

Pivots are vectors of a bounded sample that lie far apart, so that a large group
of near copies has few of them and its members agree on their nearest. Every vector is described by its
nearest pivots in order and stands in the inverted list of each of them. Two
vectors that share enough pivots are compared by cosine, in the list of the
first pivot they share. Long lists are cut into blocks, and each pair of blocks
is a task of its own, so no list has to fit one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.lineage import materialize
from closeline.llm.components import components
from closeline.llm.tables import read

#: Vectors that pivots are chosen from.
SAMPLE = 4096

#: Pivots, nearest pivots that describe a vector, and how many of them a pair must share.
PIVOTS = 128
NEAREST = 10
SHARED = 3

#: Vectors of a list that are compared with each other at a time.
BLOCK = 1000


def _units(vectors: list[list[float]]) -> np.ndarray:
    found = np.array(vectors, dtype=np.float64)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _apart(units: np.ndarray, limit: float) -> np.ndarray:
    """Up to PIVOTS of the vectors, each the farthest from those before it.

    None is within twice the angle of ``limit`` of another.
    """
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < PIVOTS and nearest.min() < 2 * limit**2 - 1:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def _described(pivots: np.ndarray) -> Callable:
    """For mapInArrow: adds the numbers of the nearest pivots, the nearest first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(_units(batch.column("embedding").to_pylist()) @ pivots.T), axis=1, kind="stable")
                nearest = pa.array(list(order[:, :NEAREST].astype(np.int32)), pa.list_(pa.int32()))
                yield batch.append_column("nearest", nearest)

    return run


def _compared(limit: float) -> Callable:
    """For applyInArrow: links inside one pair of blocks of one pivot's list.

    A linked vector gets a row with the number of vectors it links to and the
    smallest node of its group within the blocks.
    """

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        _, pivot, low, high = (k.as_py() for k in key)
        nodes, block = rows["node"].to_numpy(), rows["block"].to_numpy()
        has = np.zeros((len(nodes), PIVOTS), dtype=np.float32)
        np.put_along_axis(has, np.array(rows["nearest"].to_pylist()), 1, axis=1)
        linked = has @ has.T >= min(SHARED, int(has[0].sum()))
        linked &= has[:, :pivot] @ has[:, :pivot].T == 0  # pairs that share an earlier pivot are judged there
        if low != high:
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        if linked.any():
            units = _units(rows["embedding"].to_pylist())
            linked &= units @ units.T >= limit
        group = nodes.copy()
        while True:
            least = np.minimum(group, np.where(linked, group[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == group).all():
                break
            group = least
        some = linked.any(axis=1)
        links = linked @ rows["copies"].to_numpy()
        return pa.table({"node": nodes[some], "links": links[some].astype(np.int64), "other": group[some]})

    return run


def vector_duplicates(embeddings: DataFrame, limit: float = 0.98) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept): vectors linked by a cosine of at least ``limit``.

    Vectors are compared if their labels are equal and not null. Null vectors,
    zero vectors and those with null or non-finite parts link with nothing. All
    vectors must have one length. n_links counts the other rows linked
    directly; component_id is the smallest vec_id reachable over links. Equal
    vectors are indexed once and counted as often as they occur. No pair below
    the limit is linked; a pair above it is missed only if it shares fewer than
    SHARED of NEAREST pivots. Further columns are ignored.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "embedding")))
    nodes = rows.where("usable").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes)
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("embedding").collect()
    pivots = _apart(_units([r[0] for r in sample]), limit) if sample else np.zeros((1, 1))
    kinds = nodes.withColumn("nearest", F.lit(None).cast("array<int>")).schema
    described = nodes.mapInArrow(_described(pivots), kinds)
    # the first pivot that a pair shares is never among the last SHARED - 1 of either vector
    near = min(NEAREST, len(pivots))
    firsts = F.slice(F.array_sort("nearest"), 1, near - min(SHARED, near) + 1)
    lists = materialize(described).withColumn("pivot", F.explode(firsts))
    counts = lists.groupBy("label", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = lists.join(counts, ["label", "pivot"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    cells = placed.select("label", "pivot", "low", "high", "block", "node", "copies", "nearest", "embedding")
    found = cells.groupBy("label", "pivot", "low", "high").applyInArrow(_compared(limit), "node long, links long, other long")
    found = materialize(found)

    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = nodes.select("node", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    linked = linked.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    joined = rows.select("vec_id", "node").join(linked, "node", "left")
    least = joined.where("node is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return joined.join(least, "component", "left").select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.98 or more."""
    return vector_duplicates(read(spark, tables_dir, "embeddings"))
