"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Texts with equal shingle sets form one node. Nodes whose SetSketch registers
agree in a whole band meet in a bucket. Pairs from buckets are first judged by
the likelihood of their registers, then confirmed on the full shingle sets.
Small buckets give all their pairs.
Large ones that are not linked as a whole by then are compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.lineage import materialize
from closeline.llm.components import components
from closeline.llm.set_sketch import likely_similarity, registers
from closeline.llm.tables import WordHashes, blocks, id_key, mix, read, window_hashes

#: Registers per band, and the chance to miss a pair that is exactly at the limit.
BAND = 5
MISS = 1e-5

#: Buckets of more nodes than this are compared in blocks of so many nodes, not pair by pair.
SMALL_BUCKET = 12
BLOCK = 250

#: Shingles that such a comparison takes at a time.
COLUMNS = 4096

#: Standard deviations that an estimate may lie below the limit before the pair is dropped unconfirmed.
DOUBT = 5


def bands(percent: int) -> int:
    """Number of bands that finds pairs at the limit with the wanted certainty."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND))


def _shingles(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle as a whole."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return np.empty(0, dtype=np.uint64)
    size = min(width, len(words))
    return np.unique(mix(window_hashes(hashes.of(words), size) + np.uint64(size)))


def _node(shingles: np.ndarray) -> int:
    """A fingerprint of the set."""
    return int(mix(np.array([np.sum(mix(shingles)) + np.uint64(len(shingles))])).view(np.int64)[0])


def _sketched(width: int, count: int) -> Callable:
    """For mapInArrow: sketch and buckets of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for block in blocks(batches, "text"):
            sets = [_shingles(text or b"", width, hashes) for text in block.column("text").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            nodes, sketches, buckets = ([None] * len(sets) for _ in range(3))
            if len(full):
                owner = np.repeat(np.arange(len(full)), sizes[full])
                found = registers(np.concatenate([sets[i] for i in full]), owner, len(full), count * BAND)
                keys = np.tile(np.arange(count, dtype=np.uint64), (len(full), 1))
                for values in np.moveaxis(found.reshape(len(full), count, BAND), 2, 0):
                    keys = mix(keys * np.uint64(65537) + values)
                for i, sketch, key in zip(full, found, keys.view(np.int64), strict=True):
                    nodes[i], sketches[i], buckets[i] = _node(sets[i]), sketch.tobytes(), key
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc"),
                    block.column("key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(sketches, pa.binary()),
                    pa.array(buckets, pa.list_(pa.int64())),
                ],
                names=["doc", "key", "n_shingles", "node", "sketch", "buckets"],
            )

    return run


def _with_shingles(width: int) -> Callable:
    """For mapInArrow: the full shingle set of each node, from the text of one of its documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for block in blocks(batches, "text"):
            sets = [_shingles(text or b"", width, hashes) for text in block.column("text").to_pylist()]
            same = [len(s) > 0 and _node(s) == node for s, node in zip(sets, block.column("node").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"]
            ).filter(pa.array(same))

    return run


def _likely(limit: float) -> Callable:
    """For mapInArrow: pairs whose registers do not rule out the limit."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (
                    np.stack([np.frombuffer(x, dtype=np.uint16) for x in batch.column(c).to_pylist()])
                    for c in ("sketch_a", "sketch_b")
                )
                sizes = (batch.column(c).to_numpy().astype(float) for c in ("size_a", "size_b"))
                least = limit - DOUBT * math.sqrt(limit * (1 - limit) / a.shape[1])
                yield batch.select(["a", "b"]).filter(pa.array(likely_similarity(a, b, *sizes) >= least))

    return run


def _confirmed(percent: int) -> Callable:
    """For mapInArrow: pairs whose full sets are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist(), strict=True):
                both = np.sort(np.frombuffer(a + b, dtype=np.uint64), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


class _Links:
    """Confirmed links between nodes, and what confirming takes."""

    def __init__(self, sketches: DataFrame, shingles: DataFrame, percent: int) -> None:
        self.sketches, self.shingles, self.percent = sketches, shingles, percent
        self.found: DataFrame | None = None

    def _both(self, pairs: DataFrame, table: DataFrame, names: dict[str, str]) -> DataFrame:
        for side in ("a", "b"):
            renamed = table.select(F.col("node").alias(side), *(F.col(c).alias(f"{x}_{side}") for c, x in names.items()))
            pairs = pairs.join(renamed, side)
        return pairs

    def add(self, pairs: DataFrame) -> None:
        """Confirms the pairs (a, b), which are distinct and in order, and adds those that hold."""
        judged = self._both(pairs, self.sketches, {"sketch": "sketch", "n_shingles": "size"})
        likely = judged.mapInArrow(_likely(self.percent / 100), "a long, b long")
        full = self._both(likely, self.shingles, {"shingles": "set"})
        self.extend(full.mapInArrow(_confirmed(self.percent), "a long, b long"))

    def extend(self, links: DataFrame) -> None:
        """Adds confirmed links and reduces all of them to one per node and component."""
        if self.found is not None:
            links = links.unionByName(self.found.select(F.col("node").alias("a"), F.col("component").alias("b")))
        self.found = components(links)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shared elements of every two sets."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.append(True, values[1:] != values[:-1])) - 1
    often = np.bincount(column) > 1
    keep = often[column]
    column, owner = (np.cumsum(often) - 1)[column[keep]], owner[keep]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(often.sum()), COLUMNS):
        at = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        has = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        has[owner[at], column[at] - start] = 1
        total += has @ has.T
    return total.astype(np.int64)


def _linked_blocks(percent: int) -> Callable:
    """For applyInArrow: each node of two blocks that has a link, with the smallest node of its group there."""

    def run(rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        shared = _shared(sets)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        np.fill_diagonal(linked, True)
        group = nodes.copy()
        while True:
            least = np.where(linked, group[None, :], np.iinfo(np.int64).max).min(axis=1)
            if (least == group).all():
                break
            group = least
        moved = group != nodes
        return pa.table({"a": nodes[moved], "b": group[moved]})

    return run


def _link_large(members: DataFrame, shingles: DataFrame, links: _Links) -> None:
    """Links the nodes of large buckets (bucket, node, n), block by block.

    Buckets whose nodes are all linked by now are left out. The others are cut
    into blocks of BLOCK nodes; every two blocks are a task that compares full
    shingle sets and returns a row per linked node, not per pair.
    """
    grouped = members.join(links.found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    open_ = members.join(mixed.where("lo <> hi").select("bucket"), "bucket")
    blocks_ = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = open_.withColumns({"blocks": blocks_, "block": F.pmod(F.xxhash64("node"), blocks_).cast("int")})
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = placed.select("bucket", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "node")
    full = cells.join(shingles, "node")
    found = full.groupBy("bucket", "low", "high").applyInArrow(_linked_blocks(links.percent), "a long, b long")
    links.extend(found)


def _row_key() -> Column:
    """Tells apart texts that share an id or have none."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def _grouped(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (doc, key, n_shingles, node, component) of every document; those without words have no component."""
    count = bands(percent)
    texts = documents.select(id_key("doc_id").alias("doc"), _row_key().alias("key"), F.col("text").cast("binary").alias("text"))
    kinds = "doc long, key long, n_shingles long, node long, sketch binary, buckets array<long>"
    rows = materialize(texts.mapInArrow(_sketched(width, count), kinds))

    members = rows.select("node", F.explode("buckets").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(shared, "bucket"))
    owners = rows.join(shared.select("node").distinct(), "node").groupBy("node").agg(
        F.min(F.struct("doc", "key")).alias("row"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles")
    )
    owners = materialize(owners)
    shingles = texts.join(owners.select("row.*", "node"), ["doc", "key"]).select("node", "text")
    shingles = shingles.mapInArrow(_with_shingles(width), "node long, shingles binary")
    shingles = materialize(shingles)
    links = _Links(owners.select("node", "sketch", "n_shingles"), shingles, percent)

    small = shared.where(F.col("n") <= SMALL_BUCKET).select("bucket", "node")
    other = small.withColumnRenamed("node", "b")
    links.add(small.withColumnRenamed("node", "a").join(other, "bucket").where("a < b").select("a", "b").distinct())
    _link_large(shared.where(F.col("n") > SMALL_BUCKET), shingles, links)

    grouped = rows.select("doc", "key", "n_shingles", "node").join(links.found, "node", "left")
    return grouped.withColumn("component", F.coalesce("component", "node"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept): groups of documents linked by similar shingle sets.

    Two documents are linked if their sets of distinct ``width``-word shingles
    share at least ``percent`` per cent of their union. component_id is the
    smallest doc_id reachable over links. Texts are lower-cased from A to Z; a
    text of fewer words is one shingle. Null and empty texts have no shingles
    and no links. Repeated rows give a row each. A null doc_id is never a
    component_id unless the whole group has none.
    """
    grouped = _grouped(documents, width, percent)
    doc_id = F.nullif("doc", id_key(F.lit(None)))
    least = grouped.where("node is not null").groupBy("component").agg(F.min(doc_id).alias("least"))
    return grouped.join(least, "component", "left").select(
        doc_id.alias("doc_id"),
        "n_shingles",
        F.coalesce("least", doc_id).alias("component_id"),
        F.coalesce(F.coalesce("least", doc_id).eqNullSafe(doc_id), F.lit(False)).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    Different texts under one id, or without an id, are documents of their own;
    one without an id stays only if its whole group has none. Documents without
    words are no duplicates of each other, and all stay. Columns of any name pass
    through.
    """
    grouped = _grouped(documents, width, percent)
    first = F.min(F.struct((F.col("doc") == id_key(F.lit(None))).alias("no_id"), "doc", "key")).alias("row")
    worded = grouped.where("node is not null").groupBy("component").agg(first)
    worded = worded.select("row.doc", "row.key", F.lit(True).alias("words"))
    wordless = grouped.where("node is null").select("doc", "key", F.lit(False)).distinct()
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document")
    keyed = documents.select(id_key("doc_id").alias("doc"), _row_key().alias("key"), whole)
    joined = keyed.join(worded.union(wordless), ["doc", "key"])
    # repeated rows of one document are duplicates too, unless they have no words
    own = F.when(~F.col("words"), F.monotonically_increasing_id())
    return joined.withColumn("own_row", own).dropDuplicates(["doc", "key", "own_row"]).select("document.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their 3-word shingles."""
    return near_duplicates(read(spark, tables_dir, "documents"), width=3, percent=85)
