"""The trie of all conversations' opening turns, with what each shared opening saves.

A node is a distinct sequence of first turns. Conversations are sorted by their
turns in ranges, so that each task gets a stretch of the trie in preorder:

1. A stretch is encoded as balanced parentheses. The matching close of a node
   ends its subtree; it is found on least excesses of blocks. Within the subtree,
   leaves are counted as ``()`` pairs, and savings come from running sums.
2. Only the outermost nodes of a stretch, its spine, can go on in its
   neighbours. Spines merge by the digest of their path. They form a small trie,
   a few rows per task, which adds up their subtrees in the same way.

However many conversations open alike, they spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.lineage import materialize
from closeline.llm.tables import BLANK_CLASS, NO_ID, id_key

DIGEST = 16

NODES = (
    "place long, spine boolean, path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends string"
)


class Parentheses:
    """Balanced parentheses of a tree whose nodes' depths are given in preorder."""

    BLOCK = 64

    def __init__(self, depth: np.ndarray) -> None:
        self.open = np.arange(len(depth)) + np.append(0, np.cumsum(depth[:-1] - depth[1:] + 1))
        steps = np.full(2 * len(depth), -1, dtype=np.int64)
        steps[self.open] = 1
        self.leaf = steps[self.open + 1] == -1
        self.excess = np.cumsum(steps)
        blocks = -(-len(steps) // self.BLOCK)
        self.leaves = 1 << blocks.bit_length()
        # a heap of least excesses: node i lies over 2i and 2i + 1, blocks are at the bottom
        self.least = np.full(2 * self.leaves, len(steps), dtype=np.int64)
        padded = np.append(self.excess, np.full(blocks * self.BLOCK - len(steps), len(steps)))
        self.least[self.leaves : self.leaves + blocks] = padded.reshape(blocks, self.BLOCK).min(axis=1)
        row = self.leaves
        while row > 1:
            self.least[row // 2 : row] = self.least[row : 2 * row].reshape(-1, 2).min(axis=1)
            row //= 2

    def _scan(self, at: np.ndarray, below: np.ndarray) -> np.ndarray:
        """First place from ``at`` on with an excess under ``below``, or the end of its block."""
        at = at.copy()
        going = np.flatnonzero(at % self.BLOCK != 0)
        while len(going):
            going = going[(at[going] < len(self.excess)) & (at[going] % self.BLOCK != 0)]
            going = going[self.excess[at[going]] >= below[going]]
            at[going] += 1
        return at

    def sizes(self) -> np.ndarray:
        """Number of nodes in each subtree, from the matching close of its top."""
        below = self.excess[self.open]
        close = self._scan(self.open + 1, below)
        far = np.flatnonzero((close % self.BLOCK == 0) & (self.excess[np.minimum(close, len(self.excess) - 1)] >= below))
        below, node = below[far], self.leaves + close[far] // self.BLOCK
        while (low := np.flatnonzero(self.least[node] >= below)).size:
            node[low] = np.where(node[low] % 2 == 1, (node[low] + 1) // 2, node[low] + 1)
        while (high := np.flatnonzero(node < self.leaves)).size:
            left = 2 * node[high]
            node[high] = np.where(self.least[left] < below[high], left, left + 1)
        start = (node - self.leaves) * self.BLOCK
        first = self.excess[start] < below
        close[far] = np.where(first, start, self._scan(start + 1, below))
        return (close - self.open + 1) // 2


def _parents(depth: np.ndarray) -> np.ndarray:
    """Each node's parent: the last one before it that is one level higher; -1 for the root."""
    count = len(depth)
    keys = np.sort(depth * count + np.arange(count))
    found = np.searchsorted(keys, (depth - 1) * count + np.arange(count)) - 1
    return np.where(depth > depth[0], keys[found] % count, -1)


def _least_ids(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Smallest id of each range, from minima of runs of 1, 2, 4, ... ids."""
    result, minima, width = np.empty(len(start), dtype=np.int64), ids, 1
    while len(start) and width <= (end - start).max():
        fits = np.flatnonzero((end - start >= width) & (end - start < 2 * width))
        result[fits] = np.minimum(minima[start[fits]], minima[end[fits] - width])
        minima, width = np.minimum(minima[:-width], minima[width:]), 2 * width
    return result


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum over each subtree."""
    total, at = np.append(0, np.cumsum(values)), np.arange(len(sizes))
    return total[at + sizes] - total[at]


def _path_digests(path: bytes, count: int) -> list[bytes]:
    """Digests of the first 0, 1, ..., count - 1 turns."""
    state, found = hashlib.sha256(), []
    for turn in range(count):
        found.append(state.digest())
        state.update(path[turn * DIGEST : (turn + 1) * DIGEST])
    return found


def _stretch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one task's conversations, which come sorted by path and id."""
    table = pa.Table.from_batches([b for b in batches if len(b)] or [pa.record_batch([[], [], []], names=["conv", "path", "words"])])
    if not len(table):
        return
    ids, paths = np.asarray(table["conv"]), table["path"].to_pylist()
    words = np.asarray(table["words"].combine_chunks().flatten(), dtype=np.int64)
    lengths = np.asarray([len(p) // DIGEST for p in paths])
    starts = np.cumsum(lengths) - lengths
    turn = np.frombuffer(b"".join(paths), dtype=np.uint64).reshape(-1, 2)
    conv = np.repeat(np.arange(len(ids)), lengths)
    within = np.arange(len(turn)) - starts[conv]
    # a turn is new if it or one before it differs from the previous conversation's
    known = (conv > 0) & (within < lengths[conv - 1])
    before = np.where(known, starts[conv - 1] + within, 0)
    known &= (turn == turn[before]).all(axis=1)
    changes = np.append(0, np.cumsum(~known))
    new = changes[1:] > changes[starts[conv]]
    # the root comes first
    depth = np.append(0, within[new] + 1)
    first = np.append(0, conv[new])
    tokens = np.append(0, words[new])
    tree = Parentheses(depth)
    sizes, parent = tree.sizes(), _parents(depth)
    end = np.append(first, len(ids))[np.arange(len(depth)) + sizes]
    n_convs, least = end - first, _least_ids(ids, first, end)
    spine = (first == 0) | (end == len(ids))
    whole = ~spine
    children = np.bincount(parent[1:][whole[1:]], minlength=len(depth))
    # conversations that end at a node stand first among its members
    alike = np.append(np.flatnonzero(np.append(True, np.bincount(conv[new], minlength=len(ids))[1:] > 0)), len(ids))
    run_end = alike[np.searchsorted(alike, first, side="right")]
    # an empty conversation creates no node but the root
    empty = int((lengths == 0).sum())
    run_end[0] = empty
    at_end = lengths[first] == depth
    names = np.where(ids == NO_ID, "null", ids.astype(str))
    ends = [",".join(names[a:b]) if e else None for a, b, e in zip(first, run_end, at_end, strict=True)]
    spine_first, spine_last = _path_digests(paths[0], lengths[0] + 1), _path_digests(paths[-1], lengths[-1] + 1)
    path = [None] * len(depth)
    for i in np.flatnonzero(spine):
        path[i] = (spine_first if first[i] == 0 else spine_last)[depth[i]]
    columns = {
        "place": (TaskContext.get().partitionId() << 40) + np.arange(len(depth)),
        "spine": spine,
        "path": pa.array(path, pa.binary()),
        "parent_path": pa.array([None if p < 0 else path[p] for p in parent], pa.binary()),
        "conv_id": least,
        "depth": depth,
        "parent_conv_id": pa.array(least[parent], mask=parent < 0),
        "n_convs": n_convs,
        "n_children": children,
        "n_leaves": _sums(tree.leaf & whole, sizes),
        "saved_tokens": _sums((n_convs - 1) * tokens * whole, sizes),
        "words": tokens,
        "ends": pa.array(ends, pa.string()),
    }
    yield from pa.table(columns).to_batches(max_chunksize=10_000)


def _merge_spines(table: pa.Table) -> pa.Table:
    """Adds what spine nodes themselves count to all spine nodes over them."""
    table = table.sort_by("place")
    column = {c: np.asarray(table[c]) for c in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")}
    tree, parent = Parentheses(column["depth"]), _parents(column["depth"])
    sizes = tree.sizes()
    leaf = tree.leaf & (column["n_children"] == 0)
    changed = {
        "parent_conv_id": pa.array(column["conv_id"][parent], mask=parent < 0),
        "n_children": column["n_children"] + np.bincount(parent[1:], minlength=len(parent)),
        "n_leaves": column["n_leaves"] + _sums(leaf, sizes),
        "saved_tokens": column["saved_tokens"] + _sums((column["n_convs"] - 1) * column["words"], sizes),
    }
    return pa.table({c: changed.get(c, table[c]) for c in table.column_names})


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """A row per distinct sequence of first turns, the empty one included.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text``. A node's members are the conversations that start
    with its turns. Columns: ``conv_id``, the smallest member; ``depth``;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, childless
    nodes in its subtree, itself included; ``saved_tokens``, the words that need
    no second pass if every node of the subtree is read once; and ``ends``, the
    ids of members that have no more turns, in order and joined by commas.

    A null role or text is empty, and so are null turns. Null ids come first, and
    ``ends`` has them as "null". Rows that share an id are members of their own.
    Other columns are ignored. No conversations give no rows.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    part = lambda t, name: F.coalesce(t[name], F.lit(""))
    digest = lambda t: F.md5(F.concat_ws(":", F.octet_length(part(t, "role")), part(t, "role"), part(t, "text")))
    found = lambda t: F.size(F.split(F.trim(F.regexp_replace(part(t, "text"), f"{BLANK_CLASS}+", " ")), " "))
    words = lambda t: F.when(F.regexp_like(part(t, "text"), F.lit(r"[^\x20\x09-\x0D]")), found(t)).otherwise(0)
    rows = conversations.select(
        id_key("conv_id").alias("conv"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, words).alias("words"),
    )
    rows = materialize(rows).repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
    nodes = materialize(rows.mapInArrow(_stretch, NODES))
    texts = F.array_sort(F.collect_list(F.when(F.col("ends").isNotNull(), F.struct("place", "ends"))))
    spines = nodes.where("spine").groupBy("path").agg(
        F.min("place").alias("place"),
        *(F.first(c).alias(c) for c in ("depth", "words")),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.array_join(texts["ends"], ",").alias("ends"),
        F.lit(None).cast("long").alias("parent_conv_id"),
    )
    spines = materialize(spines.groupBy().applyInArrow(_merge_spines, spines.schema))
    # the parent's smallest member may be another task's
    over = spines.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("over"))
    under = nodes.where("not spine and parent_path is not null").join(over, "parent_path")
    shown = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    parts = [nodes.where("not spine and parent_path is null"), under.withColumn("parent_conv_id", F.col("over")), spines]
    both = reduce(DataFrame.unionByName, [p.select(*shown) for p in parts])
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c)).alias(c)
    return both.select(known("conv_id"), "depth", known("parent_conv_id"), *shown[3:7], F.coalesce("ends", F.lit("")).alias("ends"))
