"""The prefix trie against one built with dictionaries, over one task and many."""

import random

import numpy as np
import pytest

from closeline.llm.prefix_trie import Parentheses, prefix_trie

TYPES = "conv_id long, turns array<struct<role: string, text: string>>, path string"


def expected(rows):
    members = {}
    for conv_id, turns, _ in rows:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conv_id, len(path)))
    order = lambda i: -(2**63) if i is None else i
    least = {p: min((i for i, _ in m), key=order) for p, m in members.items()}
    own = {p: (len(m) - 1) * len(p[-1][1].split()) if p else 0 for p, m in members.items()}
    children = {p: 0 for p in members}
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for p in members:
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            saved[p[:depth]] += own[p]
    ends = {p: ",".join("null" if i is None else str(i) for i in sorted((i for i, n in m if n == len(p)), key=order)) for p, m in members.items()}
    return sorted(
        repr((least[p], len(p), least[p[:-1]] if p else None, len(m), children[p], leaves[p], saved[p], ends[p]))
        for p, m in members.items()
    )


def made_up(count):
    """Made-up conversations: many open alike, some are equal, empty or very long."""
    rnd = random.Random(7)
    turn = lambda: (rnd.choice(["user", "assistant", None]), rnd.choice(["a", "b  c", "\n", None, "d e f"]))
    openings = [[turn() for _ in range(5)] for _ in range(3)]
    rows = [(i, rnd.choice(openings)[: rnd.randint(0, 5)] + [turn() for _ in range(rnd.randint(0, 3))], "x") for i in range(count)]
    return [*rows, (None, openings[0], "x"), (3, openings[0], "x"), (count, None, "x"), (count + 1, openings[0] + [("user", "z")] * 300, "x")]


@pytest.mark.parametrize("partitions", ["1", "3", "40"])
def test_equals_a_trie_of_dictionaries(spark, partitions):
    rows = made_up(150)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = prefix_trie(spark.createDataFrame(rows, TYPES)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(repr(tuple(r)) for r in found) == expected(rows)


def test_no_conversations_and_only_empty_ones(spark):
    assert prefix_trie(spark.createDataFrame([], TYPES)).collect() == []
    rows = [(5, [], None), (4, None, None)]
    assert [repr(tuple(r)) for r in prefix_trie(spark.createDataFrame(rows, TYPES)).collect()] == expected(rows)


@pytest.mark.parametrize("deep", [0.3, 0.95])
def test_matching_closes(deep):
    rnd = np.random.default_rng(2)
    depth = [0]
    for _ in range(5000):
        depth.append(depth[-1] + 1 if rnd.random() < deep else int(rnd.integers(1, depth[-1] + 2)))
    sizes, open_nodes = [0] * len(depth), []
    for i, d in enumerate([*depth, -1]):
        while open_nodes and depth[open_nodes[-1]] >= d:
            top = open_nodes.pop()
            sizes[top] = i - top
        open_nodes.append(i)
    assert Parentheses(np.array(depth)).sizes().tolist() == sizes
