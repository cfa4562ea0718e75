"""Byte repeats across documents against a brute-force version, and the suffix sort against sorted byte strings."""

import random

import numpy as np
import pytest

from closeline.llm import suffix_repeats
from closeline.llm.suffix_repeats import WINDOW, remove_repeated_bytes, sort_suffixes
from tests.llm.corpus import odd_documents


def expected(rows):
    """(id, removed ranges) of each text; a null id comes first."""
    first = {}
    texts = [(-(2**63) if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - WINDOW + 1):
            key = text[at : at + WINDOW]
            first[key] = min(first.get(key, i), i)
    found = []
    for (i, text), (doc_id, _) in zip(texts, rows, strict=True):
        gone = np.zeros(len(text) + 2, dtype=bool)
        for at in range(len(text) - WINDOW + 1):
            if first[text[at : at + WINDOW]] < i:
                gone[at + 1 : at + WINDOW + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        kept = bytes(b for b, g in zip(text, gone[1:], strict=False) if not g)
        found.append((doc_id, len(text), kept, list(zip(edges[::2], edges[1::2], strict=True))))
    return sorted(found, key=repr)


def result(rows):
    return sorted(
        (
            (r.document.doc_id, r.n_bytes, bytes(r.kept), [(x.start, x.start + x.length) for x in r.removed])
            for r in rows
        ),
        key=repr,
    )


def made_up(count):
    """Texts from few words, so that many strings of about WINDOW bytes repeat in part."""
    rnd = random.Random(5)
    phrases = ["".join(rnd.choice("ab ") for _ in range(rnd.randint(20, 80))) for _ in range(12)]
    texts = ["".join(rnd.choice([*phrases, "é", "x" * 70, str(rnd.random())]) for _ in range(rnd.randint(1, 30))) for _ in range(count)]
    return [(rnd.randint(0, count), t) for t in texts]


@pytest.mark.parametrize("per_part", [2, 2000])
@pytest.mark.parametrize("shard_bytes", [3000, 8 << 20])
def test_equals_brute_force(spark, monkeypatch, shard_bytes, per_part):
    monkeypatch.setattr(suffix_repeats, "SHARD_BYTES", shard_bytes)
    rows = made_up(120)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(remove_repeated_bytes(documents, texts_per_part=per_part).collect()) == expected(rows)


def test_odd_rows_and_columns(spark):
    documents = odd_documents(spark)
    clashing = documents.selectExpr("*", "1 as shard", "'a' as removed", "'b' as document", "2 as `a.b`")
    cleaned = remove_repeated_bytes(clashing).collect()
    assert result(cleaned) == expected([(r.doc_id, r.text) for r in documents.collect()])
    assert {(r.document.shard, r.document.removed, r.document.document, r.document["a.b"]) for r in cleaned} == {(1, "a", "b", 2)}


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_texts_are_hashed_in_blocks(spark, monkeypatch):
    rows = made_up(20)
    rows.append((99, "".join(t for _, t in rows)))
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id doc", "cast(text as binary) text").toArrow()
    whole = suffix_repeats.Shard(table)
    monkeypatch.setattr(suffix_repeats, "BLOCK", 64)
    blocks = suffix_repeats.Shard(table)
    places = lambda shard: [int(p) for at, n in zip(shard.at, shard.size, strict=True) for p in range(at, at + n)]
    assert places(blocks) == places(whole)


def test_suffixes_are_sorted_within_groups():
    rnd = np.random.default_rng(3)
    data = rnd.choice(np.frombuffer(b"ab", dtype=np.uint8), 4000)
    data[1000:1300] = data[200:500]
    data[2000:2400] = ord("a")
    at, group = np.arange(len(data) - WINDOW), rnd.integers(0, 3, len(data) - WINDOW)
    order, same = sort_suffixes(data, at, group)
    strings = [(int(group[i]), data[i : i + WINDOW].tobytes()) for i in at[order]]
    assert strings == sorted(strings)
    assert same.tolist() == [False] + [a == b for a, b in zip(strings, strings[1:], strict=False)]


def test_only_suffixes_that_tie_are_sorted_again(monkeypatch):
    data = np.random.default_rng(4).integers(0, 256, 4000).astype(np.uint8)
    data[3000:3060] = data[100:160]
    sizes, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda keys: sizes.append(len(keys)) or argsort(keys))
    at = np.arange(len(data) - WINDOW)
    _, same = sort_suffixes(data, at, np.zeros(len(at), dtype=np.int64))
    assert same.sum() == 60 - WINDOW + 1
    assert sizes[0] == len(at) and 0 < max(sizes[1:]) <= 2 * 60
