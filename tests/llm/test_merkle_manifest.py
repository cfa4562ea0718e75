"""The hash tree and its proofs against a tree built in plain Python."""

import hashlib
import zlib

import pytest

from closeline.llm.merkle_manifest import proofs, tamper_checks
from tests.llm.corpus import odd_documents


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root over ``nodes``, and each one's siblings on the way there."""
    siblings, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    siblings[leaf] += "".join(nodes[j] for j in run if j != i)
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
    return nodes[0], siblings


def expected(leaves):
    """(id, leaf, subroot, root, siblings) of every (group, id, leaf)."""
    least = lambda v: (v is not None, v if v is not None else 0)
    groups = sorted({g for g, _, _ in leaves}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [sorted((x for x in leaves if x[0] == g), key=lambda x: (least(x[1]), x[2])) for g in groups]
    built = [climb([leaf for _, _, leaf in tree]) for tree in trees]
    root, above = climb([subroot for subroot, _ in built])
    return [
        (i, leaf, subroot, root, own + up)
        for tree, (subroot, siblings), up in zip(trees, built, above, strict=True)
        for (_, i, leaf), own in zip(tree, siblings, strict=True)
    ]


@pytest.mark.parametrize("sizes", [[1], [2], [8], [9, 1], [130, 0, 7, 1, 64], [1, 2, 1, 3, 1, 1, 1, 9, 1, 70]])
def test_proofs_equal_a_tree_built_in_order(spark, sizes):
    rows = [(f"Z{g}é" if g else None, i * 7 % 131, digest(f"{g} {i}")) for g, n in enumerate(sizes) for i in range(n)]
    frame = spark.createDataFrame(rows, "group string, id long, leaf string")
    frame = frame.selectExpr("group", "id", "unhex(leaf) leaf", "unhex(leaf) again").repartition(5)
    found = proofs(frame).selectExpr("id", *(f"lower(hex({c})) {c}" for c in ("leaf", "subroot", "root", "siblings", "folded")))
    found = [tuple(r) for r in found.collect()]
    assert all(r[5] == r[3] for r in found)
    assert sorted(r[:5] for r in found) == sorted(expected(rows))


def test_changed_rows_are_found(spark, scratch):
    documents = odd_documents(spark)
    documents.write.parquet(f"{scratch}/documents.parquet")
    rows = documents.collect()
    show = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: digest("".join(map(show, (r.doc_id, r.source, r.lang, r.n_chars, r.text))))
    found = tamper_checks(spark, scratch).collect()
    wanted = [(i, x, s, r, digest(p)) for i, x, s, r, p in expected([(r.lang, r.doc_id, leaf(r)) for r in rows])]
    assert sorted(map(repr, wanted)) == sorted(repr(tuple(r)[:5]) for r in found)
    chosen = {r.doc_id for r in rows if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0}
    altered = {leaf(r) for r in rows if r.doc_id in chosen and any("A" <= c <= "Z" for c in r.text or "")}
    assert {r.leaf for r in found if not r.verified} == altered
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_no_rows(spark):
    assert proofs(spark.createDataFrame([], "group string, id long, leaf binary, again binary")).collect() == []
