"""The corpus pipeline as a whole, and its stages with columns named like their own."""

import random

import corpus_pipeline
from closeline.llm.tables import read
from tests.llm.corpus import texts

#: Names that the stages use themselves.
CLASHING = ["measures", "kept", "base_failed", "limits", "group_lang", "words", "own_row", "kept_doc", "doc", "key", "document", "n_removed", "repeats", "a.b"]


def made_up(spark):
    """Good texts, exact and near copies, a shared passage, and poor texts."""
    base = texts(30, 120, 4)
    near = base[1].replace(base[1].split()[60], "changed", 1)
    passage = " ".join(texts(1, 40, 9)[0].split())
    rows = [*base, base[0], near, f"{base[2][:300]} {passage}", f"{texts(1, 90, 8)[0]} {passage}", "too short", None, "ab " * 80]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    return frame.select("*", *(frame["doc_id"].alias(c) for c in CLASHING))


def test_stages_pass_columns_of_any_name_through(spark, scratch):
    docs = made_up(spark)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns and found.schema == docs.schema
        for row in found.collect():
            assert all(row[c] == row.doc_id for c in CLASHING)
            assert name != "repeated passages" or row.n_chars == len(row.text)
        found.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = docs.count()
    assert 37 > kept["quality rules"] > kept["near duplicates"] == kept["repeated passages"] > 20


def test_run_packs_what_is_left(spark, scratch):
    made_up(spark).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert pieces and {p.doc_id for p in pieces} < {r.doc_id for r in read(spark, scratch, "documents").collect()}
