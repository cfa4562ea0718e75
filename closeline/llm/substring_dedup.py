"""Passages that repeat across or within documents: found by seed and extend, and removed.

A window of WINDOW words is anchored at its smallest SEED-word hash, so equal
windows share their anchor, and neighbouring windows mostly share one too.

1. Seeds: each run of windows with one anchor is a row. Rows meet by anchor.
   A run whose words, extended over all its windows, equal those of an earlier
   run is a repeat as a whole.
2. Extension: anchors whose surroundings differ between runs mark the ends of
   repeats. Only there are single windows compared, one row per window.
3. Neighbouring repeated windows join into maximal repeats.

Rows are compared with the first of their kind, never pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.window import Window

from closeline.functions.lineage import materialize
from closeline.llm.tables import BLANK_CLASS, BLANKS, WordHashes, blocks, id_key, mix, read, text_key, window_hashes

WINDOW = 20
SEED = 5

SPANS = ArrayType(StructType().add("start", "long").add("length", "long"))


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive hashes, by doubling."""
    size = 1
    while 2 * size <= width:
        hashes, size = np.minimum(hashes[:-size], hashes[size:]), 2 * size
    return hashes if size == width else np.minimum(hashes[: size - width], hashes[width - size :])


def _windows(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and anchor of each window."""
    return window_hashes(words, WINDOW), _least(window_hashes(words, SEED), WINDOW - SEED + 1)


def _runs(windows: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and hash of all words of each run of equal anchors, and whether it is known.

    Where a run repeats a window, as in a text that says one phrase over and
    over, the repeats are known without looking at other documents: stretches
    of them are runs of their own, and what is between is cut into single windows.
    """
    heads = np.append(True, anchors[1:] != anchors[:-1])
    run = np.cumsum(heads) - 1
    order = np.argsort(windows, kind="stable")
    again = (windows[order[1:]] == windows[order[:-1]]) & (run[order[1:]] == run[order[:-1]])
    known = np.zeros(len(windows), dtype=bool)
    if again.any():
        known[order[1:][again]] = True
        heads |= np.isin(run, run[known]) & ~(known & np.append(False, known[:-1]))
    starts = np.flatnonzero(heads)
    sizes = np.diff(np.append(starts, len(anchors)))
    within = (np.arange(len(anchors)) - np.repeat(starts, sizes)).astype(np.uint64)
    return starts, sizes, np.add.reduceat(mix(windows + within), starts), known[starts]


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, dict]]:
    """Key, text key and word hashes of each text of WINDOW words or more, with the other columns."""
    hashes = WordHashes()
    for block in blocks(batches, "text"):
        for row in block.to_pylist():
            words = (row.pop("text") or b"").split()
            if len(words) >= WINDOW:
                yield row["doc"], row["part"], hashes.of(words), row


def _seed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "span", "doc", "place", "size", "known"]
    columns: list[list[np.ndarray]] = [[] for _ in names]
    for doc, part, words, _ in _texts(batches):
        windows, anchors = _windows(words)
        starts, sizes, spans, known = _runs(windows, anchors)
        place = (part << 32) + starts
        # known repeats meet no others, so they are spread over the tasks
        meet = np.where(known, mix(place.astype(np.uint64) + np.uint64(doc % 2**64)), anchors[starts])
        for column, values in zip(
            columns, (meet, spans, np.full(len(starts), doc), place, sizes, known), strict=True
        ):
            column.append(values.astype(np.uint64).view(np.int64) if values.dtype == np.uint64 else values)
        if sum(map(len, columns[0])) > 100_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=names)
            columns = [[] for _ in names]
    if columns[0]:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=names)


def _window_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the runs listed in ``runs``."""
    for doc, part, words, row in _texts(batches):
        windows, anchors = _windows(words)
        at = np.concatenate([np.arange(r["place"], r["place"] + r["size"]) for r in row["runs"]]) - (part << 32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchors[at].view(np.int64)),
                pa.array(windows[at].view(np.int64)),
                pa.array(np.full(len(at), doc)),
                pa.array(at + (part << 32)),
            ],
            names=["anchor", "span", "doc", "place"],
        )


def _keyed(documents: DataFrame) -> DataFrame:
    """Documents by an id that is never null; ``part`` tells apart different texts under one id."""
    return documents.select(
        id_key("doc_id").alias("doc"), text_key(F.col("text")).alias("part"), F.col("text").cast("binary").alias("text")
    )


def _later() -> Column:
    """Whether an earlier place has the same anchor and words; a repeated row is one place."""
    return F.rank().over(Window.partitionBy("anchor", "span").orderBy("doc", "place")) > 1


def repeated_windows(documents: DataFrame) -> DataFrame:
    """Runs of windows that start earlier too: doc, part, place (text key and first word) and size."""
    texts = _keyed(documents)
    rows = texts.mapInArrow(_seed_rows, "anchor long, span long, doc long, place long, size long, known boolean")
    # one exchange by anchor serves all three windows
    by_anchor = Window.partitionBy("anchor")
    seeds = rows.repartition("anchor").withColumn("later", F.col("known") | _later())
    seeds = seeds.withColumn("mixed", F.min("span").over(by_anchor) != F.max("span").over(by_anchor))
    seeds = materialize(seeds.where("later or mixed").select("doc", "place", "size", "later"))
    part = F.shiftright("place", 32).alias("part")
    ends = seeds.where("not later").groupBy("doc", part).agg(F.collect_list(F.struct("place", "size")).alias("runs"))
    singles = texts.join(ends, ["doc", "part"]).mapInArrow(_window_rows, "anchor long, span long, doc long, place long")
    singles = singles.withColumn("later", _later()).where("later")
    return seeds.where("later").select("doc", part, "place", "size").unionByName(
        singles.select("doc", part, "place", F.lit(1).cast("long").alias("size"))
    )


def _spans(runs: list[dict], part: int) -> list[tuple[int, int]]:
    """Maximal repeats (first word, word after the last) from windows in any order."""
    found: list[tuple[int, int]] = []
    for start, end in sorted((r["place"] - (part << 32), r["place"] - (part << 32) + r["size"] + WINDOW - 1) for r in runs):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def _cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words in ``spans`` and the white space after them."""
    if not spans:
        return text
    raw = np.frombuffer(text, dtype=np.uint8)
    blank = np.isin(raw, np.frombuffer(BLANKS.encode(), dtype=np.uint8))
    starts = np.append(np.flatnonzero(~blank & np.append(True, blank[:-1])), len(text))
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : starts[first]])
        at = starts[end]
    return b"".join([*kept, text[at:]])


def _clean_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        texts, removed, spans = [], [], []
        for text, part, runs in zip(*(block.column(c).to_pylist() for c in ("text", "part", "runs")), strict=True):
            found = _spans(runs or [], part)
            spans.append([{"start": a, "length": b - a} for a, b in found])
            removed.append(sum(b - a for a, b in found))
            texts.append(text and _cut(text, found))
        columns = {c: block.column(c) for c in block.schema.names if c not in ("part", "runs")}
        columns |= {"text": pa.array(texts, pa.binary()), "n_removed": pa.array(removed, pa.int64())}
        columns["repeats"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with every repeated passage but its first occurrence cut out of ``text``.

    A word goes if a window of 20 consecutive words that covers it also starts
    earlier: in a smaller doc_id, or further up in the same document. Windows
    are judged on the input, not on what is left. Added are ``n_removed``, a
    number of words, and ``repeats``, the maximal repeats as word ranges.

    Null texts stay null; null ids come first. A row that is repeated, id and
    text alike, counts once and gives equal results. Different texts under one
    id are taken in the order of a checksum. Other columns pass through, and
    those named like an added one are replaced.
    """
    rest = [c for c in documents.columns if c not in ("text", "n_removed", "repeats")]
    runs = repeated_windows(documents).groupBy("doc", "part").agg(F.collect_list(F.struct("place", "size")).alias("runs"))
    whole = documents.select(
        F.struct(*rest).alias("rest"),
        id_key("doc_id").alias("doc"),
        text_key(F.col("text")).alias("part"),
        F.col("text").cast("binary").alias("text"),
    )
    joined = whole.join(runs, ["doc", "part"], "left").select("rest", "part", "text", "runs")
    kinds = joined.select("rest", "text").schema.add("n_removed", "long").add("repeats", SPANS)
    cleaned = joined.mapInArrow(_clean_rows, kinds)
    return cleaned.select("rest.*", F.col("text").cast("string").alias("text"), "n_removed", "repeats")


def repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document."""
    cleaned = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), f"{BLANK_CLASS}+", " "))
    kept = F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)
    return cleaned.select(
        "doc_id", (kept + F.col("n_removed")).cast("long").alias("n_words"), "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
