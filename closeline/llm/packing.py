"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised and closed with an end mark. Every full sequence that
a document fills alone is cut off it; the rest is packed with the rests of
other documents by Karmarkar-Karp differencing, in groups of about GROUP
sequences, so that all sequences come out nearly equal and nearly full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm.byte_tokens import encode, load
from closeline.llm.differencing import fit
from closeline.llm.tables import blocks, read, tokenizer_file

CAPACITY = 1024
END_ID = 0

#: Sequences that one differencing fills, and the tokens by which each may stay short of its capacity.
GROUP = 64
ROOM = 8

#: The last part of a group's tokens is cut this finely: small pieces let the totals come out equal.
FINE_SHARE = 0.06
FINE = 16

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)

#: A piece before it has a place: document, its tokens, the ids before it, its own ids.
Piece = tuple[int | None, int, int, bytes]


def _rests(documents: Iterable[tuple[int | None, bytes]], full: Callable[[Piece], None]) -> Iterator[Piece]:
    """Hands full sequences to ``full`` and yields what is left of each document."""
    for doc_id, ids in documents:
        tokens = len(ids) // 4
        cut = tokens - tokens % CAPACITY
        for start in range(0, cut, CAPACITY):
            full((doc_id, tokens, start, ids[4 * start : 4 * (start + CAPACITY)]))
        if cut < tokens:
            yield doc_id, tokens, cut, ids[4 * cut :]


def _groups(rests: Iterable[Piece]) -> Iterator[list[Piece]]:
    """Groups of pieces that fill GROUP sequences but for their ROOM; the last group may be smaller."""
    most = GROUP * (CAPACITY - ROOM)
    group, total = [], 0
    for doc_id, tokens, start, ids in rests:
        while ids:
            size = min(len(ids) // 4, most - total)
            if total >= most * (1 - FINE_SHARE):
                size = min(size, FINE)
            group.append((doc_id, tokens, start, ids[: 4 * size]))
            start, total, ids = start + size, total + size, ids[4 * size :]
            if total == most:
                yield group
                group, total = [], 0
    if group:
        yield group


def _pack(path: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = load(path)
    end = END_ID.to_bytes(4, "little")
    following = TaskContext.get().partitionId() << 40
    rows: list[tuple] = []

    def place(pieces: Iterable[Piece]) -> None:
        nonlocal following
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            rows.append((doc_id, doc_tokens, start, len(ids) // 4, following, offset, ids))
            offset += len(ids) // 4
        following += 1

    def encoded() -> Iterator[tuple[int | None, bytes]]:
        for block in blocks(batches, "text"):
            texts = [text or "" for text in block.column("text").cast(pa.string()).to_pylist()]
            for doc_id, text in zip(block.column("doc_id").to_pylist(), texts, strict=True):
                yield doc_id, encode(tokens, text) + end

    def out() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays(
            [pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), PIECES, strict=True)], schema=PIECES
        )
        rows.clear()
        return batch

    for group in _groups(_rests(encoded(), lambda piece: place([piece]))):
        for _, members in fit([len(ids) // 4 for *_, ids in group], CAPACITY):
            place(group[i] for i in members)
        yield out()
    if rows:
        yield out()


def pack(documents: DataFrame, tokenizer: str) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids (little-endian, 32 bits).

    ``documents`` has doc_id and text; further columns are ignored. A null text
    is an empty one, which has the end mark alone. Repeated rows are packed as
    often as they occur. Each task packs its own part of the table, so nothing
    is shuffled, and only the last sequences of a task can be far from full.
    The table must be read in the same order if a task is repeated, as files are.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    kinds = "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
    return texts.mapInArrow(lambda batches: _pack(tokenizer, batches), kinds)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
