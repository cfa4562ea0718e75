"""Shards of nearly equal size by sampled splitters.

Rows are ordered by a hash of their text, so that equal texts lie together.
A size-weighted sample of these keys gives splitters that cut the table into
many small ranges of nearly equal size; their exact sizes are then summed,
overfull ranges are subdivided, and whole ranges are dealt to the shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from closeline.functions.lineage import materialize
from closeline.llm.tables import read

SHARDS = 24

#: Ranges per shard, and keys sampled per range. They bound what the driver holds, whatever the table's size.
RANGES = 60
SAMPLES = 16

#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def _splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Upper ends of key ranges that hold about the same number of bytes.

    A row is drawn with a chance in proportion to its size, by a hash of the
    row, so a repeated task draws the same. A key that fills a range by itself
    gets one of its own.
    """
    chance = F.col("size") * float(ranges * SAMPLES) / float(total)
    draw = F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    keys = np.sort(np.array([r[0] for r in rows.where(draw < chance).select("key").collect()], dtype=np.int64))
    ends = keys[SAMPLES // 2 :: SAMPLES]
    alone = np.unique(ends[1:][ends[1:] == ends[:-1]])
    return np.unique(np.concatenate([ends, alone[alone > np.iinfo(np.int64).min] - 1]))


def _range_of(splitters: np.ndarray) -> Column:
    """Number of the range that holds ``key``."""

    @F.pandas_udf("int")
    def find(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in keys:
            yield pd.Series(np.searchsorted(splitters, part.to_numpy(), side="left").astype(np.int32))

    return find("key")


def _deal(cells: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int]]:
    """Shard and number of rows before it there for each cell (bytes, rows, ...): the largest first, to the emptiest."""
    heap = [(0, shard, 0) for shard in range(shards)]
    placed = [(0, 0)] * len(cells)
    for i in sorted(range(len(cells)), key=lambda i: (-cells[i][0], i)):
        size, shard, rows = heapq.heappop(heap)
        placed[i] = (shard, rows)
        heapq.heappush(heap, (size + cells[i][0], shard, rows + cells[i][1]))
    return placed


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Rows (doc_id, size, text_crc32, shard, slot): nearly equal bytes per shard, slots gapless from 0.

    ``documents`` has doc_id and text; further columns are ignored. A null text
    counts as an empty one. Equal texts share a shard, unless together they
    exceed a fair share of the bytes: only then are they spread. Repeated rows
    get a slot each. Texts are read once and never shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    spark = documents.sparkSession
    total = rows.agg(F.sum("size")).first()[0] or 0
    fair = max(1, total // shards)
    usual = max(1, fair // RANGES)
    ranged = rows.withColumn("range", _range_of(_splitters(rows, max(1, total), shards * RANGES)))
    found = ranged.groupBy("range").agg(F.sum("size"), F.min("key") == F.max("key")).collect()
    #: Overfull ranges are cut by key, which keeps equal texts together, or by row if one text alone exceeds a shard.
    parts = [(r, int(size // usual), bool(one)) for r, size, one in found if size >= 2 * usual and (not one or size > fair)]
    kinds = "range int, parts int, one_key boolean"
    split = ranged.join(F.broadcast(spark.createDataFrame(parts, kinds)), "range", "left").select(
        *ranged.columns,
        F.when(F.col("parts").isNull(), 0)
        .otherwise(
            F.pmod(F.when(F.col("one_key"), F.xxhash64("doc_id", F.lit("part"))).otherwise(F.xxhash64("key")), "parts")
        )
        .cast("int")
        .alias("part"),
    )
    cells = split.groupBy("range", "part").agg(F.sum("size"), F.count("*")).orderBy("range", "part").collect()
    placed = _deal([(size, count) for _, _, size, count in cells], shards)
    table = [(r, part, shard, before) for (r, part, _, _), (shard, before) in zip(cells, placed, strict=True)]
    within = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    return (
        split.withColumn("rank", F.row_number().over(within))
        .join(F.broadcast(spark.createDataFrame(table, "range int, part int, shard int, before long")), ["range", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("rank") - 1).alias("slot"))
    )


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document among 24 shards of nearly equal bytes."""
    return assign_shards(read(spark, tables_dir, "documents")).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
