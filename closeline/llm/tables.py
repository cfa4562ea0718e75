"""Reading the corpus tables, and the text conventions that the operators share."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of characters other than ASCII white space: blank, tab, newline, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_CLASS = r"[\x20\x09-\x0D]"

#: Bytes of text that a Python task works on at a time; a longer text is worked on alone.
BLOCK_BYTES = 4 << 20

#: Stands in for a null id in joins and orders: nulls come first.
NO_ID = -(2**63)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_key(column: str | Column) -> Column:
    """An id that is never null, for equality joins and orders."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(NO_ID)).cast("long")


def text_key(text: str | Column) -> Column:
    """31 bits of the text's checksum: tells apart rows that share an id but not their text."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary")).bitwiseAND(0x7FFFFFFF)


def blocks(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most BLOCK_BYTES in the binary ``column``, one row at least."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class WordHashes(dict):
    """Word (bytes) to a 64-bit hash, remembered for the words seen lately."""

    MOST = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words, by doubling; the order of words counts."""
    if len(words) < width:
        return np.empty(0, dtype=np.uint64)
    odd = np.uint64(0x9E3779B97F4A7C15)
    total, done, power, size = None, 0, words, 1
    while True:
        if width & size:
            if total is None:
                total = power
            else:
                n = len(words) - done - size + 1
                total = mix(total[:n] * odd + power[done : done + n])
            done += size
        if done == width:
            return total
        n = len(power) - size
        power = mix(power[:n] * odd + power[size : size + n])
        size *= 2
