"""BPE with word ends, in numpy: many words are merged at once, round by round.

The symbols of all words lie in one flat array. In each round every pair of
neighbours is looked up by binary search among the sorted pair keys of the
vocabulary, and each word merges its pair of the lowest rank, until none of
its pairs can merge.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm.byte_tokens import chars_of_bytes
from closeline.llm.tables import blocks, read, tokenizer_file

#: Words of the vocabulary, from its public description: contractions, letters, single digits, other signs.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}++|\p{N}|[^\s\p{L}\p{N}]++")

NEVER = np.iinfo(np.int64).max


def _lower(text: str) -> str:
    """Lower case of each character by itself; str.lower() also looks at the neighbours of a sigma."""
    return text.lower() if "Σ" not in text else "".join(map(str.lower, text))


class WordBpe:
    """Encodes and decodes texts for a tokenizer file whose BPE marks word ends."""

    #: Words remembered; beyond that the memory starts anew.
    MOST = 600_000

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        chars = chars_of_bytes()
        self.inner = np.array([vocab[c] for c in chars], dtype=np.int64)
        self.last = np.array([vocab[c + end] for c in chars], dtype=np.int64)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.apart = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.tokens = dict(sorted((i, token) for token, i in (vocab | self.special).items()))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.known: dict[str, bytes] = {}

    def _ranks(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Rank of the merge of each symbol with the next one of its word, NEVER where there is none."""
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = (self.keys[at] == keys) & (words[:-1] == words[1:])
        return np.append(np.where(found, self.ranks[at], NEVER), NEVER)

    def merge(self, words: list[str]) -> Iterator[np.ndarray]:
        """Ids of each word."""
        data = [word.encode() for word in words]
        sizes = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
        raw = np.frombuffer(b"".join(data), dtype=np.uint8)
        symbols, owner = self.inner[raw], np.repeat(np.arange(len(data)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[raw[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks = self._ranks(symbols, owner)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(owner))))
            final = lowest == NEVER
            done.append((owner[final], symbols[final]))
            at = np.flatnonzero((ranks == lowest) & ~final)
            # in a run such as a a a the pairs overlap: every other one merges, from the left
            runs = np.append(True, at[1:] != at[:-1] + 1)[: len(at)]
            first = np.maximum.accumulate(np.where(runs, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stay = ~final
            stay[at + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (owner, symbols)
        order = np.argsort(owner, kind="stable")
        return iter(np.split(symbols[order], np.cumsum(np.bincount(owner, minlength=len(data)))[:-1]))

    def _learn(self, words: list[str]) -> None:
        if words:
            for word, ids in zip(words, self.merge(words), strict=True):
                self.known[word] = ids.astype("<u4").tobytes()

    def _words(self, text: str) -> list[str | bytes]:
        """Words of the text in order; special tokens in it are given as their ids."""
        found, start = [], 0
        for mark in self.apart.finditer(text):
            found += self._words(text[start : mark.start()])
            found.append(self.special[mark[0]].to_bytes(4, "little"))
            start = mark.end()
        return found + WORDS.findall(_lower(unicodedata.normalize("NFC", text[start:])))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.MOST:
            self.known.clear()
        cut = [self._words(text) for text in texts]
        self._learn([w for w in set().union(*cut).difference(self.known) if isinstance(w, str)])
        known = self.known
        for words in cut:
            yield b"".join([known[w] if isinstance(w, str) else w for w in words])

    def decode(self, ids: bytes) -> str:
        """The tokens with blanks between them: this vocabulary's file names no decoder that would join them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _mapped(column: str, kind: pa.DataType, work: Callable[[pa.Array], Iterable]) -> Callable:
    """A function for mapInArrow that replaces one column, a block of rows at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, column):
            at = block.schema.get_field_index(column)
            columns = list(block.columns)
            columns[at] = pa.array(list(work(columns[at])), kind)
            yield pa.RecordBatch.from_arrays(columns, names=block.schema.names)

    return run


_loaded: dict[tuple[str, float], WordBpe] = {}


def _tokenizer(path: str) -> WordBpe:
    """The tokenizer of a file, read once per Python process."""
    key = (path, os.path.getmtime(path))
    if key not in _loaded:
        _loaded[key] = WordBpe(path)
    return _loaded[key]


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (doc_id, ids): the ids of each whole text, little-endian and 32 bits each.

    ``documents`` has doc_id and text; further columns are ignored. A null text
    is an empty one and has no ids. Repeated rows are encoded one by one.
    """

    def work(texts: pa.Array) -> Iterator[bytes]:
        return _tokenizer(tokenizer).encode([text or "" for text in texts.cast(pa.string()).to_pylist()])

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("ids"))
    return texts.mapInArrow(_mapped("ids", pa.binary(), work), texts.schema)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Rows of ``encode_documents`` with one more column, the decoded ``text``."""

    def work(rows: pa.Array) -> Iterator[bytes]:
        bpe = _tokenizer(tokenizer)
        return (bpe.decode(ids or b"").encode() for ids in rows.to_pylist())

    twice = encoded.select("*", F.col("ids").alias("text"))
    return twice.mapInArrow(_mapped("text", pa.binary(), work), twice.schema).withColumn(
        "text", F.col("text").cast("string")
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded text for every document."""
    path = tokenizer_file("word_bpe_49k.json")
    decoded = decode_documents(encode_documents(read(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
