"""Scoring documents by masked pseudo-likelihood.

A neural network predicts every token from several tokens on both sides of it. A
document's score is the sum of the log-probabilities of all its tokens. The
vocabulary is learned from the corpus and grows with it: frequent words are one
token, others are spelled in pieces that are tokens too, so no two words share
their tokens.

Training is dealt out: each task trains a copy of the network on all tokens of
its texts, and the copies are averaged row by row, each by what it has learned.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.lineage import materialize
from closeline.llm.tables import blocks, read

#: The vocabulary has about this many words, and half as many pieces, times the root of the corpus's words.
GROWTH = 8

#: Bytes of a piece; a piece that is too rare is spelled in single bytes.
PIECE = 3

#: Marks before the first and the further pieces of a word; no word contains them.
FIRST, FURTHER = b" ", b"\n"

#: Tokens seen on each side, and numbers per row of the network.
SIDE = 3
WIDTH = 32

#: Tokens per training step and scored at a time, size of a step, and tokens that are trained on at least, by repeating a small corpus.
BATCH = 32_768
SCORED = 65_536
RATE = 0.1
LEAST = 2_000_000

#: Words that one copy of the network is trained on, about; their number alone decides how many copies there are.
COPY = 10_000_000

#: Exponents of this size neither overflow nor vanish, even summed.
SAFE = 70

#: Different words that a task counts, and rows of the network that it sends, at a time.
MOST = 400_000
ROWS = 4096


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of binary texts in one array, and where the words of each text end; a null text has none."""
    parts = pc.ascii_split_whitespace(texts.fill_null(b"").view(pa.string()))
    words, sizes = parts.flatten().view(pa.binary()), pc.list_value_length(parts).to_numpy()
    real = pc.not_equal(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty part
    seen = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), seen[np.cumsum(sizes)]


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all runs one after another; a run has ``sizes`` numbers from ``starts`` on."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Tokens:
    """Turns words into the numbers of their tokens, each different word of a block once."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.known = pa.array(tokens, pa.binary())
        pieces = [(self._key(token), i) for i, token in enumerate(tokens) if token[:1] in (FIRST, FURTHER)]
        self.keys, self.numbers = np.array(sorted(pieces), dtype=np.int64).reshape(-1, 2).T

    @staticmethod
    def _key(token: bytes) -> int:
        """A marked piece as one number: its mark, length and bytes."""
        return ((token[:1] == FURTHER) * 4 + len(token) - 1 << 8 * PIECE) + int.from_bytes(token[1:].ljust(PIECE, b"\0"))

    def _spelled(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words that are not in the vocabulary, and how many each word has."""
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        text = np.frombuffer(b"".join(words.to_pylist()) + bytes(PIECE), dtype=np.uint8).astype(np.int64)
        counts = -(-sizes // PIECE)
        word = np.repeat(np.arange(len(sizes)), counts)
        inside = PIECE * _runs(np.zeros_like(counts), counts)
        at, length = (np.cumsum(sizes) - sizes)[word] + inside, np.minimum(PIECE, sizes[word] - inside)

        def keys(at: np.ndarray, length: np.ndarray, further: np.ndarray) -> np.ndarray:
            found = further * 4 + length
            for i in range(PIECE):
                found = (found << 8) + np.where(i < length, text[at + i], 0)
            return found

        key = keys(at, length, inside > 0)
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        rare = self.keys[place] != key
        parts = np.where(rare, length, 1)
        found = np.repeat(self.numbers[place], parts)
        # a rare piece is spelled in bytes
        single = _runs(at[rare], length[rare])
        further = _runs(inside[rare], length[rare]) > 0
        found[np.repeat(rare, parts)] = self.numbers[np.searchsorted(self.keys, keys(single, np.ones_like(single), further))]
        return found, np.bincount(word, parts, len(sizes)).astype(np.int64)

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, and where those of each word end."""
        coded = words.dictionary_encode()
        number = pc.index_in(coded.dictionary, value_set=self.known)
        new = number.is_null().to_numpy(zero_copy_only=False)
        spelled, counts = self._spelled(coded.dictionary.filter(number.is_null()))
        numbers = np.concatenate([number.fill_null(0).to_numpy(), spelled]).astype(np.int32)
        starts, sizes = np.arange(len(new)), np.ones(len(new), dtype=np.int64)
        starts[new], sizes[new] = len(new) + np.cumsum(counts) - counts, counts
        order = coded.indices.to_numpy()
        return numbers[_runs(starts[order], sizes[order])], np.cumsum(sizes[order])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: how often each word occurs; a word may get several rows."""

    def rows(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["token", "n"]
        )

    found: Counter = Counter()
    for block in blocks(batches, "text"):
        for text in block.column("text").to_pylist():
            found.update((text or b"").split())
        if len(found) >= MOST:
            yield rows(found)
            found = Counter()
    yield rows(found)


def _least_count(counted: DataFrame, most: int) -> int:
    """The smallest count, 2 or more, that at most ``most`` tokens reach."""
    held = counted.where("n > 1").groupBy("n").agg(F.count("*").alias("tokens")).toArrow()
    total, least = 0, None
    for n, tokens in sorted(zip(held["n"].to_pylist(), held["tokens"].to_pylist(), strict=True), reverse=True):
        total += tokens
        if total > most:
            break
        least = n
    return least or 2**62


def _vocabulary(texts: DataFrame) -> tuple[list[bytes], np.ndarray, int]:
    """Tokens with their counts, the most frequent first, and the number of words in the corpus."""
    words = texts.mapInArrow(_count_words, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))
    words = materialize(words)
    total = words.agg(F.sum("n")).first()[0] or 0
    most = math.ceil(GROWTH * math.sqrt(total))
    least = _least_count(words, most)
    at = F.explode(F.sequence(F.lit(1), F.length("token"), F.lit(PIECE))).alias("at")
    piece = F.concat(F.when(F.col("at") == 1, F.lit(FIRST)).otherwise(F.lit(FURTHER)), F.expr(f"substring(token, at, {PIECE})"))
    pieces = words.where(F.col("n") < least).select("token", "n", at).groupBy(piece.alias("token")).agg(F.sum("n").alias("n"))
    pieces = materialize(pieces)
    found = dict.fromkeys((mark + bytes([i]) for mark in (FIRST, FURTHER) for i in range(256)), 1)
    for table, limit in ((words, least), (pieces, _least_count(pieces, most // 2))):
        rows = table.where(F.col("n") >= limit).toArrow()
        found.update(zip(rows["token"].to_pylist(), rows["n"].to_pylist(), strict=True))
    tokens = sorted(found, key=lambda token: (-found[token], token))
    return tokens, np.array([found[token] for token in tokens], dtype=float), total


def _softmax(hidden: np.ndarray, weights: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probabilities of the right rows of ``weights``, and for all rows their odds and what these sum to.

    Odds have a row per row of ``weights``, so that sums run over whole rows.
    """
    odds = weights @ hidden.T
    if odds.max() > SAFE or odds.min() < -SAFE:
        odds -= odds.max(axis=0)
    found = odds[right, np.arange(len(right))]
    np.exp(odds, out=odds)
    total = np.ones(len(odds), dtype=odds.dtype) @ odds
    return found - np.log(total), odds, total


@dataclass
class Model:
    """The network: all its weights are rows of one table.

    A token's probability is that of its branch, times its class's within the
    branch, times its own within the class; all depend on the tokens around it.
    Classes are runs of tokens of similar frequency, and branches runs of
    classes. ``learned`` has the summed squares of each row's slopes.
    """

    tokens: list[bytes]
    starts: np.ndarray
    rows: np.ndarray
    learned: np.ndarray

    def __post_init__(self) -> None:
        self.edge = len(self.tokens)  # stands around texts and is not predicted
        self.class_of = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        classes = len(self.starts) - 1
        branches = math.isqrt(classes)
        self.branch_of = np.arange(classes) * branches // classes
        self.mixing = self.edge + 1
        self.outputs = self.mixing + 2 * SIDE * WIDTH
        branch_starts = np.searchsorted(self.branch_of, np.arange(branches + 1))
        # for each level: its first row, and where the children of each node above it start
        self.levels = [
            (self.outputs, np.array([0, branches])),
            (self.outputs + branches, branch_starts),
            (self.outputs + branches + classes, self.starts),
        ]

    @classmethod
    def new(cls, tokens: list[bytes], counts: np.ndarray) -> Model:
        """A network that starts from the frequencies of the tokens."""
        share, most = np.cumsum(np.sqrt(counts)) / np.sqrt(counts).sum(), 2 * math.isqrt(len(tokens))
        groups = np.minimum(share * most, most - 1).astype(int)
        starts = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(tokens))
        found = cls(tokens, starts, np.empty(0), np.empty(0))
        totals = [counts]
        for _, below in reversed(found.levels):
            totals.insert(0, np.add.reduceat(totals[0], below[:-1]))
        shares = [t / np.repeat(over, np.diff(below)) for over, t, (_, below) in zip(totals, totals[1:], found.levels, strict=False)]
        rows = np.zeros((found.outputs + sum(map(len, shares)), WIDTH), dtype=np.float32)
        rows[: found.outputs] = np.random.default_rng(0).normal(0, 1, (found.outputs, WIDTH))
        rows[found.mixing : found.outputs] /= math.sqrt(2 * SIDE * WIDTH)
        rows[found.outputs :, -1] = np.log(np.concatenate(shares))
        return cls(tokens, starts, rows, np.full(len(rows), 1e-8, dtype=np.float32))

    def _learn(self, at: slice | np.ndarray, slope: np.ndarray) -> None:
        self.learned[at] += np.einsum("ij,ij->i", slope, slope) / WIDTH
        self.rows[at] -= slope * (RATE / np.sqrt(self.learned[at]))[:, None]

    def run(self, padded: np.ndarray, learn: bool = False) -> np.ndarray:
        """Log-probability of each token but the SIDE outer ones on either end; 0 for edges."""
        n = len(padded) - 2 * SIDE
        offsets = [k for k in range(2 * SIDE + 1) if k != SIDE]
        around = self.rows[padded]
        mixing = self.rows[self.mixing : self.outputs].reshape(2 * SIDE, WIDTH, WIDTH)
        hidden = np.tanh(sum(around[k : k + n] @ m for k, m in zip(offsets, mixing, strict=True)))
        hidden[:, -1] = 1  # carries the frequencies
        own = padded[SIDE : SIDE + n]
        # tokens of a class stand together, and so do those of a branch
        order = np.argsort(own, kind="stable")[: np.count_nonzero(own != self.edge)]
        seen, own = hidden[order], own[order]
        found, back = np.zeros(len(own)), np.zeros_like(seen)
        group = self.class_of[own]
        path = [np.zeros_like(own), self.branch_of[group], group, own]
        for (first, below), over, right in zip(self.levels, path, path[1:], strict=False):
            ends = np.append(np.flatnonzero(np.diff(over, prepend=-1)), len(over))
            for start, stop in zip(ends[:-1], ends[1:], strict=True):
                low, high = below[over[start]], below[over[start] + 1]
                if high - low == 1:
                    continue
                part, at, chosen = slice(start, stop), slice(first + low, first + high), right[start:stop] - low
                weights, states = self.rows[at], seen[part]
                inner, error, total = _softmax(states, weights, chosen)
                found[part] += inner
                if learn:
                    error[chosen, np.arange(len(chosen))] -= total
                    share = (1 / total)[:, None]
                    back[part] += (error.T @ weights) * share
                    self._learn(at, error @ (states * share))
        if learn:
            slope = np.zeros_like(hidden)
            slope[order] = back * (1 - seen**2)  # 0 for the last column
            inputs = np.zeros_like(around)
            for k, m in zip(offsets, mixing, strict=True):
                inputs[k : k + n] += slope @ m.T
            self._learn(slice(self.mixing, self.outputs), np.concatenate([around[k : k + n].T @ slope for k in offsets]))
            order_in = np.argsort(padded, kind="stable")
            first = np.flatnonzero(np.diff(padded[order_in], prepend=-1))
            self._learn(padded[order_in][first], np.add.reduceat(inputs[order_in], first))
        result = np.zeros(n)
        result[order] = found
        return result

    def over(self, texts: list[np.ndarray], learn: bool = False) -> np.ndarray:
        """Summed log-probability of each text."""
        gap = np.full(SIDE, self.edge, dtype=np.int32)
        padded = np.concatenate([gap, *chain.from_iterable((text, gap) for text in texts)])
        size = BATCH if learn else SCORED
        steps = range(0, len(padded) - 2 * SIDE, size)
        found = [self.run(padded[start : start + size + 2 * SIDE], learn) for start in steps]
        ends = np.cumsum([len(text) + SIDE for text in texts])
        sums = np.concatenate([[0.0], np.cumsum(np.concatenate([*found, np.zeros(SIDE)]))])
        return np.diff(sums[ends - SIDE], prepend=0.0)


def _tokenized(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[tuple[pa.RecordBatch, list[int], list[np.ndarray]]]:
    """Blocks of rows with the number of words and the tokens of each text."""
    tokens = Tokens(model.tokens)
    for block in blocks(batches, "text"):
        words, ends = _split(block.column("text"))
        found, stops = tokens.of(words)
        stops = np.concatenate([[0], stops])[ends]
        yield block, np.diff(ends, prepend=0).tolist(), np.split(found, stops[:-1])


def _trained(model: Model, repeats: int) -> Callable:
    """For mapInArrow: the rows of a copy of the network after training on the task's texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(model.tokens, model.starts, model.rows.copy(), model.learned.copy())
        held = (texts for _, _, texts in _tokenized(batches, own))
        if repeats > 1:
            held = [list(chain.from_iterable(held))] * repeats
        for texts in held:
            if texts:
                own.over(texts, learn=True)
        for start in range(0, len(own.rows), ROWS):
            at = slice(start, start + ROWS)
            parts = [pa.array([start]), pa.array([own.rows[at].tobytes()]), pa.array([own.learned[at].tobytes()])]
            yield pa.RecordBatch.from_arrays(parts, names=["start", "rows", "learned"])

    return run


def _averaged(copies: pa.Table) -> pa.Table:
    """For applyInArrow: the mean of the same rows of all copies, weighted by what each has learned."""
    total, weights = 0.0, 0.0
    for rows, learned in zip(copies["rows"].to_pylist(), copies["learned"].to_pylist(), strict=True):
        weight = np.frombuffer(learned, dtype=np.float32).astype(float)
        total = total + np.frombuffer(rows, dtype=np.float32).reshape(-1, WIDTH) * weight[:, None]
        weights = weights + weight
    mean = (total / weights[:, None]).astype(np.float32)
    return pa.table({"start": copies["start"][:1], "rows": pa.array([mean.tobytes()])})


def fit(documents: DataFrame) -> Model:
    """A model trained on all tokens of all documents."""
    texts = documents.select(F.col("text").cast("binary").alias("text"))
    tokens, counts, total = _vocabulary(texts)
    model = Model.new(tokens, counts)
    if total:
        copies = 1 + total // COPY
        trained = texts.coalesce(copies).mapInArrow(
            _trained(model, math.ceil(LEAST / total)), "start long, rows binary, learned binary"
        )
        for row in trained.groupBy("start").applyInArrow(_averaged, "start long, rows binary").toArrow().to_pylist():
            found = np.frombuffer(row["rows"], dtype=np.float32).reshape(-1, WIDTH)
            model.rows[row["start"] : row["start"] + len(found)] = found
    return model


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Rows (doc_id, n_words, log_likelihood, mean_log_likelihood) of every document, over its whole text.

    The mean is per word. Texts without words, null or empty, have a sum of 0
    and no mean. Repeated rows are scored one by one; further columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, sizes, texts in _tokenized(batches, model):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(model.over(texts), pa.float64())],
                names=["doc_id", "n_words", "log_likelihood"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    scored = texts.mapInArrow(run, "doc_id long, n_words long, log_likelihood double")
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.withColumn("mean_log_likelihood", mean)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    documents = read(spark, tables_dir, "documents")
    return score(documents, fit(documents))
