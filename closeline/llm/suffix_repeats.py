"""Removal of bytes that an earlier document has too, found by sorting suffixes.

A byte goes if a string of WINDOW bytes that covers it also starts in a
document with a smaller id. Equal strings are neighbours in suffix order.
Suffixes are sorted by a few bytes at a time, and only those that still tie by
the next ones, so strings found equal are equal in every byte.

Sorting every suffix of a corpus would shuffle many times its size, so only
those that can matter are sorted:

1. Shards: documents are dealt to shards of about SHARD_BYTES. The strings that
   start at neighbouring places and have the same least GRAM-byte hash, their
   anchor, form a run. Equal strings have equal anchors wherever they stand.
2. Runs meet by anchor, each shard's once. A run of an earlier document settles
   equal ones at once. Where runs with one anchor differ, the first document's
   text of each is needed.
3. Sorting: the suffixes of these texts are sorted by anchor, and a string's
   first document decides. An anchor with very many texts is sorted in parts,
   whose equal strings meet once more.

Shards answer for their own documents, so a passage that a third of all
documents share is one row per shard, not one per document.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from closeline.llm.tables import id_key, mix, read

WINDOW = 50
GRAM = 16

#: Text of one shard; a longer document is a shard of its own size.
SHARD_BYTES = 8 << 20

#: Strings hashed at a time, which bounds memory for very long texts and keeps arrays in the processor's cache.
BLOCK = 1 << 18

#: Strings of one run at most, so that a run's repeats fit the bits of a long.
RUN = 63

#: Texts with one anchor that are sorted together, about 70 bytes each.
TEXTS_PER_PART = 50_000

_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))

RUNS = "bucket int, shard int, anchor array<int>, span array<long>, doc array<long>"
ANSWERS = "shard int, span array<long>, part array<int>, repeats array<long>"
TEXTS = "bucket int, shard int, anchor array<int>, part array<int>, doc array<long>, span array<long>, size array<long>, text binary"
SETTLED = "shard int, span array<long>, repeats array<long>"
STRINGS = "string binary, first long, shard array<int>, doc array<long>, span array<long>, repeats array<long>"
SPANS = ArrayType(StructType().add("start", "long").add("length", "long"))


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


class Hashes:
    """Prefix polynomial hashes of ``data``, modulo 2**64: any part's hash takes two look-ups."""

    def __init__(self, data: np.ndarray) -> None:
        # rounded up, so that few lengths occur
        count = 1 << len(data).bit_length()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * _powers(_BASE, count)[: len(data)], out=self.sums[1:])
        self.shift = _powers(pow(_BASE, -1, 2**64), count)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.shift[start]

    def each(self, width: int) -> np.ndarray:
        """Hashes of the ``width`` bytes from every place."""
        parts = self.sums[width:] - self.sums[:-width]
        return parts * self.shift[: len(parts)]


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive hashes, by doubling."""
    size = 1
    while 2 * size <= width:
        hashes, size = np.minimum(hashes[:-size], hashes[size:]), 2 * size
    return hashes if size == width else np.minimum(hashes[: size - width], hashes[width - size :])


class Shard:
    """Documents of one shard in order of their ids, their texts end to end, and the texts' runs."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by("doc").combine_chunks()
        sizes = np.asarray(pc.fill_null(pc.binary_length(self.table["text"]), 0), dtype=np.int64)
        self.data = np.frombuffer(b"".join(t for t in self.table["text"].to_pylist() if t), dtype=np.uint8)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        starting = np.ones(len(self.data), dtype=bool)
        for start, end in zip(self.starts, self.ends, strict=True):
            starting[max(start, end - WINDOW + 1) : end] = False
        found = [self._runs(starting, at) for at in range(0, len(self.data), BLOCK)]
        self.at, self.size, self.anchor, self.span = (
            np.concatenate([f[i] for f in found] or [np.empty(0, dtype=kind)])
            for i, kind in enumerate((np.int64, np.int64, np.uint64, np.int64))
        )
        self.doc = np.asarray(self.table["doc"], dtype=np.int64)[np.searchsorted(self.ends, self.at, side="right")]
        # texts are in order of their ids, so the first of equal runs has the smallest
        _, self.first, self.kind = np.unique(self.span, return_index=True, return_inverse=True)

    def _runs(self, starting: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Place, number of strings, anchor and hash of the runs that start in one block."""
        data, starting = self.data[at : at + BLOCK + WINDOW - 1], starting[at : at + BLOCK]
        if len(data) < WINDOW:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
        hashes = Hashes(data)
        anchors = _least(mix(hashes.each(GRAM)), WINDOW - GRAM + 1)
        starting = starting[: len(anchors)]
        heads = np.flatnonzero(starting & np.append(True, (anchors[1:] != anchors[:-1]) | ~starting[:-1]))
        ends = np.flatnonzero(starting & np.append((anchors[1:] != anchors[:-1]) | ~starting[1:], True)) + 1
        pieces = -(-(ends - heads) // RUN)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = np.repeat(heads, pieces) + RUN * piece
        size = np.minimum(np.repeat(ends, pieces) - first, RUN)
        span = mix(hashes.of(first, first + size + WINDOW - 1) + size.astype(np.uint64))
        # a least hash is small, so it is mixed again before its bits are used
        return first + at, size, mix(anchors[first]), span.view(np.int64)

    def texts(self, runs: np.ndarray, groups: np.ndarray) -> pa.Array:
        """The bytes of some runs, end to end for each group; ``groups`` has the first run of each."""
        sizes = self.size[runs] + WINDOW - 1
        offsets = np.append(0, np.cumsum(sizes))
        at = np.arange(offsets[-1]) + np.repeat(self.at[runs] - offsets[:-1], sizes)
        return _binary(offsets[np.append(groups, len(runs))], self.data[at])


def _high(anchor: np.ndarray) -> np.ndarray:
    """The half of an anchor that tells it from others in its bucket; the other half chooses the bucket."""
    return (anchor >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _bucket(anchor: np.ndarray, buckets: int) -> np.ndarray:
    return ((anchor & np.uint64(2**32 - 1)) % np.uint64(buckets)).astype(np.int32)


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def _lists(group: np.ndarray, columns: dict[str, np.ndarray]) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Distinct groups, and each column's values as one list per group."""
    order = np.argsort(group, kind="stable")
    groups, starts = np.unique(group[order], return_index=True)
    offsets = pa.array(np.append(starts, len(group)).astype(np.int32))
    return groups, {name: pa.ListArray.from_arrays(offsets, pa.array(c[order])) for name, c in columns.items()}


def _flat(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row that each one comes from."""
    lists = table[column].combine_chunks()
    sizes = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    return np.asarray(lists.flatten()), np.repeat(np.arange(len(table)), sizes)


def _send_runs(table: pa.Table, buckets: int) -> pa.Table:
    shard = Shard(table)
    anchor = shard.anchor[shard.first]
    bucket, lists = _lists(
        _bucket(anchor, buckets),
        {"anchor": _high(anchor), "span": shard.span[shard.first], "doc": shard.doc[shard.first]},
    )
    number = np.full(len(bucket), table["shard"][0].as_py(), dtype=np.int32)
    return pa.table({"bucket": bucket, "shard": number, **lists})


def _compare_runs(table: pa.Table, texts_per_part: int) -> pa.Table:
    """Tells each shard which of its runs an earlier document has (part -1), and which texts must be sorted."""
    anchor, row = _flat(table, "anchor")
    span, doc = _flat(table, "span")[0], _flat(table, "doc")[0]
    shard = np.asarray(table["shard"])[row]
    order = np.lexsort((doc, span, anchor))
    anchor, span, doc, shard = anchor[order], span[order], doc[order], shard[order]
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    first = new_anchor | np.append(True, span[1:] != span[:-1])
    starts, group = np.flatnonzero(new_anchor), np.cumsum(new_anchor) - 1
    texts = np.add.reduceat(first.astype(np.int64), starts)
    compared = (texts > 1) & (np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts))
    parts = -(-texts // texts_per_part)[group]
    part = np.where(first, np.where(parts > 1, 1 + span % parts, 0), -1)
    told = ~first | compared[group]
    shards, lists = _lists(shard[told], {"span": span[told], "part": part[told].astype(np.int32)})
    lists["repeats"] = pa.nulls(len(shards), pa.list_(pa.int64()))
    return pa.table({"shard": shards.astype(np.int32), **lists})


def _send_texts(table: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    part, span = _flat(answers, "part")[0], _flat(answers, "span")[0]
    part, span = part[part >= 0], span[part >= 0]
    shard = Shard(table)
    runs = shard.first[np.searchsorted(shard.span[shard.first], span)]
    bucket = _bucket(mix(shard.anchor[runs] + part.astype(np.uint64)), buckets)
    order = np.argsort(bucket, kind="stable")
    columns = {"anchor": _high(shard.anchor[runs]), "part": part.astype(np.int32), "doc": shard.doc[runs], "span": span}
    groups, lists = _lists(bucket, columns | {"size": shard.size[runs]})
    text = shard.texts(runs[order], np.searchsorted(bucket[order], groups))
    number = np.full(len(groups), table["shard"][0].as_py(), dtype=np.int32)
    return pa.table({"bucket": groups, "shard": number, **lists, "text": text})


def sort_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes ``at`` within their groups, and whether each one equals its predecessor in WINDOW bytes.

    The next bytes of each suffix are sorted as one number, led by the number
    of the suffixes that it ties with. Only those that still tie go on.
    Groups are numbers of 32 bits.
    """
    words = np.ndarray(len(data) + 1, ">u8", np.append(data, np.zeros(8, dtype=np.uint8)), strides=1)
    order, same = np.arange(len(at)), np.zeros(len(at), dtype=bool)
    place, tie, depth = order.copy(), group.astype(np.uint32).astype(np.uint64), 0
    while depth < WINDOW and len(place):
        taken = min((64 - int(tie.max()).bit_length()) // 8, WINDOW - depth, 7)
        bits = np.uint64(8 * taken)
        key = tie << bits | words[at[order[place]] + depth].astype(np.uint64) >> np.uint64(64) - bits
        found = np.argsort(key)
        order[place], key = order[place[found]], key[found]
        equal = np.concatenate([[False], key[1:] == key[:-1], [False]])
        same[place] = equal[:-1]
        left = equal[:-1] | equal[1:]
        place, tie, depth = place[left], np.cumsum(~equal[:-1][left], dtype=np.uint64), depth + taken
    return order, same


def _sorted_strings(table: pa.Table, split: bool) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Equal strings of texts whose anchors are sorted in parts, or of the others, side by side.

    Columns, a value per string: its place in the data (at), number, bit within
    its run, text and the least doc that has it; then the texts' columns, and the data.
    """
    column = {c: _flat(table, c)[0] for c in ("anchor", "part", "doc", "span", "size")}
    column["shard"] = np.asarray(table["shard"])[_flat(table, "span")[1]]
    data, ends = np.frombuffer(b"".join(table["text"].to_pylist()), dtype=np.uint8), np.cumsum(column["size"] + WINDOW - 1)
    chosen = np.flatnonzero((column["part"] > 0) == split)
    if not len(chosen):
        return dict.fromkeys(("at", "number", "bit", "text", "first"), np.empty(0, dtype=np.int64)), column, data
    size = column["size"][chosen]
    text = np.repeat(chosen, size)
    within = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
    at = (ends - column["size"] - WINDOW + 1)[text] + within
    order, same = sort_suffixes(data, at, column["anchor"][text])
    number, heads = np.cumsum(~same) - 1, np.flatnonzero(~same)
    text = text[order]
    first = np.minimum.reduceat(column["doc"][text], heads)[number]
    return {"at": at[order], "number": number, "bit": np.int64(1) << within[order], "text": text, "first": first}, column, data


def _sort_whole(table: pa.Table) -> pa.Table:
    """For each shard, the strings of its runs that an earlier document has, as bits."""
    strings, column, _ = _sorted_strings(table, split=False)
    bits = np.zeros(len(column["doc"]), dtype=np.int64)
    repeats = np.flatnonzero(column["doc"][strings["text"]] > strings["first"])
    np.bitwise_or.at(bits, strings["text"][repeats], strings["bit"][repeats])
    hit = np.flatnonzero(bits)
    shards, lists = _lists(column["shard"][hit], {"span": column["span"][hit], "repeats": bits[hit]})
    return pa.table({"shard": pa.array(shards, pa.int32()), **lists})


def _sort_parts(table: pa.Table) -> pa.Table:
    """Each string of a part, its first document there, and where it stands."""
    strings, column, data = _sorted_strings(table, split=True)
    text = strings["text"]
    columns = {n: column[n][text] for n in ("shard", "doc", "span")} | {"repeats": strings["bit"]}
    numbers, lists = _lists(strings["number"], columns)
    heads = np.searchsorted(strings["number"], numbers)
    spread = (strings["at"][heads][:, None] + np.arange(WINDOW)).ravel()
    texts = _binary(np.arange(len(heads) + 1) * WINDOW, data[spread])
    return pa.table({"string": texts, "first": strings["first"][heads], **lists})


def _cut(table: pa.Table, answers: pa.Table) -> pa.Table:
    shard = Shard(table)
    covered = np.zeros(len(shard.data) + 1, dtype=np.int32)
    bits = np.zeros(len(shard.first), dtype=np.int64)
    known = shard.span[shard.first]
    if len(answers) and len(known):
        span, row = _flat(answers, "span")
        told = np.asarray(pc.is_valid(answers["repeats"]))
        repeats, part = np.full(len(span), -1, dtype=np.int64), np.zeros(len(span), dtype=np.int32)
        part[~told[row]] = _flat(answers, "part")[0]
        repeats[told[row]] = _flat(answers, "repeats")[0]
        here = told[row] | (part == -1)
        np.bitwise_or.at(bits, np.searchsorted(known, span[here]), repeats[here])
    # a later document of this shard repeats the whole run
    repeats = np.where(shard.doc > shard.doc[shard.first][shard.kind], np.int64(-1), bits[shard.kind])
    whole = repeats == -1
    np.add.at(covered, shard.at[whole], 1)
    np.add.at(covered, shard.at[whole] + shard.size[whole] + WINDOW - 1, -1)
    some = np.flatnonzero(~whole & (repeats != 0))
    for i in range(RUN):
        single = shard.at[some[repeats[some] >> i & 1 == 1]] + i
        np.add.at(covered, single, 1)
        np.add.at(covered, single + WINDOW, -1)
    gone = np.cumsum(covered[:-1]) > 0
    kept = np.append(0, np.cumsum(~gone))
    edge = np.append(True, gone[1:] != gone[:-1]) if len(gone) else gone.copy()
    edge[shard.starts[shard.starts < shard.ends]] = True
    heads = np.flatnonzero(edge)
    spans = np.diff(np.append(heads, len(gone)))[gone[heads]]
    heads = heads[gone[heads]]
    before = np.searchsorted(heads, np.append(shard.starts, len(gone)))
    owner = np.repeat(np.arange(len(shard.starts)), np.diff(before))
    removed = pa.StructArray.from_arrays([pa.array(heads - shard.starts[owner]), pa.array(spans)], names=["start", "length"])
    return pa.table({
        "document": shard.table["document"],
        "n_bytes": shard.ends - shard.starts,
        "kept": _binary(kept[np.append(shard.starts, len(gone))], shard.data[~gone]),
        "removed": pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), removed),
    })


def remove_repeated_bytes(documents: DataFrame, texts_per_part: int = TEXTS_PER_PART) -> DataFrame:
    """What is left of each text without the bytes that a document with a smaller id has too.

    A row per document: ``document``, a struct with its columns other than
    text; ``n_bytes`` of the text in UTF-8; ``kept``, the remaining bytes; and
    ``removed``, the maximal runs cut out, as byte ranges. Strings are judged on
    the input, not on what is left, and never reach over the end of a text.

    A null text is empty. A null id comes before all others. Rows that share an
    id, repeated rows too, take nothing from each other. Input columns of any
    name pass through in ``document``.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // SHARD_BYTES + 1
    rest = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    texts = documents.select(
        F.pmod(F.xxhash64(id_key("doc_id")), F.lit(shards)).cast("int").alias("shard"),
        id_key("doc_id").alias("doc"),
        F.struct(*rest).alias("document"),
        F.col("text").cast("binary").alias("text"),
    )
    by_shard = texts.groupBy("shard")
    runs = by_shard.applyInArrow(lambda t: _send_runs(t, shards), RUNS)
    answers = runs.groupBy("bucket").applyInArrow(lambda t: _compare_runs(t, texts_per_part), ANSWERS)
    needed = by_shard.cogroup(answers.groupBy("shard")).applyInArrow(lambda t, a: _send_texts(t, a, shards), TEXTS)
    by_bucket = needed.groupBy("bucket")
    settled, parts = by_bucket.applyInArrow(_sort_whole, SETTLED), by_bucket.applyInArrow(_sort_parts, STRINGS)
    first = parts.groupBy("string").agg(F.min("first").alias("least"))
    parts = parts.join(first, "string").select("least", F.inline(F.arrays_zip("shard", "doc", "span", "repeats")))
    parts = parts.where("doc > least").select("shard", F.array("span").alias("span"), F.array("repeats").alias("repeats"))
    told = answers.unionByName(settled.unionByName(parts), allowMissingColumns=True)
    kinds = texts.select("document").schema.add("n_bytes", "long").add("kept", "binary")
    kinds = kinds.add("removed", SPANS)
    return by_shard.cogroup(told.groupBy("shard")).applyInArrow(_cut, kinds)


def byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of the remaining bytes of every document."""
    cleaned = remove_repeated_bytes(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select(
        "document.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
