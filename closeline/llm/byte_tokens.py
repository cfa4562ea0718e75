"""Byte-level BPE encoding with the vocabulary files of public tokenizers."""

from __future__ import annotations

import json

import tiktoken

#: The byte-level split pattern of these vocabularies, written so that it seldom backtracks.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def chars_of_bytes() -> list[str]:
    """How vocabularies write each byte: printable ones as themselves, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def load(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a vocabulary file; its ids are the ranks of its merges."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    chars = {c: b for b, c in enumerate(chars_of_bytes())}
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {
        bytes(chars[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Ids of the whole text as little-endian unsigned 32-bit integers; strings of special tokens become those."""
    return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
