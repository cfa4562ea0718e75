"""Words become tokens by the block, each different word once."""

import numpy as np
import pyarrow as pa
import pytest

from closeline.llm.lm_scoring import FIRST, FURTHER, Model, Tokens, _split, _tokenized

SINGLE = [mark + bytes([i]) for mark in (FIRST, FURTHER) for i in range(256)]


def test_words_are_known_or_spelled_in_pieces_or_bytes():
    tokens = [b"the", FIRST + b"sto", FURTHER + b"ck", *SINGLE]
    words, ends = _split(pa.array([b" the stock\tthe\n", None, b"", b"xy \xc5\xaf"], pa.binary()))
    assert (words.to_pylist(), ends.tolist()) == ([b"the", b"stock", b"the", b"xy", b"\xc5\xaf"], [3, 3, 3, 5])
    found, stops = Tokens(tokens).of(words)
    spelled = [b"the", FIRST + b"sto", FURTHER + b"ck", b"the", FIRST + b"x", FURTHER + b"y", FIRST + b"\xc5", FURTHER + b"\xaf"]
    assert [tokens[i] for i in found] == spelled
    assert stops.tolist() == [1, 3, 4, 6, 8]


def test_texts_keep_their_own_tokens():
    tokens = [b"a", b"b", *SINGLE]
    model = Model.new(tokens, np.ones(len(tokens)))
    block = pa.RecordBatch.from_pydict({"text": pa.array([b"a b", None, b"b", b"cc a"], pa.binary())})
    ((_, sizes, texts),) = _tokenized([block], model)
    assert sizes == [2, 0, 1, 2]
    assert [[tokens[i] for i in text] for text in texts] == [[b"a", b"b"], [], [b"b"], [FIRST + b"c", FURTHER + b"c", b"a"]]


@pytest.mark.parametrize("size", [1, 200])
def test_probabilities_of_all_tokens_sum_to_one(size):
    """Also where weights are so large that their exponents need care."""
    model = Model.new(SINGLE, np.arange(1.0, len(SINGLE) + 1))
    model.rows[model.outputs :, :-1] = np.random.default_rng(1).normal(0, size, (len(model.rows) - model.outputs, model.rows.shape[1] - 1))
    around = np.array([5, 9, 70])
    each = [model.run(np.concatenate([around, [token], around]))[0] for token in range(len(SINGLE))]
    assert np.exp(each).sum() == pytest.approx(1, abs=1e-4)
