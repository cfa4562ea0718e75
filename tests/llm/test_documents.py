import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from closeline.llm.differencing import fit
from closeline.llm.lm_scoring import SIDE, WIDTH, Model, score
from closeline.llm.lm_scoring import fit as fit_model
from closeline.llm.near_duplicates import drop_near_duplicates, near_duplicates
from closeline.llm.packing import CAPACITY, pack
from closeline.llm.quality_rules import keep_good, rate
from closeline.llm.sharding import assign_shards
from closeline.llm.substring_dedup import remove_repeats
from closeline.llm.word_bpe import decode_documents, encode_documents
from tests.llm.corpus import DOCUMENTS, odd_documents, pairs, texts


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    return odd_documents(spark).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_empty_tables_give_empty_results(empty):
    results = [
        near_duplicates(empty),
        drop_near_duplicates(empty),
        pack(empty, tokenizer("byte_bpe_50k.json")),
        rate(empty),
        keep_good(empty),
        assign_shards(empty),
        remove_repeats(empty),
        encode_documents(empty, tokenizer("word_bpe_49k.json")),
        score(empty, fit_model(empty)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pieces_join_to_the_tokenizers_ids(odd):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = pack(odd, tokenizer("byte_bpe_50k.json")).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at and len(r.ids) == 4 * r.length
            at += r.length
        assert at <= CAPACITY
    whole = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in pairs(odd))
    pieces = Counter((r.doc_id, r.start, bytes(r.ids)) for r in rows)
    for (doc_id, ids), times in whole.items():
        if doc_id is None or sum(n for (i, _), n in whole.items() if i == doc_id) > times:
            continue  # several texts under one id
        data, start = np.array(ids, "<u4").tobytes(), 0
        found = {s: p for (i, s, p), n in pieces.items() if i == doc_id}
        if times == 1:
            while start < len(ids):
                assert data[4 * start :].startswith(found[start])
                start += len(found[start]) // 4
            assert start == len(ids)
    assert sum(r.length for r in rows) == sum(len(ids) * n for (_, ids), n in whole.items())


def test_differencing_fills_windows_evenly():
    windows = fit([700, 300, 600, 400, 512, 512], 1024)
    assert sorted(i for _, items in windows for i in items) == list(range(6))
    assert len(windows) == 3 and max(total for total, _ in windows) <= 1024
    assert fit([], 1024) == [] and len(fit([600, 600, 600], 1024)) == 3


def removed_by_brute_force(documents):
    key = lambda d: (-(2**63) if d[0] is None else d[0], zlib.crc32((d[1] or "").encode()) & 0x7FFFFFFF)
    seen, found = set(), {}
    for row in sorted(set(documents), key=key):
        words = (row[1] or "").encode().split()
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone[at : at + 20] |= window in seen
            seen.add(window)
        found[row] = [w for w, out in zip(words, gone, strict=True) if not out]
    return found


def test_repeats_are_removed_like_brute_force(odd):
    expected = removed_by_brute_force(pairs(odd))
    got = remove_repeats(odd)
    assert set(got.columns) == {*odd.columns, "repeats"}
    kept = Counter((r.doc_id, tuple((r.text or "").encode().split())) for r in got.collect())
    assert kept == Counter((row[0], tuple(expected[row])) for row in pairs(odd))
    assert got.where("doc_id = 6").first().n_removed == 90
    assert got.where("doc_id = 9").first().text is None


def groups_by_brute_force(documents, width, percent):
    sets = []
    for _, text in documents:
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    ids = lambda g: [documents[i][0] for i in range(len(sets)) if group[i] == g and documents[i][0] is not None]
    return Counter((d[0], len(s), min(ids(g), default=None)) for d, s, g in zip(documents, sets, group, strict=True))


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(odd, width, percent):
    rows = near_duplicates(odd, width, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == groups_by_brute_force(
        pairs(odd), width, percent
    )


def test_large_buckets_link_chains_of_near_copies(spark):
    base = texts(1, 300, 5)[0].split()
    # every copy changes a word more than the one before: neighbours are similar, the ends are not
    rows = [(i, " ".join([f"new{k}" if k % 6 == 0 and k < 6 * i else w for k, w in enumerate(base)])) for i in range(45)]
    rows += [(100 + i, t) for i, t in enumerate(texts(20, 300, 6))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.component_id for r in got if r.doc_id < 100} == {0}
    assert all(r.component_id == r.doc_id for r in got if r.doc_id >= 100)


def test_one_document_of_each_group_stays(odd):
    left = drop_near_duplicates(odd)
    assert left.columns == odd.columns
    found = pairs(left)
    assert len(found) == len(set(found))
    # id 4 has two texts; the second is the first of its group
    assert Counter(i for i, _ in found) == Counter([0, 1, 2, 3, 4, 4, 8, 9, 10, 11, 12, 14, 15, 16, None])


def test_documents_without_ids_stay(spark):
    rows = [(None, t) for t in texts(5, 60, 12)] + [(None, None), (None, None), (7, "same id"), (7, "another text")]
    frame = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    assert Counter(pairs(drop_near_duplicates(frame))) == Counter(rows)


def measures_by_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    signs = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), len("".join(words)), repeated, signs, len(lines) - len(set(lines))


def test_quality_measures_and_verdicts(spark, odd):
    got = Counter((r.doc_id, *r.measures[:5]) for r in rate(odd).collect())
    assert got == Counter((i, *measures_by_brute_force(t)) for i, t in pairs(odd))
    clean = [(i, t, "en", "s") for i, t in enumerate(texts(80, 120, 7))]
    # made-up junk: a sign after every word
    junk = [(100 + i, t.replace(" ", " ### "), "en", "s") for i, t in enumerate(texts(5, 120, 8))]
    rows = spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in keep_good(rows).collect()} == set(range(80))


def test_unusual_repetition_is_rejected_below_the_fixed_limit(spark):
    clean = texts(80, 120, 14)
    words = clean[0].split()
    # made up: 54 of 120 words are in a repeated passage
    rows = [*enumerate(clean), (100, " ".join(words[:93] + words[66:93]))]
    frame = spark.createDataFrame([(*r, "en", "s") for r in rows], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in keep_good(frame).collect()} == set(range(80))


def test_small_groups_are_judged_by_their_own_kind(spark):
    common = [(i, t, "en", "s") for i, t in enumerate(texts(300, 80, 13))]
    # made-up clean texts with very long words, from sources of 20, 50 and 51 documents
    rare = [(1000 * n + i, t.replace(" ", "abcdefghij" * 3 + " "), "xx", f"s{n}") for n in (20, 50, 51) for i, t in enumerate(texts(n, 80, n))]
    rows = spark.createDataFrame(common + rare, "doc_id long, text string, lang string, source string")
    assert keep_good(rows).count() == len(common) + len(rare)


def test_shards_are_even_and_keep_equal_texts_together(spark, odd):
    rows = assign_shards(odd, shards=4).collect()
    assert len(rows) == odd.count()
    many = [(i, t) for i, t in enumerate(texts(600, 30, 9) + texts(1, 30, 10) * 40 + texts(1, 30, 11) * 400)]
    got = assign_shards(spark.createDataFrame(many, "doc_id long, text string"), shards=8).collect()
    sizes, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[r.text_crc32].add(r.shard)
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # the text with 400 copies exceeds a shard and is spread; no other is
    assert [len(p) for p in places.values() if len(p) > 1] == [len(places[zlib.crc32(many[-1][1].encode())])]


def test_word_bpe_equals_the_library(odd):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = Counter((r.doc_id, bytes(r.ids), r.text) for r in decode_documents(encode_documents(odd, path), path).collect())
    expected = Counter()
    for doc_id, text in pairs(odd):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    assert got == expected


def test_log_probabilities_equal_a_plain_softmax():
    rng = np.random.default_rng(4)
    tokens, counts = [b"%d" % i for i in range(90)], np.sort(rng.integers(1, 500, 90))[::-1].astype(float)
    model = Model.new(tokens, counts)
    model.over([rng.integers(0, 90, 50).astype(np.int32) for _ in range(20)], learn=True)
    text = rng.integers(0, 90, 2 * SIDE + 1).astype(np.int32)
    changed = np.tile(text, (90, 1))
    changed[:, SIDE] = np.arange(90)
    found = np.array([model.run(row)[0] for row in changed])
    assert abs(np.exp(found).sum() - 1) < 1e-4
    # the same by hand: scores from the tokens around, a softmax per level, and the product along the path
    mixing = model.rows[model.mixing : model.outputs].reshape(2 * SIDE, WIDTH, WIDTH).astype(float)
    around = np.delete(model.rows[text].astype(float), SIDE, axis=0)
    hidden = np.tanh(np.einsum("ki,kij->j", around, mixing))
    hidden[-1] = 1
    scores = model.rows[model.outputs :].astype(float) @ hidden
    branches, classes = len(set(model.branch_of)), len(model.branch_of)
    softmax = lambda part: part - np.log(np.exp(part).sum())
    wanted = []
    for token in range(90):
        group = model.class_of[token]
        branch = model.branch_of[group]
        of_class = branches + np.flatnonzero(model.branch_of == branch)
        of_token = branches + classes + np.flatnonzero(model.class_of == group)
        levels = [(np.arange(branches), branch), (of_class, branches + group), (of_token, branches + classes + token)]
        wanted.append(sum(softmax(scores[at])[np.flatnonzero(at == own)[0]] for at, own in levels))
    assert np.allclose(found, wanted, atol=1e-4)


def test_scores_tell_held_out_text_from_shuffled_words(spark):
    rng = np.random.default_rng(2)
    # a made-up language in which each word is followed by one of two others
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 2)}w" for i in range(40)]

    def text():
        at, found = int(rng.integers(40)), []
        for _ in range(200):
            found.append(words[at])
            at = (3 * at + 1 + int(rng.integers(2))) % 40
        return found

    schema = "doc_id long, text string"
    model = fit_model(spark.createDataFrame([(i, " ".join(text())) for i in range(150)], schema))
    held_out = [text() for _ in range(40)]
    rows = [(i, " ".join(t)) for i, t in enumerate(held_out)]
    rows += [(100 + i, " ".join(rng.permutation(t))) for i, t in enumerate(held_out)]
    got = {r.doc_id: r.mean_log_likelihood for r in score(spark.createDataFrame([*rows, (999, None)], schema), model).collect()}
    assert got.pop(999) is None
    assert all(got[i] > got[100 + i] for i in range(40))



def test_scores_tell_words_of_one_shape_apart(spark):
    rng = np.random.default_rng(3)
    # a made-up language of 700 words of six small letters, each followed by one of two others
    words = ["".join(w) for w in rng.choice(list("abcdefghijklmnop"), (700, 6))]

    def text():
        at, found = int(rng.integers(700)), []
        for _ in range(200):
            found.append(words[at])
            at = (3 * at + 1 + int(rng.integers(2))) % 700
        return found

    schema = "doc_id long, text string"
    model = fit_model(spark.createDataFrame([(i, " ".join(text())) for i in range(400)], schema))
    held_out = [text() for _ in range(20)]
    swapped = [[w if i % 4 else words[int(rng.integers(700))] for i, w in enumerate(t)] for t in held_out]
    invented = [[w if i % 4 else w[::-1] for i, w in enumerate(t)] for t in held_out]
    rows = [(100 * k + i, " ".join(t)) for k, kind in enumerate((held_out, swapped, invented)) for i, t in enumerate(kind)]
    got = {r.doc_id: r.mean_log_likelihood for r in score(spark.createDataFrame(rows, schema), model).collect()}
    assert all(got[i] > got[100 + i] + 0.5 and got[i] > got[200 + i] + 0.5 for i in range(20))
