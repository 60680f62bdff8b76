"""Per-text parts of the corpus operators against plain or library versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from array import array

import numpy as np
import pytest
import sentencepiece

from refinery.llm import fertility, personal, simhash, toxicity
from refinery.llm.pieces import PieceModel


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_equals_the_library(model_file):
    library, own = sentencepiece.SentencePieceProcessor(model_file=model_file), PieceModel(model_file)
    rng = random.Random(5)
    alphabet = ["the", "ing", "a", "é", "梦", "😀", " ", "  ", "\n", "\t", "▁", "\0", "1", ".", "aaaa", "²."]
    texts = ["", " ", "\n", "a" * 500, " " * 77, *("".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(1500))]
    for text in texts:
        ids = library.encode(text)
        assert list(array("I", own.encode(text))) == ids
        assert own.decode(own.encode(text)) == library.decode(ids)


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        assert fertility.repeated_words(words) == len(covered)
    assert fertility.repeated_lines("x\n\n \nx\nx \ny") == 1


def test_search_keys_meet_within_two_bits():
    rng, errors = np.random.default_rng(1), simhash._error_table()
    assert sorted(set((errors >= 0).sum(axis=1))) == [1, 6]
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    i, j = rng.integers(0, 64, (2, 3000)).astype(np.uint64)
    b = a ^ (np.uint64(1) << i) ^ (np.uint64(1) << j)
    asked, held = simhash.search_keys(a.view(np.int64), errors)[:, :, :1], simhash.search_keys(b.view(np.int64), errors)
    assert (asked == held).any(axis=(1, 2)).all()


def test_fingerprints_of_odd_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b") == simhash.fingerprint(" a\tB ") != simhash.fingerprint("a b c")


def test_trees_learn_and_calibration_rises():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 11))
    y = (x[:, 1] + x[:, 4] > 0.5).astype(float)
    model = toxicity.boost(x, y, np.ones(900), np.arange(900) % 3 == 0, {})
    assert ((model.score(x) >= 0.5) == y).mean() > 0.9
    assert (np.diff(model.curve_y) >= 0).all() and 0 < model.curve_y.min() and model.curve_y.max() < 1


def test_labelers_that_agree_are_believed():
    chances = personal.classify({("phone", 7, 0): 90, ("local_phone", 7, 0): 50, ("local_phone", 0, 0): 400, ("email", 3, 0): 80})
    assert chances["local_phone", 7, 0] > 0.5 > chances["local_phone", 0, 0]
    assert personal.classify({})["account", 0, 0] == 0.5


def test_features_of_a_span_change_the_verdict():
    introduced, numbered = 2, 4
    seen = {("phone", 7, introduced): 300, ("local_phone", 7, introduced): 100, ("local_phone", 1, numbered): 100, ("local_phone", 3, 0): 5}
    chances = personal.classify(seen)
    assert chances["local_phone", 3, introduced] > 0.5 > chances["local_phone", 3, numbered]
