"""Test that the leak search skips work that cannot affect the result. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from crestline.llm import latent, word_search
from crestline.llm.words import WordCounts, TokenizedTexts, hash_words
from tests.llm.corpora import generate_vocabulary, sample_zipf_words

WORD_COUNTS = WordCounts(np.arange(1009, dtype=np.float32), 2000)
ITEM_WORDS = [f"w{i}" for i in range(40)]


def split(*texts):
    return TokenizedTexts(pa.array(map(" ".join, texts)))


def build_item_search():
    item = split(ITEM_WORDS)
    answers = [item.hashes()[-5:].tolist()]
    return word_search.WordSearch(
        item, answers, WORD_COUNTS, np.array([112]), 0.7, 0.5, 13
    )


def spy_on_input_sizes(monkeypatch, module, name):
    """Patch a function and return a list that records its first argument's length on each call."""
    sizes, original = [], getattr(module, name)

    def spy(values, *args):
        sizes.append(len(values))
        return original(values, *args)

    monkeypatch.setattr(module, name, spy)
    return sizes


def test_quote_search_hashes_only_contiguous_runs_of_item_words(monkeypatch):
    search = build_item_search()
    short_runs = [*ITEM_WORDS[:12], "other"] * 50
    input_sizes = spy_on_input_sizes(monkeypatch, word_search, "gram_hashes")
    words = split(
        short_runs,
        ITEM_WORDS[:7],
        ITEM_WORDS[7:14],
        [],
        ["other", *ITEM_WORDS[3:16], "other"],
    )
    assert list(search.regions(words)) == [[4, 0, 0, 15]]
    assert sum(input_sizes) == 13


def test_sparse_product_excludes_frequent_words(monkeypatch):
    rng = random.Random(15)
    vocabulary = generate_vocabulary(rng, 300)
    passages = [
        sample_zipf_words(rng, vocabulary, rng.randint(1, 16)) for _ in range(1500)
    ]
    hashes = hash_words(pa.array(vocabulary))
    columns = np.argsort(hashes[:250])
    rows = np.array([[words.count(word) for word in vocabulary] for words in passages])
    rows = rows * np.log1p((WORD_COUNTS.units + 1) / (WORD_COUNTS.of(hashes) + 1))
    rows = (rows / np.linalg.norm(rows, axis=1, keepdims=True))[:, columns]
    matrix = np.random.default_rng(0).random((250, 6), np.float32)

    input_sizes = spy_on_input_sizes(monkeypatch, latent, "_sparse_product")
    product = latent._gram_product(
        split(*passages), hashes[columns], WORD_COUNTS, matrix
    )
    assert product == pytest.approx(rows.T @ rows @ matrix, rel=1e-5)
    assert 0 < max(input_sizes) < np.count_nonzero(rows) / 2


@pytest.mark.parametrize("text, passages", [(ITEM_WORDS, 4), (["other"], 0), ([], 0)])
def test_search_does_not_build_vocabulary(monkeypatch, text, passages):
    for name in ("codes", "vocabulary_hashes"):
        monkeypatch.setattr(TokenizedTexts, name, property(), raising=False)
    words = split(text)
    terms = np.unique(split(ITEM_WORDS).hashes())
    space = latent.LatentSpace(terms, np.eye(41, 40, dtype=np.float32))
    assert latent._gram_product(
        words, terms, WORD_COUNTS, space.vectors[:-1]
    ).any() == bool(passages)
    assert sum(len(batch.texts) for batch in space.embed(words)) == passages
    assert any(build_item_search().regions(words)) == bool(passages)
