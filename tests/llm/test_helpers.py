"""Test the array and word helpers against pure Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crestline.llm.arrays import (
    lengths_to_offsets,
    gram_hashes,
    value_counts_within,
    union_groups,
)
from crestline.llm.batches import rebatch_by_group
from crestline.llm.latent import passage_bounds
from crestline.llm.words import (
    TokenizedTexts,
    count_words,
    hash_words,
    find_term_indices,
)
from tests.llm.corpora import table, tokenize

fast_settings = settings(deadline=None, database=None, max_examples=150)


@fast_settings
@given(
    st.lists(st.text("aB3 ÉéßЖ,-—\n\u00a0😀\x00", max_size=12), min_size=2, max_size=6)
)
def test_tokenization_matches_regex(texts):
    words = TokenizedTexts(pa.array(texts)[1:])
    tokens = words.vocabulary.take(words.codes).to_pylist()
    tokens_per_text = [
        tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert tokens_per_text == [tokenize(text) for text in texts[1:]]


def test_unspaced_scripts_are_tokenized_per_character():
    words = TokenizedTexts(pa.array(["ab中文cd"]))
    assert words.vocabulary.take(words.codes).to_pylist() == ["ab", "中", "文", "cd"]


@fast_settings
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=7), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(sequences, n):
    values = np.array([value for seq in sequences for value in seq], np.uint64)
    hashes, _ = gram_hashes(
        values, lengths_to_offsets([len(seq) for seq in sequences]), n
    )
    ngrams = [
        tuple(seq[i : i + n])
        for seq in sequences
        for i in range(max(len(seq) - n + 1, 1))
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=1))
def test_union_groups_uses_smallest_member_as_root(pairs):
    roots, expected = np.arange(12), list(range(12))
    for batch in np.array_split(np.array(pairs), 2):
        union_groups(roots, batch[:, 0], batch[:, 1])
    for pair in pairs:
        low, high = sorted(expected[node] for node in pair)
        expected = [low if root == high else root for root in expected]
    assert roots.tolist() == expected


@fast_settings
@given(st.lists(st.lists(st.integers(0, 3), max_size=7), max_size=6))
def test_value_counts_match_counter(sequences):
    values = np.array([value for seq in sequences for value in seq], np.uint64)
    counts = value_counts_within(
        values, lengths_to_offsets([len(seq) for seq in sequences])
    )
    expected = [
        (i, *pair)
        for i, seq in enumerate(sequences)
        for pair in sorted(Counter(seq).items())
    ]
    assert list(zip(*counts)) == expected


@fast_settings
@given(st.lists(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_find_term_indices_returns_first_occurrence(terms, extra_hashes):
    terms, hashes = sorted(terms), [*extra_hashes, *terms, 0, 2**64 - 1]
    indices = find_term_indices(np.array(terms, np.uint64), np.array(hashes, np.uint64))
    assert indices.tolist() == [[*terms, value].index(value) for value in hashes]


def test_no_group_spans_two_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3], [3, 4, 5])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched == [[1, 1, 1], [2, 2, 3, 3, 4], [5]]


@pytest.mark.parametrize(
    "unit_bounds, units, of_a", [(None, 5, 3), (passage_bounds, 2, 2)]
)
def test_words_are_counted_once_per_unit(spark, unit_bounds, units, of_a):
    texts = table(spark, [(1, "a b a"), (2, "A c"), (3, ""), (4, "!")])
    counts = count_words(texts, 1 << 16, unit_bounds)
    assert counts.of(hash_words(pa.array(["a", "b", "z"]))).tolist() == [of_a, 1, 0]
    assert counts.units == units
