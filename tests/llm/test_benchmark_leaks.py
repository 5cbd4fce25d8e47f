"""Test decontamination on injected leaks. The benchmark and its paraphrases are synthetic."""

import random
import re
from collections import Counter
from itertools import islice
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crestline.llm import benchmark_leaks, queries
from crestline.llm.benchmark_leaks import (
    LeakCriteria,
    common_subsequence_length,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from crestline.llm.latent import fit_latent_space, passage_bounds
from crestline.llm.steps import broadcast_model
from crestline.llm.words import TokenizedTexts, count_words, hash_words
from crestline.sources.tables import read_table
from tests.llm.corpora import (
    apply_random_edits,
    generate_vocabulary,
    sample_zipf_words,
    table,
    with_clashing_columns,
    tokenize,
)
from tests.support import to_multiset, get_physical_plan

ITEM_SCHEMA = "item_id bigint, text string, answer string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=30)
)
def test_lcs_length_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for symbol in first:
        prev_row, row = row, [0]
        for j, other in enumerate(second):
            row.append(
                prev_row[j] + 1 if symbol == other else max(prev_row[j + 1], row[j])
            )
    assert common_subsequence_length(first, second) == row[-1]


def test_full_rank_latent_space_matches_dense_svd(spark):
    rng = random.Random(9)
    vocabulary = generate_vocabulary(rng, 40)
    corpus = [sample_zipf_words(rng, vocabulary, 12) for _ in range(200)]
    items = [rng.sample(vocabulary, 8) for _ in range(3)]
    docs = table(spark, enumerate(map(" ".join, corpus)))
    counts = broadcast_model(spark, count_words(docs, 1 << 20, passage_bounds))
    space = fit_latent_space(
        docs, TokenizedTexts(pa.array(map(" ".join, items))), counts, rank=32
    )

    doc_freq = Counter(word for words in corpus for word in set(words))
    idf = np.log1p(201 / np.array([doc_freq[word] + 1 for word in vocabulary]))
    columns = [
        hash_words(pa.array(vocabulary)).tolist().index(term) for term in space.terms
    ]

    def build_tfidf(passages):
        rows = (
            np.array([[words.count(word) for word in vocabulary] for words in passages])
            * idf
        )
        return rows / np.linalg.norm(rows, axis=1, keepdims=True) / len(passages) ** 0.5

    matrix = np.vstack([build_tfidf(corpus), build_tfidf(items)])[:, columns]
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    expected = (
        idf[columns, None]
        * components.T
        / np.maximum(singular_values, len(items) ** -0.5)
    )
    assert abs(space.vectors[:-1]) == pytest.approx(abs(expected), abs=0.002)


@pytest.mark.parametrize("block_bytes", [1 << 20, 25_000])
def test_finds_injected_leaks_without_false_positives(spark, block_bytes):
    rng = random.Random(10)
    vocabulary = generate_vocabulary(rng, 8000)
    items = [
        sample_zipf_words(rng, vocabulary, rng.randint(30, 60)) for _ in range(150)
    ]

    def replace_words(words, fraction):
        positions = set(rng.sample(range(len(words)), int(fraction * len(words))))
        return [f"new{i}" if i in positions else word for i, word in enumerate(words)]

    variants = [
        (lambda words, _: [word.upper() + "," for word in words], {"overlap"}),
        (lambda words, _: replace_words(words, 0.25), {"overlap"}),
        (lambda words, i: [*replace_words(words, 0.36), "reply", str(i)], {"answer"}),
        (lambda words, _: words[3:19], {"quote"}),
        (lambda words, i: [*rng.sample(words, len(words)), "reply", str(i)], set()),
        (lambda words, _: [], set()),
    ]
    rows, expected = [], set()
    for i, words in enumerate(items):
        transform, evidence = variants[i % len(variants)]
        prefix, suffix = (
            sample_zipf_words(rng, vocabulary, rng.choice([0, 45, 300]))
            for _ in range(2)
        )
        rows.append((1000 + i, " ".join(prefix + transform(words, i) + suffix)))
        expected |= {(1000 + i, i, kind) for kind in evidence}
    benchmark = table(
        spark,
        [(i, " ".join(x), f"reply {i}") for i, x in enumerate(items)],
        ITEM_SCHEMA,
    )
    leaks = find_leaks(table(spark, rows), benchmark, block_bytes=block_bytes)
    actual = set(map(tuple, leaks.select("doc_id", "item_id", "evidence").collect()))
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected)
    assert {leak for leak in expected if leak[1] % len(variants) == 0} <= actual


@pytest.fixture(scope="module")
def full_block():
    """Return items that nearly fill a block (first 300 short) and filler from the same vocabulary."""
    rng = random.Random(12)
    words = iter(sample_zipf_words(rng, generate_vocabulary(rng, 8000), 300_000))
    lengths = [
        rng.randint(5, 8) if i < 300 else rng.randint(30, 60) for i in range(3500)
    ]
    return [list(islice(words, length)) for length in lengths], list(words)


def find_injected_leaks(spark, full_block, injected):
    """Wrap each leak in filler text and return matches between each item and its own document."""
    items, words = full_block[0], iter(full_block[1])
    rows = [
        (i, " ".join([*islice(words, 20 + i % 17), *leak, *islice(words, 30)]))
        for i, leak in injected.items()
    ]
    benchmark = table(
        spark, [(i, " ".join(x), None) for i, x in enumerate(items)], ITEM_SCHEMA
    )
    return (
        find_leaks(table(spark, rows), benchmark).filter("doc_id = item_id").collect()
    )


def test_finds_all_leaks_in_full_block(spark, full_block):
    rng, (items, filler) = random.Random(13), full_block

    def replace_words(words, fraction):
        positions = set(rng.sample(range(len(words)), int(fraction * len(words))))
        return [
            rng.choice(filler) if i in positions else word
            for i, word in enumerate(words)
        ]

    variants = [
        lambda words: words,
        lambda words: replace_words(words, 0.25),
        lambda words: replace_words(words[:-5], 0.5) + words[-5:],
        lambda words: words[4:17],
    ]
    injected = {i: variants[i % 4](items[i]) for i in range(300, 1100)}
    leak_counts = Counter(
        leak.item_id % 4 for leak in find_injected_leaks(spark, full_block, injected)
    )
    assert [leak_counts[variant] for variant in range(4)] == [200] * 4


def test_finds_short_items_inside_longer_text(spark, full_block):
    leaks = find_injected_leaks(spark, full_block, dict(enumerate(full_block[0][:300])))
    assert len(leaks) == 300
    assert all(leak.overlap == 1 and leak.cosine >= 0.7 for leak in leaks)


def test_cosine_search_finds_long_items_without_word_search(
    spark, full_block, monkeypatch
):
    monkeypatch.setattr(
        benchmark_leaks,
        "WordSearch",
        lambda *_: SimpleNamespace(regions=lambda words: []),
    )
    leaks = find_injected_leaks(
        spark, full_block, {i: full_block[0][i] for i in range(300, 340)}
    )
    assert len(leaks) == 40
    assert all(leak.overlap == 1 and leak.cosine >= 0.7 for leak in leaks)


@pytest.mark.parametrize("min_cosine, found_by", [(0.7, "cosine"), (2, "words")])
def test_found_by_reports_search_method(spark, min_cosine, found_by):
    text = " ".join(f"w{i}" for i in range(40))
    docs = table(spark, [(1, text)])
    benchmark = table(spark, [(1, text, None)], ITEM_SCHEMA)
    leaks = find_leaks(docs, benchmark, LeakCriteria(min_cosine=min_cosine))
    assert [leak.found_by for leak in leaks.collect()] == [found_by]


def test_cosine_search_finds_non_contiguous_short_item(spark):
    items = [
        (1, " ".join(f"w{i}" for i in range(20)), None),
        (2, "one two three four five", None),
    ]
    docs = table(spark, [(1, "one a b c two d e f three g h i four j five k l m")])
    leaks = find_leaks(docs, table(spark, items, ITEM_SCHEMA))
    assert [(leak.item_id, leak.overlap) for leak in leaks.collect()] == [(2, 1)]


@pytest.mark.parametrize("shortest, longest, margin", [(16, 30, 16), (5, 15, 0)])
def test_leaks_match_brute_force_sliding_window(spark, shortest, longest, margin):
    rng = random.Random(14)
    vocabulary = generate_vocabulary(rng, 150)
    items = [
        sample_zipf_words(rng, vocabulary, rng.randint(shortest, longest))
        for _ in range(8)
    ]
    answers = [sample_zipf_words(rng, vocabulary, i % 3) for i in range(8)]
    texts = [[]]
    for item, answer in list(zip(items, answers)) * 8:
        leak = apply_random_edits(rng, item, rng.randrange(2 * len(item)), vocabulary)
        prefix, suffix = (
            sample_zipf_words(rng, vocabulary, rng.choice([0, 5, 70])) for _ in range(2)
        )
        texts.append(prefix + leak + answer + suffix)

    def iter_leak_overlaps(item, answer, text):
        width = len(item) + len(answer) + 2 * (len(item) // 2 + margin)
        for start in range(max(len(text) - width, 0) + 1):
            window = text[start : start + width]
            overlap = common_subsequence_length(item, window) / len(item)
            phrases = [item[offset : offset + 13] for offset in range(len(item) - 12)]
            phrases += [answer or item[-5:]] * (overlap >= 0.5)
            window_text = f" {' '.join(window)} "
            if overlap >= 0.7 or any(
                f" {' '.join(phrase)} " in window_text for phrase in phrases
            ):
                yield overlap

    expected = [
        (i, j, max(overlaps))
        for i, text in enumerate(texts)
        for j in range(8)
        if (overlaps := list(iter_leak_overlaps(items[j], answers[j], text)))
    ]
    docs = table(spark, enumerate(map(" ".join, texts)))
    benchmark = table(
        spark, zip(range(8), map(" ".join, items), map(" ".join, answers)), ITEM_SCHEMA
    )
    # An unreachable threshold rules out matches from the cosine search.
    leaks = find_leaks(docs, benchmark, LeakCriteria(min_cosine=2))
    assert (
        sorted(map(tuple, leaks.select("doc_id", "item_id", "overlap").collect()))
        == expected
    )
    assert len(expected) >= 20


def test_edge_case_rows(spark, as_if_huge):
    rng = random.Random(11)
    item = "which river of the northern plain freezes first in a long winter"
    filler = " ".join(sample_zipf_words(rng, generate_vocabulary(rng, 3000), 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, f"{filler} {item}"),
        (None, item),
        *[(5, item)] * 2,
    ]
    docs = with_clashing_columns(
        table(spark, [*rows, (5, "clean, under a leaking id")])
    )
    items = [
        (1, item, None),
        (1, item, None),
        (None, item, ""),
        (2, None, None),
        (3, "yes", None),
    ]
    benchmark = with_clashing_columns(table(spark, items, ITEM_SCHEMA))
    flagged = flag_leaks(docs, benchmark).collect()
    assert to_multiset(
        (row.doc_id, *row.item_ids) for row in flagged if row.contaminated
    ) == to_multiset([(4, 1), (None, 1), (5, 1), (5, 1)])
    clean_docs = drop_leaks(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [1, 2, 3, 5]


def test_empty_tables(spark):
    text = "one two three four five six"
    assert (
        find_leaks(
            table(spark, []), table(spark, [(1, text, None)], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_leaks(table(spark, [(1, text)]), table(spark, [], ITEM_SCHEMA)).count()
        == 1
    )


def test_query_finds_exactly_the_quoted_items(spark, medium_tables):
    def read_normalized_texts(table_name):
        rows = read_table(spark, medium_tables, table_name).collect()
        return {row[0]: f" {' '.join(tokenize(row.text))} " for row in rows}

    docs = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    expected = {
        i: [j for j in sorted(items) if items[j] in text] for i, text in docs.items()
    }
    flagged = queries.decontamination(spark, medium_tables)
    assert not re.search("(Exchange|Join) .*text", get_physical_plan(flagged))
    result = flagged.collect()
    assert {row.doc_id: row.item_ids for row in result} == expected
    assert any(row.contaminated for row in result)
