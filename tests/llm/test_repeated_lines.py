"""Tests for line deduplication against a brute-force all-pairs reference."""

import random

import pytest

from crestline.llm import queries
from crestline.llm.repeated_lines import remove_repeated_lines
from crestline.sources.tables import read_table
from tests.llm.corpora import (
    apply_random_edits,
    generate_vocabulary,
    is_similar,
    sample_zipf_words,
    table,
    with_clashing_columns,
    tokenize,
)
from tests.support import to_multiset


def expected_cleaned_docs(rows, threshold=0.8):
    seen_word_sets, result = [], []
    for doc_id, text in sorted(rows):
        retained_lines, lines = [], text.split("\n")
        for line in lines:
            words = set(tokenize(line))
            candidates = (
                seen
                for seen in seen_word_sets
                if len(words) <= 2 * len(seen) <= 4 * len(words)
            )
            if not words or not any(
                is_similar(words, other, threshold) for other in candidates
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        result.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    return result


def corpus():
    """Build documents covering every bitmap width, with edited lines above and below the threshold."""
    rng = random.Random(4)
    vocabulary = generate_vocabulary(rng, 12_000)
    lines = [
        sample_zipf_words(rng, vocabulary[:12], rng.randint(0, 9)) for _ in range(250)
    ]
    for length in (5, 10, 30, 62, 66, 170, 180, 420, 930, 2000, 4200, 9000):
        base = rng.sample(vocabulary, length)
        for _ in range(25 if length < 200 else 5):
            lines.append(
                apply_random_edits(rng, base, rng.randint(0, length // 4), vocabulary)
            )
        lines += [base, base[: length * 4 // 5], base[: length * 4 // 5 - 1]]
    lines += [["a", "very", "common", "line"]] * 200
    rng.shuffle(lines)
    starts = range(0, len(lines), 6)
    return [
        (start, "\n".join(map(" ".join, lines[start : start + 6]))) for start in starts
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_matches_brute_force_when_skewed_groups_are_split(spark, as_if_huge, threshold):
    result = remove_repeated_lines(
        table(spark, corpus()), threshold, count_slots=1 << 10
    )
    assert to_multiset(result) == to_multiset(
        expected_cleaned_docs(corpus(), threshold)
    )


def test_edge_case_rows(spark):
    cases = [
        (None, "Same line.\nno id", "no id", 1),
        (1, None, None, 0),
        (2, "", "", 0),
        (
            3,
            "same line\n\n---\n\n---\nLINE same\r\nown\n",
            "same line\n\n---\n\n---\nown\n",
            1,
        ),
        (4, "this row is repeated\nown", "this row is repeated", 1),
        (4, "this row is repeated\nown", "this row is repeated", 1),
        (5, "own\nthis row is not repeated", "", 2),
        (6, "echo\n" * 30_000, "echo\n", 29_999),
    ]
    docs = with_clashing_columns(table(spark, [row[:2] for row in cases]))
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns
    expected = [(doc_id, text, removed) for doc_id, _, text, removed in cases]
    assert to_multiset(result.select("doc_id", "text", "lines_removed")) == to_multiset(
        expected
    )


def test_empty_table(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []


def test_line_dedup_query_matches_brute_force(spark, small_tables):
    rows = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    assert to_multiset(queries.line_dedup(spark, small_tables)) == to_multiset(
        expected_cleaned_docs(rows)
    )
