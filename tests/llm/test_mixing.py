"""Test source mixing targets against iterative reallocation, and check schedule invariants."""

import random
import re
from collections import Counter

import pytest

from crestline.llm import queries
from crestline.llm.mixing import cycled_weights, mix_sources
from crestline.sources.tables import read_table
from tests.llm.corpora import table, with_clashing_columns
from tests.support import to_multiset

SOURCE_DOC_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def count_tokens(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def expected_targets(rows, budget_ratio=1.5, max_epochs=2):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_tokens(text)
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (budget_ratio * sizes.total() - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = max_epochs * sizes[source]
            del weights[source]


def corpus():
    rng = random.Random(6)
    sources = ["hot"] * 5 + ["", "Z", "a", "é", "\uffff", "😀", None]
    rows = [
        (
            i,
            " \t".join(f"w{i}-{j}" for j in range(rng.randint(1, 40))),
            rng.choice(sources),
        )
        for i in range(300)
    ]
    edge_cases = [
        (None, "no id", "a"),
        (301, None, "void"),
        (302, "", "a"),
        (303, "a\u00a0b", "a"),
    ]
    return [*rows, *edge_cases, rows[0], rows[0], (304, "long " * 5000, "hot")]


def assert_usage_matches_targets(usage, rows):
    targets = expected_targets(rows)
    sampled = Counter()
    assert Counter(row[:2] for row in usage) == Counter(
        (i, count_tokens(text)) for i, text, _ in rows
    )
    for row in usage:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled[row.source] += row.taken
    assert all(
        abs(sampled[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


def test_mix_meets_targets_regardless_of_partitioning(spark, as_if_huge):
    docs = table(spark, corpus(), SOURCE_DOC_SCHEMA)
    usage = queries.standard_mix(with_clashing_columns(docs)).usage().collect()
    assert_usage_matches_targets(usage, corpus())
    assert to_multiset(usage) == to_multiset(
        queries.standard_mix(docs.repartition(7)).usage()
    )


def test_blocks_are_full_and_interleaved_proportionally(spark):
    docs = table(spark, corpus(), SOURCE_DOC_SCHEMA)
    mix = mix_sources(docs, cycled_weights(docs, (5, 2, 1)), 1.5, 2, block_words=3)
    block_sizes, block_sources = Counter(), {}
    for piece in mix.pieces.orderBy("slot", "place").collect():
        assert piece.place == block_sizes[piece.slot]
        assert block_sources.setdefault(piece.slot, piece.origin) == piece.origin
        block_sizes[piece.slot] += piece.words
    totals = Counter(block_sources.values())
    seen = Counter()
    for count, (slot, source) in enumerate(block_sources.items(), 1):
        seen[source] += 1
        assert block_sizes[slot] == 3 or seen[source] == totals[source]
        assert abs(seen[source] - count * totals[source] / len(block_sources)) < 6


def test_mixed_documents_contain_sampled_words(spark):
    mix = queries.standard_mix(
        with_clashing_columns(table(spark, corpus(), SOURCE_DOC_SCHEMA))
    )
    texts = {row[0]: row[1] for row in corpus()}
    sampled = Counter()
    planned = Counter()
    for row in mix.documents().collect():
        assert texts[row.doc_id].startswith(row.text)
        assert (
            count_tokens(row.text)
            == row.taken
            == sum(piece.words for piece in row.pieces)
        )
        sampled[row.doc_id] += row.taken
    for row in mix.usage().collect():
        planned[row.doc_id] += row.taken
    assert sampled == planned


def test_edge_case_weights_and_unreachable_budget(spark):
    docs = table(
        spark,
        [(i, "a b c", source) for i, source in enumerate("wxyz")],
        SOURCE_DOC_SCHEMA,
    )
    weights = table(
        spark,
        [("w", 1.0), ("w", 1.0), ("x", -1.0), ("y", None), ("q", 9.0)],
        WEIGHT_SCHEMA,
    )
    usage = mix_sources(docs, weights, share=10, max_epochs=2.5).usage()
    assert sorted(row.taken for row in usage.collect()) == [0, 0, 0, 7]


def test_empty_table(spark):
    mix = queries.standard_mix(table(spark, [], SOURCE_DOC_SCHEMA))
    assert mix.usage().collect() == mix.documents().collect() == []


def test_query_meets_targets(spark, small_tables):
    rows = (
        read_table(spark, small_tables, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_usage_matches_targets(
        queries.source_mix(spark, small_tables).collect(), rows
    )
