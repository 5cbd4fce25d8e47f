"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from crestline.llm import near_copies, queries
from crestline.llm.arrays import mix64
from crestline.llm.near_copies import (
    Banding,
    drop_near_duplicates,
    find_near_duplicates,
)
from crestline.llm.set_join import link_sets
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


def expected_clusters(rows, n=5, threshold=0.8):
    def get_shingles(text):
        words = tokenize(text) or [text or ""]
        return {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, 1))
        }

    sets = [get_shingles(text) for _, text in rows]
    adjacency = [
        {j for j, b in enumerate(sets) if is_similar(a, b, threshold)} for a in sets
    ]
    result = Counter()
    for (doc_id, _), neighbors in zip(rows, adjacency):
        members = neighbors
        while (reachable := set().union(*(adjacency[j] for j in members))) != members:
            members = reachable
        canonical_id = min(
            (rows[j][0] for j in members if rows[j][0] is not None), default=None
        )
        result[
            doc_id,
            canonical_id,
            len(neighbors) - 1,
            len(members),
            doc_id == canonical_id,
        ] += 1
    return result


def corpus():
    """Build a dense cluster, a chain with dissimilar ends, a long pair, a hot key and edge cases."""
    rng = random.Random(3)
    vocabulary = generate_vocabulary(rng, 2000)
    base_doc = sample_zipf_words(rng, vocabulary, 150)
    long_doc = sample_zipf_words(rng, vocabulary, 30_000)
    texts = [
        apply_random_edits(rng, base_doc, rng.randint(0, 5), vocabulary)
        for _ in range(70)
    ]
    texts += [long_doc[start : start + 100] for start in range(0, 200, 8)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 200, vocabulary),
        long_doc[:15_000] + base_doc * 100,
    ]
    texts += [sample_zipf_words(rng, vocabulary, 40)] * 50 + [
        sample_zipf_words(rng, vocabulary, 40) for _ in range(20)
    ]
    texts = [" ".join(words) for words in texts]
    texts += [None, "", "!!", "!!", "??", "Two words", "two, WORDS!", "two words more"]
    rng.shuffle(texts)
    edge_cases = [
        (None, texts[0]),
        (None, "only without an id"),
        (900, "again"),
        (900, "again"),
    ]
    return [*enumerate(texts, -5), *edge_cases, (901, "one id"), (901, "but two texts")]


def test_matches_all_pairs_when_skewed_groups_are_split(spark, as_if_huge):
    result = find_near_duplicates(with_clashing_columns(table(spark, corpus())))
    assert Counter(row[:5] for row in result.collect()) == expected_clusters(corpus())


@pytest.fixture
def tile_visits(monkeypatch):
    """Record the number of join tiles each set is replicated to."""
    tile_counts = []

    def spy(sets, threshold):
        tile_counts.extend(
            len(row.partners) for row in sets.select("partners").collect()
        )
        return link_sets(sets, threshold)

    monkeypatch.setattr(near_copies, "link_sets", spy)
    return tile_counts


def test_clusters_templated_pages_without_pairwise_comparison(spark, tile_visits):
    template = " ".join(generate_vocabulary(random.Random(4), 60))
    rows = [(i, f"{template} {i}") for i in range(3000)]
    result = find_near_duplicates(table(spark, rows)).collect()
    assert Counter(row[1:4] for row in result) == {(0, 2999, 3000): 3000}
    assert tile_visits == []


def test_matches_all_pairs_across_cliques_and_outliers(spark, as_if_huge, tile_visits):
    rng = random.Random(5)
    vocabulary = generate_vocabulary(rng, 2000)
    # The first two templates barely meet the similarity threshold, so only some page pairs match.
    templates = [vocabulary[:200], vocabulary[18:218], vocabulary[1000:1200]]
    texts = [
        apply_random_edits(rng, words, 1, vocabulary)
        for words in templates[:2]
        for _ in range(70)
    ]
    texts += [
        apply_random_edits(rng, templates[0], num_edits, vocabulary)
        for num_edits in range(2, 12)
    ]
    texts += [[*templates[2], str(i)] for i in range(60)]
    rows = list(enumerate(" ".join(words) for words in texts))
    result = find_near_duplicates(table(spark, rows))
    assert Counter(row[:5] for row in result.collect()) == expected_clusters(rows)
    assert 0 < len(tile_visits) <= len({text for _, text in rows[:-60]})


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g h i j"), (3, "d e f g h i j k")]
    result = find_near_duplicates(table(spark, rows), n=1, threshold=0.7)
    assert sorted(row[:3] for row in result.collect()) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
    ]


def test_keeps_one_row_per_cluster(spark):
    docs = with_clashing_columns(table(spark, corpus()))
    deduplicated = drop_near_duplicates(docs)
    canonical_ids = Counter(
        row[0] for row in expected_clusters(list(set(corpus()))).elements() if row[4]
    )
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == canonical_ids


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_all_pairs(spark, small_tables):
    rows = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    result = queries.jaccard_join(spark, small_tables).collect()
    assert Counter(map(tuple, result)) == expected_clusters(rows)


@pytest.mark.parametrize("threshold", [0.03, 0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall(threshold):
    assert Banding.for_recall(threshold, 0.999).recall(threshold) >= 0.999


def test_measured_recall_matches_theoretical_recall():
    banding = Banding.for_recall(0.8, 0.9)
    num_pairs = 3000
    tokens = mix64(np.arange(100 * num_pairs, dtype=np.uint64)).reshape(num_pairs, 100)
    left_hashes, right_hashes = (
        banding.band_hashes(token_sets.ravel(), np.arange(num_pairs + 1) * 90)
        for token_sets in (tokens[:, :90], tokens[:, 10:])
    )
    assert (left_hashes == right_hashes).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )
