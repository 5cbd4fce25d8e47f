"""Test merge-tree exact deduplication against a plain group-by on the text."""

import hashlib
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from crestline.llm import exact_copies, queries
from crestline.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from tests.llm.corpora import table, with_clashing_columns
from tests.support import to_multiset


@pytest.mark.parametrize("fan_in, keep", [(2, min), (5, max)])
def test_multilevel_merge_matches_group_by(spark, as_if_huge, fan_in, keep):
    rng = random.Random(5)
    texts = [f"text {rng.randrange(150)}" for _ in range(300)] + ["hot"] * 150
    texts += [None, "", " ", "x" * 500_000, "x" * 500_000, "x" * 499_999 + "y"]
    rows = list(
        zip([-(2**63), 2**63 - 1, *rng.sample(range(-999, 999), len(texts))], texts)
    )
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode()).digest()].append(doc_id)
    expected = [
        (doc_id, keep(ids), len(ids), doc_id == keep(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    ]
    docs = with_clashing_columns(table(spark, rows))
    result = find_exact_duplicates(
        docs, keep_largest=keep is max, fan_in=fan_in, run_length=16
    )
    assert to_multiset(result.drop("doc_key")) == to_multiset(expected)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")]
    result = find_exact_duplicates(table(spark, rows)).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert to_multiset(result) == to_multiset(
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False)]
        + [(None, None, 2, True), (None, None, 2, False), (1, 1, 1, True)]
    )


def test_deduplicates_by_normalized_text(spark):
    rows = [(1, " A\n b"), (1, " A\n b"), (2, "a B"), (3, "ab")]
    docs = with_clashing_columns(table(spark, rows))
    deduplicated = drop_exact_duplicates(docs, fold_case_and_space)
    assert deduplicated.columns == docs.columns
    assert sorted(row.text for row in deduplicated.collect()) == [" A\n b", "ab"]


def test_hash_collision_fails_the_job(spark, monkeypatch):
    original = exact_copies._fingerprint
    monkeypatch.setattr(
        exact_copies, "_fingerprint", lambda text: original(F.left(text, F.lit(1)))
    )
    with pytest.raises(ValueError, match="share a digest"):
        find_exact_duplicates(table(spark, [(1, "ab"), (2, "ac")]))


def test_empty_table(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert to_multiset(queries.exact_dedup(spark, medium_tables)) == to_multiset(
        expected
    )
