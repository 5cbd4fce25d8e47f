"""Tests that ranking published counts gives the same top N without a full sort."""

import random

import pytest

from crestline.operators.ranking import prefilter_top_counts, top_n
from crestline.operators.windows import WINDOW_END
from crestline.plans.shop.raw import COUNTS_SCHEMA, COUNTS_VIEW, rank_published_counts
from tests.support import to_multiset, get_sort_memory_bytes


@pytest.mark.parametrize("n", [1, 5])
def test_prefilter_preserves_top_n_with_ties_duplicates_and_nulls(spark, n):
    choice = random.Random(6).choice
    ends = [None, *range(30)]
    items = [None, *range(-20, 20)]
    views = [None, 1, 1, 1, 2]
    rows = [(choice(ends), choice(items), choice(views)) for _ in range(400)]
    counts = spark.createDataFrame([*rows, *rows[:100], (99, 1, 1)], COUNTS_SCHEMA)
    candidates = prefilter_top_counts(counts, "item_id", n)
    assert to_multiset(top_n(candidates, [WINDOW_END], "item_id", n)) == to_multiset(
        top_n(counts, [WINDOW_END], "item_id", n)
    )


def test_sort_memory_stays_bounded_when_all_items_tie(spark):
    def measure_sort_memory(num_items):
        counts = spark.range(2 * num_items, numPartitions=2)
        counts = counts.selectExpr(
            f"id % 2 AS {WINDOW_END}", "id div 2 AS item_id", "1L AS cnt"
        )
        counts.createOrReplaceTempView(COUNTS_VIEW)
        ranking = rank_published_counts(spark)
        assert to_multiset(ranking) == to_multiset(
            (end, item + 1, item, 1) for end in (0, 1) for item in range(5)
        )
        return get_sort_memory_bytes(ranking)

    assert measure_sort_memory(500_000) < 2 * measure_sort_memory(5_000)
