"""Tests comparing the join, ordering and change feed operators with brute-force results."""

import random
from itertools import count, pairwise

import pytest
from pyspark.sql import functions as F

from crestline.operators.changes import find_ranking_streaks
from crestline.operators.joins import HotKeys, LookupTable, byte_size
from crestline.operators.lookback import count_lookback_events
from crestline.operators.ordering import (
    compute_range_boundaries,
    with_preceding_max,
    with_full_rank,
    with_previous_row,
)
from crestline.operators.windows import WINDOW_END, SlidingWindow
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    keys = ["hot"] * 60 + ["cold", "absent", None] * 6
    rows = [(key, index % 40) for index, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, number int")
    lookup_rows = [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, value int")
    assert to_multiset(LookupTable(lookup_df).join(df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_only_hot_keys_are_salted(spark, as_if_large):
    df = spark.range(300, numPartitions=2).select(
        F.greatest("id", F.lit(199)).alias("key"), "id"
    )
    shard_counts = (
        HotKeys(df, ["key"]).scatter(df).groupBy("key", "shard").count().collect()
    )
    assert max(row["count"] for row in shard_counts) < 20
    assert {row.shard for row in shard_counts if row.key != 199} == {0}


def test_lookup_table_size_is_measured_before_broadcast(spark):
    df = spark.createDataFrame([("é" * 500,), (None,)], "key string")
    assert byte_size(df) == 2 * 16 + 1000
    assert "BroadcastHashJoin" in get_physical_plan(LookupTable(df).join(df, ["key"]))
    assert byte_size(df.select(F.array("key", "key").alias("keys"))) > 2000
    with pytest.raises(TypeError, match="cannot measure"):
        byte_size(df.select(F.create_map(F.lit(1), "key").alias("pairs")))


def test_preceding_max_across_range_partitions(spark):
    rng = random.Random(1)
    sort_keys = sorted(rng.sample(range(-(2**62), 2**62, 2**20), 400))
    values = [rng.randrange(index + 20) for index in range(400)]
    rows = list(zip(sort_keys, values, strict=True))
    df = spark.createDataFrame(rows, "serial bigint, value int").repartition(4)
    boundaries = compute_range_boundaries(df, "serial")
    assert len(boundaries) > 5
    assert to_multiset(
        with_preceding_max(df, "serial", "value", "best", boundaries)
    ) == to_multiset(
        (*row, max(values[:index], default=None)) for index, row in enumerate(rows)
    )


def test_full_rank_with_many_ties(spark):
    rng = random.Random(2)
    keys = [*range(-100, 100), 2**63 - 2, 2**63 - 1]
    rows = [
        (partition, key, rng.choice([1, 1, 1, 2, 9]))
        for partition in "ab"
        for key in keys
    ]
    df = spark.createDataFrame(rows, "part string, key bigint, cnt bigint")
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[2], row[1]))
    assert to_multiset(
        with_full_rank(df, ["part"], "key", compute_range_boundaries(df, "key"))
    ) == to_multiset(
        (*row, index % len(keys) + 1) for index, row in enumerate(sorted_rows)
    )


def test_previous_row_with_skewed_leading_columns(spark):
    choice = random.Random(3).choice
    events = [
        (choice("aaab"), choice([5, 5, 5, 6, 7]), choice(range(200)))
        for _ in range(400)
    ]
    result_df = with_previous_row(
        spark.createDataFrame(events, "who string, time int, page int")
    )
    assert to_multiset(result_df) == to_multiset(
        (*current, previous)
        for previous, current in pairwise([None, *sorted(set(events))])
    )


def test_lookback_bounds_are_inclusive(spark):
    randrange = random.Random(4).randrange
    events = [(randrange(3), randrange(-90, 90)) for _ in range(40)]
    events += events[:10]
    probes = [(key, probe_ms) for key in range(4) for probe_ms in range(-100, 110)] * 2
    result_df = count_lookback_events(
        spark.createDataFrame(probes, "key int, time_ms bigint"),
        spark.createDataFrame(events, "key int, time_ms bigint"),
        ["key"],
        lookback_ms=10,
    )
    expected = []
    for key, probe_ms in set(probes):
        matched_times = [
            event_ms
            for event_key, event_ms in events
            if event_key == key and probe_ms - 10 <= event_ms <= probe_ms
        ]
        expected.append(
            (key, probe_ms, len(matched_times), max(matched_times, default=None))
        )
    assert to_multiset(result_df) == to_multiset(expected)


def test_ranking_streaks_span_time_buckets(spark):
    rng = random.Random(5)
    window = SlidingWindow(10, 10)
    window_ends = range(-3 * window.stretch_ms, 3 * window.stretch_ms, 10)
    ranked_entries = {
        (key, end)
        for key in range(3)
        for end in window_ends
        if rng.random() >= key / 12
    }
    expected = []
    for key, first_end in ranked_entries:
        if (key, first_end - 10) not in ranked_entries:
            last_end = next(
                end
                for end in count(first_end, 10)
                if (key, end + 10) not in ranked_entries
            )
            expected.append(
                (
                    key,
                    first_end,
                    last_end,
                    (last_end - first_end) // 10 + 1,
                    1,
                    last_end,
                )
            )
    schema = f"key int, {WINDOW_END} bigint, row_num bigint, cnt bigint"
    ranking_df = spark.createDataFrame(
        [(key, end, 1, end) for key, end in ranked_entries], schema
    )
    assert to_multiset(find_ranking_streaks(ranking_df, "key", window)) == to_multiset(
        expected
    )
