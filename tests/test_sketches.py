"""Tests that approximate jobs meet their error bounds, even when input exceeds sketch capacity."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crestline.functions.times import SECOND
from crestline.operators.sketches import approximate_distinct, approximate_top_keys
from crestline.operators.windows import SlidingWindow
from crestline.plans.shop.queries import approx_top_items
from crestline.plans.site.queries import (
    approx_frequent_urls_stream,
    approx_window_visitors,
)
from crestline.plans.site.streams import stream_frequent_urls
from crestline.streaming.replay import replay
from tests.support import query_oracle, expected_window_counts, create_events_df


def group_by_window(counts):
    counts_by_window = defaultdict(Counter)
    for (window_end, key), count in counts.items():
        counts_by_window[window_end][key] = count
    return counts_by_window


def query_counts(data_dir, query):
    return {
        (window_end, key): count
        for window_end, key, count in query_oracle(data_dir, query)
    }


def assert_top_n_within_bounds(rows, counts, n, epsilon):
    counts_by_window = group_by_window(counts)
    rankings_by_window = defaultdict(list)
    for window_end, *entry in sorted(rows):
        rankings_by_window[window_end].append(entry)
    assert rankings_by_window.keys() == counts_by_window.keys()
    for window_end, entries in rankings_by_window.items():
        ranks, keys, _, totals = zip(*entries, strict=True)
        exact_counts, tolerance = (
            counts_by_window[window_end],
            epsilon * counts_by_window[window_end].total(),
        )
        assert ranks == tuple(range(1, min(n, len(exact_counts)) + 1))
        assert len(set(keys)) == len(keys) and set(keys) <= exact_counts.keys()
        assert set(totals) == {exact_counts.total()}
        assert entries == sorted(entries, key=lambda entry: (-entry[2], entry[1]))
        assert all(
            abs(exact_counts[key] - estimate) <= tolerance
            for _, key, estimate, _ in entries
        )
        max_unranked_count = max(
            (count for key, count in exact_counts.items() if key not in keys), default=0
        )
        assert (
            max_unranked_count <= min(exact_counts[key] for key in keys) + 2 * tolerance
        )


def assert_heavy_hitters_within_bounds(rows, counts):
    totals = {
        window_end: key_counts.total()
        for window_end, key_counts in group_by_window(counts).items()
    }
    reported_keys = {(window_end, url) for window_end, url, _, _ in rows}
    assert len(reported_keys) == len(rows)
    assert reported_keys >= {
        group_key
        for group_key, count in counts.items()
        if 100 * count >= 5 * totals[group_key[0]]
    }
    for window_end, url, estimate, total in rows:
        assert total == totals[window_end]
        assert 100 * counts[window_end, url] >= 4 * total
        assert 100 * abs(counts[window_end, url] - estimate) <= total


@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"])
def test_approx_top_items_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = query_counts(
        data_dir, "SELECT window_end_ms, item_id, cnt FROM item_ranks"
    )
    assert_top_n_within_bounds(
        approx_top_items(spark, data_dir).collect(), counts, 5, 0.002
    )


@pytest.mark.parametrize("popular_rows", [0, 24_000])
def test_top_keys_when_cardinality_exceeds_sketch_capacity(spark, popular_rows):
    rng = random.Random(1)
    window = SlidingWindow(30, 10)
    keys = [*range(60_000), *(-int(rng.paretovariate(1)) for _ in range(popular_rows))]
    rng.shuffle(keys)
    events = [(key, rng.randrange(40)) for key in keys]
    events_df = create_events_df(spark, events, "key bigint, event_time bigint")
    estimates = approximate_top_keys(events_df, "key", window, 5, 0.002).collect()
    assert_top_n_within_bounds(
        estimates, expected_window_counts(events, window), 5, 0.002
    )


def test_frequent_urls_on_edge_cases(spark, awkward_tables):
    counts = query_counts(
        awkward_tables,
        "SELECT window_end_ms, url, count(*) FROM request_windows WHERE url NOT NULL GROUP BY ALL",
    )
    assert_heavy_hitters_within_bounds(
        approx_frequent_urls_stream(spark, awkward_tables).collect(), counts
    )


def test_frequent_url_state_is_bounded_with_many_rare_urls(spark, output):
    window = SlidingWindow(15 * SECOND, 5 * SECOND)
    hits_per_thousand = {"/a": 200, "/b": 52, "/c": 48, "/d": 41, "/e": 38}
    hits_per_thousand |= {f"/minor/{index}": 3 for index in range(120)}
    urls = list(Counter(hits_per_thousand).elements()) * 20
    urls += [f"/rare/{index}" for index in range(20_000 - len(urls))]
    random.Random(2).shuffle(urls)
    requests = [(url, time, time % 3) for time, url in enumerate(urls)]
    requests_df = create_events_df(
        spark, requests, "url string, event_time bigint, delivery int"
    )
    frequent_urls_df = replay(
        lambda stream, _: stream_frequent_urls(stream, output, window=window),
        requests_df,
    )

    assert_heavy_hitters_within_bounds(
        frequent_urls_df.collect(),
        expected_window_counts([row[:2] for row in requests], window),
    )
    state_sizes_df = (
        spark.read.parquet(f"{output}/summaries").groupBy("event_time").count()
    )
    assert state_sizes_df.agg(F.max("count")).first()[0] <= 101


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_approx_visitors_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = query_oracle(
        data_dir,
        "SELECT window_end_ms, count(*), count(DISTINCT ip), count(DISTINCT url) "
        "FROM page_view_windows GROUP BY ALL",
    )
    estimates = approx_window_visitors(spark, data_dir).collect()
    for actual, expected in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


@pytest.mark.parametrize("panes", [1, 2, 7, 9])
def test_distinct_estimates_when_all_values_are_unique(spark, panes):
    window = SlidingWindow(10 * panes, 10)
    events_df = spark.range(240_000).withColumn(
        "event_time", F.timestamp_millis(F.col("id") % 120)
    )
    timestamp_counts = expected_window_counts(
        [(None, time) for time in range(120)], window
    )
    estimates = dict(approximate_distinct(events_df, window, {"ids": "id"}).collect())
    assert estimates == pytest.approx(
        {
            window_end: 2000 * count
            for (window_end, _), count in timestamp_counts.items()
        },
        rel=0.03,
    )
