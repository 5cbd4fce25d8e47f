"""Tests for each item's peak window and best rank, and the shuffle cost of computing them."""

import random
from collections import Counter, defaultdict

import pytest

from crestline.operators.windows import SlidingWindow
from crestline.plans.shop import insights
from tests.support import (
    to_multiset,
    expected_window_counts,
    expected_ranking,
    get_shuffle_metrics,
    create_events_df,
)

EVENT_SCHEMA = "item_id bigint, behavior string, event_time bigint"
WINDOW = SlidingWindow(120, 10)


def expected_peaks(events, window):
    views = [(item, time) for item, behavior, time in events if behavior == "pv"]
    views = [view for view in views if None not in view]
    rankings_by_item = defaultdict(list)
    for window_end, rank, item, count in expected_ranking(
        expected_window_counts(views, window), len(views)
    ):
        rankings_by_item[item].append((-count, window_end, rank))
    for item, total in Counter(item for item, _ in views).items():
        negated_count, window_end, _ = min(rankings_by_item[item])
        yield item, total, -negated_count, window_end, min(
            rank for _, _, rank in rankings_by_item[item]
        )


@pytest.mark.parametrize("window", [WINDOW, SlidingWindow(47, 10), SlidingWindow(5, 5)])
def test_peaks_with_ties_nulls_duplicates_and_hot_key(spark, window):
    rng = random.Random(1)
    items = [*range(-40, 40), *[7] * 20, None, -(2**63), 2**63 - 2, 2**63 - 1]
    behaviors = [*["pv"] * 8, "PV", "buy", None]
    times = [*range(-400, 400), *[None] * 20]
    events = [tuple(map(rng.choice, (items, behaviors, times))) for _ in range(1200)]
    events += events[:100]
    peaks_df = insights.peak_windows(
        create_events_df(spark, events, EVENT_SCHEMA), window=window
    )
    assert to_multiset(peaks_df) == to_multiset(expected_peaks(events, window))


@pytest.mark.parametrize(
    "events", [[], [(None, "pv", 1), (1, "pv", None)], [(1, "pv", 1)]]
)
def test_peaks_with_zero_or_one_valid_view(spark, events):
    peaks_df = insights.peak_windows(
        create_events_df(spark, events, EVENT_SCHEMA), window=WINDOW
    )
    assert to_multiset(peaks_df) == to_multiset(expected_peaks(events, WINDOW))


def test_shuffles_pane_totals_once_without_shuffling_window_rows(spark):
    events = [
        (item, "pv", 200 * view_index + item % 20)
        for item in range(1000)
        for view_index in range(8)
    ]
    peaks_df = insights.peak_windows(
        create_events_df(spark, events, EVENT_SCHEMA), window=WINDOW
    )
    assert to_multiset(peaks_df) == to_multiset(expected_peaks(events, WINDOW))
    assert sum(num_rows for num_rows, _ in get_shuffle_metrics(peaks_df)) < 2 * len(
        events
    )


def test_ranking_task_count_scales_with_window_rows(spark, monkeypatch):
    monkeypatch.setattr(insights, "WINDOW_ROWS_PER_TASK", 600, raising=False)
    events = [(item, "pv", item) for item in range(2000)]
    peaks_df = insights.peak_windows(
        create_events_df(spark, events, EVENT_SCHEMA), window=WINDOW
    )
    assert to_multiset(peaks_df) == to_multiset(expected_peaks(events, WINDOW))
    assert (
        max(num_tasks for _, num_tasks in get_shuffle_metrics(peaks_df))
        == len(events) * WINDOW.overlap // 600
    )
