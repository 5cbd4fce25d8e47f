"""Tests for the rank changelog against brute force, and the shuffle cost of ranking updates."""

import random

import pytest

from crestline.operators.changes import rankings_as_of
from crestline.operators.windows import SlidingWindow
from crestline.plans.shop import growing
from crestline.plans.shop.streams import stream_rank_changes
from crestline.sources.folders import Location
from crestline.streaming.replay import ReplaySource
from tests.support import (
    to_multiset,
    expected_window_counts,
    expected_ranking,
    get_shuffle_metrics,
    create_events_df,
    window_ends,
)

EVENT_SCHEMA = "item_id bigint, behavior string, event_time bigint, delivery int"
PANE_SCHEMA = "item_id bigint, event_time bigint, delivery int, cnt bigint"
WINDOW = SlidingWindow(120, 10)


def expected_change_feed(events, window, n):
    views = [event for event in events if event[1] == "pv" and None not in event]
    ranking_state = {}
    for delivery in sorted({event[3] for event in views}):
        delivered_views = [
            (item, time)
            for item, _, time, view_delivery in views
            if view_delivery <= delivery
        ]
        for window_end, rank, *current in expected_ranking(
            expected_window_counts(delivered_views, window), n
        ):
            previous, ranking_state[window_end, rank] = (
                ranking_state.get((window_end, rank)),
                current,
            )
            if previous is None:
                yield delivery, window_end, rank, "+I", *current
            elif previous != current:
                yield delivery, window_end, rank, "-U", *previous
                yield delivery, window_end, rank, "+U", *current


@pytest.mark.parametrize("window", [WINDOW, SlidingWindow(47, 10)])
def test_changes_across_time_buckets_with_nulls_duplicates_and_hot_key(
    spark, tmp_path, window
):
    rng = random.Random(1)
    items = [*range(-15, 15), *[7] * 8, None]
    behaviors = [*["pv"] * 8, "buy", None]
    times = [*range(-300, 300), *[None] * 20]
    events = [
        tuple(map(rng.choice, (items, behaviors, times, [1, 2, 3]))) for _ in range(600)
    ]
    events += [*events[:60], (None, "pv", 5, 0), (1, "buy", 5, 0)]
    events_df = create_events_df(spark, events, EVENT_SCHEMA).repartition(2)
    source = ReplaySource(events_df, Location(spark, str(tmp_path)), max_files=2)
    job = stream_rank_changes(
        source.stream, str(tmp_path / "output"), window=window, n=3
    )
    for deliveries in ([0], [1], [2, 3]):
        for delivery in deliveries:
            source.release(delivery)
        job.catch_up()
    assert to_multiset(job.published()) == to_multiset(
        expected_change_feed(events, window, 3)
    )


def test_ranking_update_shuffles_panes_and_scales_tasks_with_pane_count(
    spark, output, monkeypatch
):
    monkeypatch.setattr(growing, "WINDOW_ROWS_PER_TASK", 12_000, raising=False)
    panes = [
        (item, 50 * delivery + item % 20, delivery, 1)
        for item in range(2000)
        for delivery in (1, 2)
    ]
    ranking = growing.IncrementalRanking(Location(spark, output), WINDOW)
    _, candidates_df = ranking.offers(
        create_events_df(spark, panes, PANE_SCHEMA), 0, "delivery"
    )
    top_items_df = rankings_as_of(candidates_df, "item_id", 1, "delivery")

    assert max(row.cnt for row in top_items_df.collect()) == 2
    max_shuffled_rows, num_tasks = max(get_shuffle_metrics(top_items_df))
    # A time bucket starts at window end 120. Panes that also have earlier windows go to two buckets.
    num_replicated_panes = sum(
        min(window_ends(time, WINDOW)) < 120 for _, time, _, _ in panes
    )
    assert max_shuffled_rows == len(panes) + num_replicated_panes
    assert num_tasks >= len(panes) * WINDOW.overlap / 12_000
