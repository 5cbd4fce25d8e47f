"""Tests for window and ranking operators against pure-Python reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crestline.functions.times import HOUR, MINUTE, duration_ms, format_duration
from crestline.operators import joins
from crestline.operators.contenders import filter_top_n_candidates
from crestline.operators.ranking import top_keys, top_n
from crestline.operators.sql import rank_counts_sql, rank_events_sql, window_counts_sql
from crestline.operators.windows import (
    SlidingWindow,
    as_spans,
    distinct_runs,
    explode_windows,
    pane_totals,
    window_counts,
    with_previous_window,
)
from tests.support import (
    to_multiset,
    expected_window_counts,
    expected_ranking,
    create_events_df,
    window_ends,
)

EVENT_SCHEMA = "key bigint, event_time bigint"

WINDOWS = [
    pytest.param(SlidingWindow(120, 10), id="sliding"),
    pytest.param(SlidingWindow(50, 50), id="tumbling"),
    pytest.param(SlidingWindow(47, 10), id="uneven"),
    pytest.param(SlidingWindow(64, 1), id="fine"),
    pytest.param(SlidingWindow(1, 1), id="shortest"),
]


def generate_skewed_events(seed, rows=6000, span_ms=5000):
    """Generate events before and after the epoch with a few rotating hot keys and many rare keys."""
    rng = random.Random(seed)
    times = [rng.randrange(-span_ms, span_ms) for _ in range(rows)]
    return [
        (int(rng.paretovariate(0.6)) % 10**6 + time // 700 % 3, time) for time in times
    ]


@pytest.mark.parametrize("window", WINDOWS)
def test_window_counts(spark, window):
    events = generate_skewed_events(1, rows=1500)
    counts = window_counts(
        create_events_df(spark, events, EVENT_SCHEMA), ["key"], window
    )
    assert to_multiset(counts) == to_multiset(
        (*group_key, n)
        for group_key, n in expected_window_counts(events, window).items()
    )


@pytest.mark.parametrize("window", WINDOWS)
def test_distinct_counts_ignore_nulls_and_duplicates(spark, window):
    rng = random.Random(2)
    events = [
        (rng.randrange(3), rng.choice([None, *"abcdef"]), rng.randrange(-4000, 4000))
        for _ in range(900)
    ]
    events_df = create_events_df(
        spark, events, "key bigint, who string, event_time bigint"
    )
    result = explode_windows(
        distinct_runs(events_df, ["key"], window, "who", "people"), window
    )

    counts = expected_window_counts([(key, time) for key, _, time in events], window)
    window_users = {
        (end, key, user)
        for key, user, time in events
        if user
        for end in window_ends(time, window)
    }
    distinct_counts = Counter((end, key) for end, key, _ in window_users)
    assert to_multiset(result) == to_multiset(
        (*group_key, n, distinct_counts[group_key]) for group_key, n in counts.items()
    )


@pytest.mark.parametrize("window", WINDOWS)
def test_dataframe_and_sql_rankings(spark, as_if_large, window):
    events = generate_skewed_events(3, span_ms=1000)
    expected = to_multiset(expected_ranking(expected_window_counts(events, window), 2))
    events_df = create_events_df(spark, events, EVENT_SCHEMA)
    events_df.createOrReplaceTempView("sample_events")

    assert to_multiset(top_keys(events_df, "key", window, 2)) == expected
    assert (
        to_multiset(spark.sql(rank_events_sql("sample_events", "key", window, 2)))
        == expected
    )
    counts_subquery = f"({window_counts_sql('sample_events', 'key', window)})"
    assert (
        to_multiset(spark.sql(rank_counts_sql(counts_subquery, "key", 2))) == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
@pytest.mark.parametrize("n", [1, 3])
def test_candidate_filter_prunes_events_without_changing_top_n(
    spark, monkeypatch, n, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    window = SlidingWindow(1001, 100)
    events = generate_skewed_events(n)
    candidates_df = filter_top_n_candidates(
        create_events_df(spark, events, EVENT_SCHEMA), "key", window, n
    )
    candidate_events = candidates_df.select(
        "key", F.unix_millis("event_time")
    ).collect()

    assert len(candidate_events) < len(events)
    expected = expected_ranking(expected_window_counts(events, window), n)
    assert to_multiset(
        expected_ranking(expected_window_counts(candidate_events, window), n)
    ) == to_multiset(expected)


def test_key_can_rank_first_in_window_without_ranking_first_in_any_block(
    spark, as_if_large
):
    window = SlidingWindow(100, 10)
    events = [(0, time) for time in (145, 175, 205)] * 4
    for block in range(8):
        events += [(100 + block, 50 * block + 25)] * 10
    ranking = to_multiset(
        top_keys(create_events_df(spark, events, EVENT_SCHEMA), "key", window, 1)
    )
    assert (210, 1, 0, 12) in ranking
    assert ranking == to_multiset(
        expected_ranking(expected_window_counts(events, window), 1)
    )


def test_lowest_key_ranks_first_when_ties_exceed_prefilter_limit(spark, as_if_large):
    window = SlidingWindow(100, 10)
    events = [(key, 50 * block) for block in range(6) for key in range(60)] * 4
    ranking = top_keys(
        create_events_df(spark, events, EVENT_SCHEMA).repartition(5), "key", window, 1
    )
    assert {row.key for row in ranking.collect()} == {0}


def test_top_n_breaks_string_key_ties_by_byte_order(spark):
    keys = ["\U0001f600", "～", "é", "a", "Z", ""]
    counts_df = spark.createDataFrame(
        [(1, key, 5) for key in keys], "part int, key string, cnt int"
    )
    ranked = top_n(counts_df, ["part"], "key", 5).orderBy("row_num").collect()
    assert [row.key for row in ranked] == ["", "Z", "a", "é", "～"]


def test_missed_windows(spark):
    window = SlidingWindow(47, 10)
    cases = [
        (time, watermark)
        for time in range(-12, 12)
        for watermark in (None, -20, 7, 16, 17, 47, 99)
    ]
    cases_df = spark.createDataFrame(cases, "time bigint, mark bigint")
    result = cases_df.withColumn("missed", window.missed(F.col("time"), F.col("mark")))
    assert to_multiset(result) == to_multiset(
        (
            time,
            watermark,
            sum(
                watermark is not None and end <= watermark
                for end in window_ends(time, window)
            ),
        )
        for time, watermark in cases
    )


def test_parses_and_formats_durations():
    assert duration_ms("1 hour") == HOUR
    assert duration_ms(" 90 Minutes ") == 90 * MINUTE
    for text in ("0 seconds", "1 hour", "90 minutes", "1500 milliseconds"):
        assert format_duration(duration_ms(text)) == text


@pytest.mark.parametrize("text", ["", "5", "-1 hour", "1.5 hours", "2 months"])
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError, match="not a duration"):
        duration_ms(text)


def test_rejects_invalid_parameters(spark):
    events = create_events_df(spark, [(1, 0)], EVENT_SCHEMA)
    uneven_window = SlidingWindow(47, 10)
    with pytest.raises(ValueError, match="slide"):
        SlidingWindow(10, 11)
    with pytest.raises(ValueError, match="at least one place"):
        top_keys(events, "key", uneven_window, 0)
    with pytest.raises(ValueError, match="multiple of the slide"):
        with_previous_window(
            as_spans(pane_totals(events, ["key"], uneven_window), uneven_window),
            uneven_window,
        )
