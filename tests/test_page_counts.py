"""Tests for published page counts and the volume of data each write task sorts."""

import random

import pytest
from pyspark.sql import functions as F

from crestline.functions.times import DAY, HOUR, MINUTE
from crestline.operators.windows import SlidingWindow
from crestline.plans.presets import PAGE_WINDOW
from crestline.plans.site import charts
from tests.support import to_multiset, expected_window_counts, create_events_df

REQUEST_SCHEMA = "url string, method string, event_time bigint"


@pytest.mark.parametrize(
    "window", [PAGE_WINDOW, SlidingWindow.of("10 minutes", "7 seconds")]
)
def test_counts_across_midnight_with_nulls_duplicates_and_hot_key(
    spark, output, window
):
    rng = random.Random(1)
    urls = ["", "/a", "/A", "/a?b=é", "/a.css", *["/"] * 4, None]
    methods = [*["GET"] * 6, "get", None]
    times = [*range(-15 * MINUTE, 15 * MINUTE, 2500), *[None] * 30]
    requests = [tuple(map(rng.choice, (urls, methods, times))) for _ in range(400)]
    requests += requests[:50]
    counts_df = charts.publish_page_counts(
        create_events_df(spark, requests, REQUEST_SCHEMA), output, window=window
    )

    views = [
        (url, time)
        for url, method, time in requests
        if method == "GET" and url != "/a.css"
    ]
    expected = expected_window_counts(
        [view for view in views if None not in view], window
    )
    assert to_multiset(counts_df) == to_multiset(
        (*group_key, count) for group_key, count in expected.items()
    )


@pytest.mark.parametrize(
    "requests", [[], [(None, "GET", 0), ("/", None, 0), ("/", "GET", None)]]
)
def test_returns_empty_table_without_page_views(spark, output, requests):
    counts_df = charts.publish_page_counts(
        create_events_df(spark, requests, REQUEST_SCHEMA), output
    )
    assert (counts_df.columns, counts_df.count()) == (
        ["window_end_ms", "url", "cnt"],
        0,
    )


@pytest.mark.parametrize(("pages", "url_length"), [(2000, 10), (200, 600)])
def test_bytes_written_per_task_are_bounded(
    spark, output, monkeypatch, pages, url_length
):
    monkeypatch.setattr(charts, "_WRITTEN_BYTES_PER_TASK", 2**20, raising=False)
    requests = [
        (f"/{page}".ljust(url_length, "x"), "GET", HOUR) for page in range(pages)
    ]
    counts_df = charts.publish_page_counts(
        create_events_df(spark, requests, REQUEST_SCHEMA), output
    )

    rows_per_file = [
        row["count"] for row in counts_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == pages * PAGE_WINDOW.overlap
    assert max(rows_per_file) * (32 + url_length) < 1.25 * 2**20


def test_tasks_do_not_each_write_to_every_date_partition(spark, output, monkeypatch):
    monkeypatch.setattr(charts, "_WRITTEN_BYTES_PER_TASK", 2**19, raising=False)
    days = range(20)
    requests = [
        (f"/{page}", "GET", day * DAY + HOUR) for day in days for page in range(50)
    ]
    counts_df = charts.publish_page_counts(
        create_events_df(spark, requests, REQUEST_SCHEMA), output
    )
    assert len(counts_df.inputFiles()) < 2 * len(days)
