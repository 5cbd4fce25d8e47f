"""Page rankings and counts over stored requests. Requests are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions.predicates import is_get_request, is_page_view, all_not_null
from crestline.functions.times import MINUTE, event_ms, floor_to
from crestline.functions.urls import (
    ASSET_ENDINGS,
    is_asset,
    normalized_path,
    site_section,
)
from crestline.operators.changes import find_ranking_streaks
from crestline.operators.contenders import filter_top_n_candidates
from crestline.operators.joins import LookupTable, byte_size
from crestline.operators.ranking import top_keys, top_per_window
from crestline.operators.shares import task_count
from crestline.operators.windows import (
    WINDOW_END,
    FIRST_END,
    LAST_END,
    SHARD_COLUMNS,
    SlidingWindow,
    sharded_window_counts,
    distinct_runs,
    pane_totals,
    window_counts,
)
from crestline.plans.presets import PAGE_WINDOW, TOP_PAGES
from crestline.plans.storage import write_events, write_window_rows
from crestline.sources.scratch import materialize

_WRITTEN_BYTES_PER_TASK = 128 * 2**20


def extract_page_views(
    requests: DataFrame, output: str, *, asset_endings: Sequence[str] = ASSET_ENDINGS
) -> DataFrame:
    """Write page views to ``page_views``, partitioned by UTC date, for downstream page jobs."""
    views = requests.filter(is_page_view(asset_endings)).select(
        "ip", "user_id", event_ms().alias("event_time_ms"), "url"
    )
    return write_events(views, output, "page_views")


def publish_page_counts(
    requests: DataFrame,
    output: str,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> DataFrame:
    """Write view counts per page and window to ``counts``, as a base table for dashboards.

    Each task sorts its output by date, and a pane can expand to one row for each of its windows.
    The task count is therefore based on the expanded size, which Spark cannot infer from the
    small shuffle.
    """
    panes = materialize(
        pane_totals(requests.filter(is_page_view(asset_endings)), ["url"], window)
    )
    max_output_bytes = byte_size(panes) * window.overlap
    num_tasks = task_count(
        requests.sparkSession, max_output_bytes, _WRITTEN_BYTES_PER_TASK
    )
    counts = sharded_window_counts(panes, "url", window, num_tasks).drop(*SHARD_COLUMNS)
    return write_window_rows(counts, output, "counts")


def rank_pages(
    requests: DataFrame,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    n: int = TOP_PAGES,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> DataFrame:
    """Return the most viewed pages per window, keyed by URL including the query string."""
    return top_keys(requests.filter(is_page_view(asset_endings)), "url", window, n)


def rank_normalized_pages(
    requests: DataFrame,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    n: int = TOP_PAGES,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> DataFrame:
    """Return the most viewed normalized paths, with their distinct URL count in ``spellings``."""
    normalized_requests = requests.filter(is_get_request()).select(
        # Wrapping the path in a generator evaluates it once, instead of again for each asset suffix.
        "event_time",
        "url",
        F.explode(F.array(normalized_path(F.col("url")))).alias("path"),
    )
    views = filter_top_n_candidates(
        normalized_requests.filter(~is_asset(F.col("path"), asset_endings)),
        "path",
        window,
        n,
    )
    runs = distinct_runs(views, ["path"], window, "url", "spellings")
    return top_per_window(runs, "path", window, n)


def rank_pages_per_section(
    requests: DataFrame,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    n: int = TOP_PAGES,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> DataFrame:
    """Rank pages within each site section and window, and add the section's total view count."""
    views = requests.filter(is_page_view(asset_endings)).withColumn(
        "section", site_section(F.col("url"))
    )
    section_totals = window_counts(
        views, ["section"], window, section_views=F.count("*")
    )
    # Force a sort-merge join: both sides are far larger than Spark estimates and must not be broadcast.
    ranking = top_keys(views, "url", window, n, by=["section"])
    return ranking.join(section_totals.hint("merge"), [WINDOW_END, "section"])


def rank_pages_without_floods(
    requests: DataFrame,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    n: int = TOP_PAGES,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
    views_per_minute: int = 20,
) -> DataFrame:
    """Rank pages, excluding an IP's views in any clock minute where it exceeds ``views_per_minute``."""
    views = requests.filter(is_page_view(asset_endings)).select(
        "ip", "event_time", "url", floor_to(event_ms(), MINUTE).alias("minute")
    )
    ip_minute_counts = views.filter(all_not_null("ip")).groupBy("ip", "minute").count()
    over_limit_lookup = LookupTable(
        ip_minute_counts.filter(F.col("count") > views_per_minute).drop("count")
    )
    return top_keys(
        over_limit_lookup.join(views, ["ip", "minute"], "left_anti"), "url", window, n
    )


def leader_spells(
    requests: DataFrame,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> DataFrame:
    """Return the streaks of consecutive windows in which the same page ranked first."""
    leaders = rank_pages(requests, window=window, n=1, asset_endings=asset_endings)
    return find_ranking_streaks(leaders, "url", window).select(
        FIRST_END, LAST_END, "url", "window_count", "peak_cnt"
    )
