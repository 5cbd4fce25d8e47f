"""Batch and streaming jobs that build page reports and URL rankings from raw access logs.

Reports count page views only; URL rankings count every request. Malformed lines are skipped unless
``strict`` is set. In streaming jobs, every valid line advances the watermark, and a late request is
counted only in those of its windows that are still open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions.predicates import is_page_view
from crestline.functions.urls import ASSET_ENDINGS
from crestline.operators.ranking import top_per_window
from crestline.operators.sql import rank_events_sql, rank_runs_sql
from crestline.operators.windows import (
    WINDOW_END,
    SlidingWindow,
    count_runs,
    explode_windows,
    with_window_start,
)
from crestline.plans.presets import (
    PAGE_DELAY_MS,
    PAGE_REPORT_LAYOUT,
    PAGE_WINDOW,
    TOP_PAGES,
    TOP_URLS,
)
from crestline.plans.storage import (
    choose_partition_period,
    publish_ranking,
    publish_reports,
)
from crestline.sources.feeds import SERVER_UTC_OFFSET, AccessFeed
from crestline.sources.folders import Location, claim_output_folder
from crestline.sources.periods import PeriodTable
from crestline.streaming.closing import WatermarkedWindowCounter
from crestline.streaming.deliveries import StagedDeliveries
from crestline.streaming.job import StreamJob
from crestline.streaming.sinks import BatchTable, RankingSink, ReportSink

REQUESTS_VIEW = "site_requests"
LIVE_REQUESTS_VIEW = "live_site_requests"

VIEW_COLUMNS = ("ip", "user_id", "event_time", "method", "url", "delivery")


def rank_logged_pages(
    lines: DataFrame,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    n: int = TOP_PAGES,
    utc_offset: str = SERVER_UTC_OFFSET,
    trust_line_offset: bool = False,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
    strict: bool = False,
) -> DataFrame:
    """Return the most viewed pages per window from raw log lines."""
    requests = AccessFeed(utc_offset, trust_line_offset).events(lines, strict)
    # Use a single pass: parsing twice would cost more than prefiltering top-N candidates saves.
    runs = count_runs(requests.filter(is_page_view(asset_endings)), ["url"], window)
    return top_per_window(runs, "url", window, n)


def report_pages(
    lines: DataFrame,
    output: str,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    n: int = TOP_PAGES,
    utc_offset: str = SERVER_UTC_OFFSET,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
    strict: bool = False,
    echo: bool = False,
) -> DataFrame:
    """Write a text report of each window's most viewed pages to ``text``."""
    ranking = rank_logged_pages(
        lines,
        window=window,
        n=n,
        utc_offset=utc_offset,
        asset_endings=asset_endings,
        strict=strict,
    )
    return publish_reports(ranking, PAGE_REPORT_LAYOUT, output, echo)


def url_ranking_sql(window: SlidingWindow = PAGE_WINDOW, n: int = TOP_URLS) -> str:
    """Build the SQL query that ranks all URLs in the ``site_requests`` view."""
    ranking_sql = rank_events_sql(REQUESTS_VIEW, "url", window, n)
    return f"SELECT {WINDOW_END} - {window.size_ms} AS window_start_ms, * FROM (\n{ranking_sql}\n)"


def rank_urls_with_sql(
    lines: DataFrame,
    output: str,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    n: int = TOP_URLS,
    utc_offset: str = SERVER_UTC_OFFSET,
    strict: bool = False,
    echo: bool = False,
) -> DataFrame:
    """Parse lines into the ``site_requests`` temp view and write the URL ranking to ``ranking``."""
    requests = AccessFeed(utc_offset).events(lines, strict).select(*VIEW_COLUMNS)
    requests.createOrReplaceTempView(REQUESTS_VIEW)
    return publish_ranking(
        lines.sparkSession.sql(url_ranking_sql(window, n)), output, echo
    )


def stream_page_reports(
    lines: DataFrame,
    output: str,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    delay_ms: int = PAGE_DELAY_MS,
    n: int = TOP_PAGES,
    utc_offset: str = SERVER_UTC_OFFSET,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
    strict: bool = False,
    echo: bool = False,
) -> StreamJob:
    """Append each window's page report to ``reports`` and ``text`` once, when the window closes."""
    settings = {"job": "page reports", "n": n, "asset_endings": asset_endings}
    folder, counter = _build_window_counter(
        lines, output, window, delay_ms, utc_offset, strict, settings
    )
    sink = ReportSink(folder, PAGE_REPORT_LAYOUT, echo)

    def publish(runs: DataFrame, deliveries: StagedDeliveries) -> None:
        sink.append(top_per_window(runs, "url", window, n), deliveries.number)

    return counter.job(is_page_view(asset_endings), publish, sink.read)


def stream_url_ranking_with_sql(
    lines: DataFrame,
    output: str,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    delay_ms: int = PAGE_DELAY_MS,
    n: int = TOP_URLS,
    where: str = "true",
    utc_offset: str = SERVER_UTC_OFFSET,
    strict: bool = False,
    echo: bool = False,
) -> StreamJob:
    """Register the stream as ``live_site_requests`` and upsert its URL ranking into ``ranking``.

    ``where`` is a SQL predicate on the view that selects the requests to count.
    """
    settings = {"job": "URL ranking", "n": n, "where": where}
    folder, counter = _build_window_counter(
        lines, output, window, delay_ms, utc_offset, strict, settings
    )
    table = PeriodTable(
        folder / "ranking",
        f"window_start_ms bigint, {WINDOW_END} bigint, row_num bigint, url string, cnt bigint",
        F.col(WINDOW_END),
        choose_partition_period(window.size_ms),
    )
    sink = RankingSink(table, echo)
    ranking_sql = rank_runs_sql("{closed}", "url", window, n)

    def publish(runs: DataFrame, deliveries: StagedDeliveries) -> None:
        ranking = folder.spark.sql(ranking_sql, closed=runs)
        sink.upsert(with_window_start(ranking, window), deliveries.number)

    return counter.sql_job(LIVE_REQUESTS_VIEW, where, publish, table.read)


def stream_url_counts_with_sql(
    lines: DataFrame,
    output: str,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    delay_ms: int = PAGE_DELAY_MS,
    where: str = "true",
    utc_offset: str = SERVER_UTC_OFFSET,
    strict: bool = False,
) -> StreamJob:
    """Register the stream as ``live_site_requests`` and append its final URL counts to ``counts``.

    ``where`` is a SQL predicate on the view that selects the requests to count.
    """
    settings = {"job": "URL counts", "where": where}
    folder, counter = _build_window_counter(
        lines, output, window, delay_ms, utc_offset, strict, settings
    )
    schema = f"window_start_ms bigint, {WINDOW_END} bigint, url string, cnt bigint"
    table = BatchTable(folder / "counts", schema)

    def publish(runs: DataFrame, deliveries: StagedDeliveries) -> None:
        table.append(
            with_window_start(explode_windows(runs, window), window), deliveries.number
        )

    return counter.sql_job(LIVE_REQUESTS_VIEW, where, publish, table.read)


def _build_window_counter(
    lines: DataFrame,
    output: str,
    window: SlidingWindow,
    delay_ms: int,
    utc_offset: str,
    strict: bool,
    settings: dict[str, object],
) -> tuple[Location, WatermarkedWindowCounter]:
    common_settings = {"window": window, "delay_ms": delay_ms, "utc_offset": utc_offset}
    folder = claim_output_folder(
        lines.sparkSession, output, **settings, **common_settings
    )
    requests = AccessFeed(utc_offset).events(lines, strict).select(*VIEW_COLUMNS)
    return folder, WatermarkedWindowCounter(requests, folder, "url", window, delay_ms)
