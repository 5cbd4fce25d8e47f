"""Entry points that run the site jobs with default settings on the tables in a data folder.

Windows are ten minutes long and slide by five seconds, and ``_ms`` columns are epoch milliseconds.
Jobs that write output use a new scratch folder. Streaming jobs read their source table in place,
as a backlog of deliveries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crestline.plans.site import charts, raw, retention, streams, traffic, visits
from crestline.sources.scratch import new_scratch_path
from crestline.sources.tables import read_table, stream_table
from crestline.streaming.replay import backfill


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_events")


def _read_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "access_lines")


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "access_events")


def page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text report of each window's three most viewed pages from raw log lines."""
    return raw.report_pages(_lines(spark, data_dir), new_scratch_path(spark))


def page_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page reports published by a stream with a one-minute watermark delay."""
    return backfill(raw.stream_page_reports, _read_line_stream(spark, data_dir))


def top_urls_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs of any kind per window, using SQL over raw log lines."""
    return raw.rank_urls_with_sql(_lines(spark, data_dir), new_scratch_path(spark))


def top_urls_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL ranking table maintained from a SQL view of the log stream."""
    return backfill(raw.stream_url_ranking_with_sql, _read_line_stream(spark, data_dir))


def url_window_counts_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final request counts per URL and window, using a SQL view of the log stream."""
    return backfill(raw.stream_url_counts_with_sql, _read_line_stream(spark, data_dir))


def top_pages_own_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages using each log line's UTC offset, for servers in different time zones."""
    return raw.rank_logged_pages(_lines(spark, data_dir), trust_line_offset=True)


def page_views_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract page views into a smaller, date-partitioned table."""
    return charts.extract_page_views(
        _read_requests(spark, data_dir), new_scratch_path(spark)
    )


def request_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire requests from before 6 March 2024 and return the stored log and its archive."""
    table_path = new_scratch_path(spark)
    archive_path = new_scratch_path(spark)
    retention.store_requests(_read_requests(spark, data_dir), table_path)
    return retention.expire_requests(
        spark, table_path, archive_path, cutoff=date(2024, 3, 6)
    )


def page_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page and window."""
    return charts.publish_page_counts(
        _read_requests(spark, data_dir), new_scratch_path(spark)
    )


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed pages per window from the stored requests."""
    return charts.rank_pages(_read_requests(spark, data_dir))


def top_pages_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by normalized path, merging URL variants of the same page."""
    return charts.rank_normalized_pages(_read_requests(spark, data_dir))


def top_pages_per_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed pages per site section and window."""
    return charts.rank_pages_per_section(_read_requests(spark, data_dir))


def top_pages_without_scrapers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages, excluding traffic bursts from individual IP addresses."""
    return charts.rank_pages_without_floods(_read_requests(spark, data_dir))


def page_leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page, start and length of each first-place streak."""
    return charts.leader_spells(_read_requests(spark, data_dir))


def site_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total traffic per window and how much of it the page view filter excludes."""
    return traffic.site_traffic(_read_requests(spark, data_dir))


def approx_window_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct visitors and pages per window."""
    return traffic.estimate_visitors(_read_requests(spark, data_dir))


def top_client_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active IP addresses per window, to detect crawlers and traffic bursts."""
    return traffic.rank_addresses(_read_requests(spark, data_dir))


def visitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked IP addresses and accounts to identify traffic from the same source."""
    return traffic.group_visitors(_read_requests(spark, data_dir))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize page views with a 30-minute inactivity timeout."""
    return visits.visits(_read_requests(spark, data_dir))


def top_next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three pages that visitors most often open after each page."""
    return visits.rank_next_pages(_read_requests(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by their long-run visit probability in the navigation graph."""
    return visits.score_pages(_read_requests(spark, data_dir))


def live_page_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live top-three leaderboard after the last delivery, including open windows."""
    return backfill(
        streams.stream_page_leaderboard, _read_request_stream(spark, data_dir)
    )


def late_page_loss_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late page views dropped from each closed window, to identify incomplete rankings."""
    return backfill(
        streams.stream_lateness_losses, _read_request_stream(spark, data_dir)
    )


def page_spike_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a page's views triple compared with the previous ten minutes."""
    return backfill(streams.stream_spike_alerts, _read_request_stream(spark, data_dir))


def approx_frequent_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URLs that reach 5% of a window's requests, using fixed-size state per pane."""
    return backfill(streams.stream_frequent_urls, _read_request_stream(spark, data_dir))
