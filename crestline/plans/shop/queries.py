"""Run the shop jobs with default settings on the tables in a data directory.

Windows are one hour long with a five-minute slide, rankings keep the top five, and ``_ms`` columns
are epoch milliseconds. Any output is written to a new scratch directory. Streaming jobs read their
source table in place, as a backlog of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crestline.plans.shop import carts, charts, insights, raw, streams, upkeep
from crestline.sources.scratch import new_scratch_path
from crestline.sources.tables import read_table, stream_table
from crestline.streaming.replay import backfill, replay


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_lines")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_events")


def _read_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "behavior_lines")


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "behavior_events")


def item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text report of each window's most viewed items from raw lines."""
    return raw.report_items(_lines(spark, data_dir), new_scratch_path(spark))


def item_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item reports emitted by a streaming job with no watermark delay."""
    return backfill(raw.stream_item_reports, _read_line_stream(spark, data_dir))


def top_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items using SQL over a view of the raw lines."""
    return raw.rank_items_with_sql(_lines(spark, data_dir), new_scratch_path(spark))


def top_items_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking table maintained by SQL over a stream of raw lines."""
    return backfill(
        raw.stream_item_ranking_with_sql, _read_line_stream(spark, data_dir)
    )


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item and window from raw lines and publish them for downstream queries."""
    return raw.publish_item_counts(_lines(spark, data_dir), new_scratch_path(spark))


def top_items_from_counts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items with a downstream SQL query on the published counts."""
    item_window_counts(spark, data_dir)
    return raw.rank_published_counts(spark)


def item_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final item counts that a streaming job emits as its windows close."""
    return backfill(raw.stream_item_counts, _read_line_stream(spark, data_dir))


def top_items_from_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items in a downstream streaming job that consumes the published counts."""
    counts_path = new_scratch_path(spark)
    raw.stream_item_counts(_read_line_stream(spark, data_dir), counts_path).finish()
    return backfill(
        raw.stream_ranking_from_counts, raw.read_item_counts_stream(spark, counts_path)
    )


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed items per window across all stored events."""
    return charts.rank_items(_events(spark, data_dir))


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed items within each category."""
    return charts.rank_items_per_category(_events(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed categories, each with its top item."""
    return charts.rank_categories(_events(spark, data_dir))


def top_items_per_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items separately by views, cart additions, favourites and purchases."""
    return charts.rank_items_per_behavior(_events(spark, data_dir))


def top_items_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by distinct viewers instead of views."""
    return charts.rank_items_by_viewers(_events(spark, data_dir))


def top_items_decayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items hourly by exponentially decayed view counts."""
    return charts.rank_items_with_decay(_events(spark, data_dir))


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with the largest hour-over-hour increase in views."""
    return charts.rank_rising_items(_events(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top items using sketches, for catalogues too large to count exactly."""
    return charts.estimate_top_items(_events(spark, data_dir))


def top_items_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write item rankings per UTC hour, day and week for long-term storage."""
    return charts.publish_period_charts(
        _events(spark, data_dir), new_scratch_path(spark)
    )


def item_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which items entered, rose, fell or left the ranking between consecutive windows."""
    return insights.rank_moves(_events(spark, data_dir))


def item_top_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's streaks of consecutive windows in the ranking."""
    return insights.top_spells(_events(spark, data_dir))


def item_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's peak window and best rank, with no top-N limit."""
    return insights.peak_windows(_events(spark, data_dir))


def shop_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, viewers and the top items' share of views per window."""
    return insights.shop_traffic(_events(spark, data_dir))


def top_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart, favourite and purchase metrics for the most viewed items."""
    return insights.chart_conversion(_events(spark, data_dir))


def also_viewed_with_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items most often co-viewed with each day's top items."""
    return insights.also_viewed(_events(spark, data_dir))


def approx_view_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of views per item in each window."""
    return insights.view_count_quantiles(_events(spark, data_dir))


def item_views_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the item views into a smaller, date-partitioned table."""
    return upkeep.extract_item_views(_events(spark, data_dir), new_scratch_path(spark))


def item_counts_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into the stored item counts one at a time and return the result."""
    return upkeep.merge_item_counts(_events(spark, data_dir), new_scratch_path(spark))


def top_items_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published ranks that change once late-arriving views are counted."""
    return upkeep.restate_item_ranking(
        _events(spark, data_dir), new_scratch_path(spark)
    )


def top_items_resume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rankings finalized by one scheduled run per delivery, with a one-hour watermark."""
    return replay(streams.stream_closed_item_rankings, _events(spark, data_dir))


def late_item_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side output of views that arrived too late for some or all of their windows."""
    return backfill(streams.stream_late_views, _read_event_stream(spark, data_dir))


def item_rank_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of inserts and updates from which a consumer can rebuild the ranking."""
    return backfill(streams.stream_rank_changes, _read_event_stream(spark, data_dir))


def top_items_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items from an at-least-once feed, deduplicating redelivered views."""
    return backfill(
        streams.stream_deduplicated_ranking, _read_event_stream(spark, data_dir)
    )


def view_to_purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the buyer's views of that item in the preceding hour."""
    return backfill(
        streams.stream_purchase_matches, _read_event_stream(spark, data_dir)
    )


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each cart event whose item was not purchased within an hour."""
    return backfill(carts.stream_abandoned_carts, _read_event_stream(spark, data_dir))
