"""Registry of named jobs, which run on any input, and queries, which run on a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crestline.plans.feeds import custom, disorder, ingest, repair
from crestline.plans.feeds import queries as feed_queries
from crestline.plans.models import hourly, rhythm, taste
from crestline.plans.models import queries as model_queries
from crestline.plans.shop import carts, insights, upkeep
from crestline.plans.shop import charts as shop_charts
from crestline.plans.shop import queries as shop_queries
from crestline.plans.shop import raw as shop_raw
from crestline.plans.shop import streams as shop_streams
from crestline.plans.site import charts as site_charts
from crestline.plans.site import queries as site_queries
from crestline.plans.site import raw as site_raw
from crestline.plans.site import retention, traffic, visits
from crestline.plans.site import streams as site_streams
from crestline.sources.tables import LINE_SCHEMA, SHOP_EVENT_SCHEMA, SITE_REQUEST_SCHEMA


@dataclass(frozen=True)
class Job:
    """A job function and its input schema. A ``schema`` of None accepts any Parquet table."""

    run: Callable
    schema: str | None
    streaming: bool = False
    needs_line_ids: bool = False

    @property
    def folders(self) -> list[str]:
        """The path parameter names of a table maintenance job; empty for jobs that take an input."""
        first_param, *other_params = inspect.signature(self.run).parameters.values()
        positional_names = [
            param.name for param in other_params if param.kind is not param.KEYWORD_ONLY
        ]
        return positional_names if first_param.name == "spark" else []


JOBS = {
    "item-report": Job(shop_raw.report_items, LINE_SCHEMA),
    "item-report-stream": Job(
        shop_raw.stream_item_reports, LINE_SCHEMA, streaming=True
    ),
    "item-ranking-sql": Job(shop_raw.rank_items_with_sql, LINE_SCHEMA),
    "item-ranking-sql-stream": Job(
        shop_raw.stream_item_ranking_with_sql, LINE_SCHEMA, streaming=True
    ),
    "item-counts": Job(shop_raw.publish_item_counts, LINE_SCHEMA),
    "item-counts-stream": Job(shop_raw.stream_item_counts, LINE_SCHEMA, streaming=True),
    "rank-counts-stream": Job(
        shop_raw.stream_ranking_from_counts, shop_raw.COUNTS_SCHEMA, streaming=True
    ),
    "page-report": Job(site_raw.report_pages, LINE_SCHEMA),
    "page-report-stream": Job(
        site_raw.stream_page_reports, LINE_SCHEMA, streaming=True
    ),
    "url-ranking-sql": Job(site_raw.rank_urls_with_sql, LINE_SCHEMA),
    "url-ranking-sql-stream": Job(
        site_raw.stream_url_ranking_with_sql, LINE_SCHEMA, streaming=True
    ),
    "url-counts-sql-stream": Job(
        site_raw.stream_url_counts_with_sql, LINE_SCHEMA, streaming=True
    ),
    "top-logged-pages": Job(site_raw.rank_logged_pages, LINE_SCHEMA),
    "load": Job(ingest.load_lines, LINE_SCHEMA, needs_line_ids=True),
    "load-strict": Job(ingest.load_whole_deliveries, LINE_SCHEMA, needs_line_ids=True),
    "load-stream": Job(ingest.stream_lines_into_tables, LINE_SCHEMA, streaming=True),
    "quarantine": Job(ingest.quarantine_lines, LINE_SCHEMA, needs_line_ids=True),
    "replay-quarantine": Job(repair.replay_quarantine, None),
    "store-requests": Job(retention.store_requests, SITE_REQUEST_SCHEMA),
    "expire-requests": Job(retention.expire_requests, None),
    "disorder-profile": Job(
        disorder.profile_disorder, LINE_SCHEMA, needs_line_ids=True
    ),
    "clock-audit": Job(disorder.audit_clocks, "event_time timestamp, delivery int"),
    "top-keys": Job(custom.rank_any_key, None),
    "top-items": Job(shop_charts.rank_items, SHOP_EVENT_SCHEMA),
    "top-items-per-category": Job(
        shop_charts.rank_items_per_category, SHOP_EVENT_SCHEMA
    ),
    "top-items-per-behavior": Job(
        shop_charts.rank_items_per_behavior, SHOP_EVENT_SCHEMA
    ),
    "top-items-by-viewers": Job(shop_charts.rank_items_by_viewers, SHOP_EVENT_SCHEMA),
    "top-items-by-period": Job(shop_charts.publish_period_charts, SHOP_EVENT_SCHEMA),
    "top-items-decayed": Job(shop_charts.rank_items_with_decay, SHOP_EVENT_SCHEMA),
    "top-items-estimate": Job(shop_charts.estimate_top_items, SHOP_EVENT_SCHEMA),
    "top-categories": Job(shop_charts.rank_categories, SHOP_EVENT_SCHEMA),
    "rising-items": Job(shop_charts.rank_rising_items, SHOP_EVENT_SCHEMA),
    "rank-moves": Job(insights.rank_moves, SHOP_EVENT_SCHEMA),
    "item-spells": Job(insights.top_spells, SHOP_EVENT_SCHEMA),
    "item-peaks": Job(insights.peak_windows, SHOP_EVENT_SCHEMA),
    "shop-traffic": Job(insights.shop_traffic, SHOP_EVENT_SCHEMA),
    "conversion": Job(insights.chart_conversion, SHOP_EVENT_SCHEMA),
    "also-viewed": Job(insights.also_viewed, SHOP_EVENT_SCHEMA),
    "view-quantiles": Job(insights.view_count_quantiles, SHOP_EVENT_SCHEMA),
    "extract-item-views": Job(upkeep.extract_item_views, SHOP_EVENT_SCHEMA),
    "merge-item-counts": Job(upkeep.merge_item_counts, SHOP_EVENT_SCHEMA),
    "restate-ranking": Job(upkeep.restate_item_ranking, SHOP_EVENT_SCHEMA),
    "top-items-stream": Job(
        shop_streams.stream_closed_item_rankings, SHOP_EVENT_SCHEMA, streaming=True
    ),
    "late-views-stream": Job(
        shop_streams.stream_late_views, SHOP_EVENT_SCHEMA, streaming=True
    ),
    "rank-changes-stream": Job(
        shop_streams.stream_rank_changes, SHOP_EVENT_SCHEMA, streaming=True
    ),
    "dedup-stream": Job(
        shop_streams.stream_deduplicated_ranking, SHOP_EVENT_SCHEMA, streaming=True
    ),
    "purchases-stream": Job(
        shop_streams.stream_purchase_matches, SHOP_EVENT_SCHEMA, streaming=True
    ),
    "abandoned-carts-stream": Job(
        carts.stream_abandoned_carts, SHOP_EVENT_SCHEMA, streaming=True
    ),
    "forecast-views": Job(hourly.forecast_views, SHOP_EVENT_SCHEMA),
    "predict-entries": Job(hourly.predict_chart_entries, SHOP_EVENT_SCHEMA),
    "recommend-items": Job(taste.recommend_items, SHOP_EVENT_SCHEMA),
    "cluster-day-shapes": Job(rhythm.cluster_day_shapes, SHOP_EVENT_SCHEMA),
    "top-pages": Job(site_charts.rank_pages, SITE_REQUEST_SCHEMA),
    "top-pages-normalized": Job(site_charts.rank_normalized_pages, SITE_REQUEST_SCHEMA),
    "top-pages-per-section": Job(
        site_charts.rank_pages_per_section, SITE_REQUEST_SCHEMA
    ),
    "top-pages-without-floods": Job(
        site_charts.rank_pages_without_floods, SITE_REQUEST_SCHEMA
    ),
    "page-counts": Job(site_charts.publish_page_counts, SITE_REQUEST_SCHEMA),
    "page-spells": Job(site_charts.leader_spells, SITE_REQUEST_SCHEMA),
    "extract-page-views": Job(site_charts.extract_page_views, SITE_REQUEST_SCHEMA),
    "site-traffic": Job(traffic.site_traffic, SITE_REQUEST_SCHEMA),
    "visitors-estimate": Job(traffic.estimate_visitors, SITE_REQUEST_SCHEMA),
    "top-addresses": Job(traffic.rank_addresses, SITE_REQUEST_SCHEMA),
    "visitor-groups": Job(traffic.group_visitors, SITE_REQUEST_SCHEMA),
    "visits": Job(visits.visits, SITE_REQUEST_SCHEMA),
    "next-pages": Job(visits.rank_next_pages, SITE_REQUEST_SCHEMA),
    "page-importance": Job(visits.score_pages, SITE_REQUEST_SCHEMA),
    "leaderboard-stream": Job(
        site_streams.stream_page_leaderboard, SITE_REQUEST_SCHEMA, streaming=True
    ),
    "losses-stream": Job(
        site_streams.stream_lateness_losses, SITE_REQUEST_SCHEMA, streaming=True
    ),
    "spikes-stream": Job(
        site_streams.stream_spike_alerts, SITE_REQUEST_SCHEMA, streaming=True
    ),
    "frequent-urls-stream": Job(
        site_streams.stream_frequent_urls, SITE_REQUEST_SCHEMA, streaming=True
    ),
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (feed_queries, shop_queries, site_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
