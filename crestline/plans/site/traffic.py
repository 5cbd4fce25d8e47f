"""Site traffic metrics: request volume per window and the clients that generate it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions.predicates import is_get_request, is_page_view, all_not_null
from crestline.functions.urls import ASSET_ENDINGS
from crestline.operators.contenders import filter_top_n_candidates
from crestline.operators.graphs import connected_components
from crestline.operators.joins import LookupTable
from crestline.operators.ranking import top_per_window
from crestline.operators.sketches import approximate_distinct
from crestline.operators.windows import (
    WINDOW_END,
    SlidingWindow,
    distinct_runs,
    explode_windows,
    window_counts,
)
from crestline.plans.presets import PAGE_WINDOW
from crestline.sources.scratch import materialize

# Placeholder user ID logged for visitors who are not signed in.
ANONYMOUS_USER_ID = "-"


def site_traffic(
    requests: DataFrame,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> DataFrame:
    """Count total, page, asset and other requests per window, with an exact distinct IP count."""
    span_counts = distinct_runs(
        requests.filter(all_not_null("event_time")),
        [],
        window,
        "ip",
        "addresses",
        requests=F.count("*"),
        fetches=F.count_if(is_get_request()),
        page_views=F.count_if(is_page_view(asset_endings)),
    )
    return explode_windows(span_counts, window).select(
        WINDOW_END,
        "requests",
        "page_views",
        (F.col("fetches") - F.col("page_views")).alias("asset_requests"),
        (F.col("requests") - F.col("fetches")).alias("other_requests"),
        "addresses",
    )


def estimate_visitors(
    requests: DataFrame,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> DataFrame:
    """Count page views per window, with approximate distinct counts of IPs and pages."""
    views = requests.filter(is_page_view(asset_endings))
    estimates = approximate_distinct(
        views, window, {"est_visitors": "ip", "est_pages": "url"}
    )
    return window_counts(views, [], window, page_views=F.count("*")).join(
        estimates, WINDOW_END
    )


def rank_addresses(
    requests: DataFrame, *, window: SlidingWindow = PAGE_WINDOW, n: int = 5
) -> DataFrame:
    """Return each window's top ``n`` IPs by requests, with distinct URL count and request share."""
    valid_requests = requests.filter(all_not_null("ip", "event_time"))
    candidates = filter_top_n_candidates(valid_requests, "ip", window, n)
    span_counts = distinct_runs(candidates, ["ip"], window, "url", "distinct_urls")
    return (
        top_per_window(span_counts, "ip", window, n)
        .join(window_counts(valid_requests, [], window, total=F.count("*")), WINDOW_END)
        .withColumn("share", F.col("cnt") / F.col("total"))
        .drop("total")
    )


def group_visitors(requests: DataFrame) -> DataFrame:
    """Group IP addresses that are linked, directly or transitively, by shared accounts."""
    account = F.nullif("user_id", F.lit(ANONYMOUS_USER_ID)).alias("account")
    ip_account_counts = materialize(
        requests.filter(all_not_null("ip")).groupBy("ip", account).count()
    )
    # Linking an account's IPs to its minimum IP connects them all with only one edge per IP.
    signed_in = ip_account_counts.filter(all_not_null("account"))
    canonical_ips = LookupTable(
        signed_in.groupBy("account").agg(F.min("ip").alias("home"))
    )
    edges = (
        canonical_ips.join(signed_in, ["account"])
        .select("ip", "home")
        .toDF("source", "target")
    )
    components = connected_components(edges).withColumnRenamed("node", "ip")

    user_counts = canonical_ips.table.groupBy(F.col("home").alias("ip")).agg(
        F.count("*").alias("users")
    )
    ip_stats = materialize(
        ip_account_counts.groupBy("ip")
        .agg(F.sum("count").alias("requests"))
        .join(user_counts, "ip", "left")
        .join(components, "ip", "left")
        .withColumn("component", F.coalesce("component", "ip"))
    )
    group_stats = ip_stats.groupBy("component").agg(
        F.min("ip").alias("group_ip"),
        F.count("*").alias("group_addresses"),
        F.sum(F.zeroifnull("users")).alias("group_users"),
        F.sum("requests").alias("group_requests"),
    )
    return (
        LookupTable(group_stats)
        .join(ip_stats.select("ip", "component"), ["component"])
        .drop("component")
    )
