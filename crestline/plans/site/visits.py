"""Session and navigation analysis. Visitors are identified by IP; URL breaks timestamp ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions.predicates import is_page_view, all_not_null
from crestline.functions.times import MINUTE
from crestline.functions.urls import ASSET_ENDINGS
from crestline.operators.graphs import page_rank
from crestline.operators.ordering import with_previous_row
from crestline.operators.ranking import top_n
from crestline.operators.sessions import aggregate_session_values
from crestline.plans.presets import TOP_PAGES
from crestline.sources.scratch import materialize

# A session ends after an inactivity gap longer than this.
SESSION_GAP_MS = 30 * MINUTE


def visits(
    requests: DataFrame,
    *,
    gap_ms: int = SESSION_GAP_MS,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> DataFrame:
    """Return one row per session with its time range, page counts, and entry and exit URLs."""
    views = requests.filter(is_page_view(asset_endings) & all_not_null("ip"))
    return (
        aggregate_session_values(views, "ip", "url", gap_ms)
        .groupBy("ip", F.unix_millis("session_start").alias("start_ms"))
        .agg(
            F.unix_millis(F.max("last_time")).alias("end_ms"),
            F.sum("cnt").alias("page_views"),
            F.count("*").alias("distinct_pages"),
            F.min(F.struct("first_time", "url"))["url"].alias("entry_url"),
            F.max(F.struct("last_time", "url"))["url"].alias("exit_url"),
        )
    )


def count_page_transitions(
    requests: DataFrame,
    *,
    gap_ms: int = SESSION_GAP_MS,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> DataFrame:
    """Count direct in-session transitions from ``url`` to a different ``next_url`` as ``cnt``."""
    views = requests.filter(is_page_view(asset_endings) & all_not_null("ip"))
    elapsed_us = F.unix_micros("event_time") - F.unix_micros("previous.event_time")
    is_same_session = (F.col("previous.ip") == F.col("ip")) & (
        elapsed_us <= gap_ms * 1000
    )
    return (
        with_previous_row(views.select("ip", "event_time", "url"))
        .filter(is_same_session & (F.col("previous.url") != F.col("url")))
        .groupBy(F.col("previous.url").alias("url"), F.col("url").alias("next_url"))
        .agg(F.count("*").alias("cnt"))
    )


def rank_next_pages(
    requests: DataFrame,
    *,
    n: int = TOP_PAGES,
    gap_ms: int = SESSION_GAP_MS,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> DataFrame:
    """Return each page's top ``n`` next pages and their share of its outgoing transitions."""
    transitions = materialize(
        count_page_transitions(requests, gap_ms=gap_ms, asset_endings=asset_endings)
    )
    return (
        top_n(transitions, ["url"], "next_url", n)
        .join(transitions.groupBy("url").agg(F.sum("cnt").alias("total")), "url")
        .withColumn("share", F.col("cnt") / F.col("total"))
        .drop("total")
    )


def score_pages(
    requests: DataFrame,
    *,
    gap_ms: int = SESSION_GAP_MS,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> DataFrame:
    """Compute each page's PageRank in the transition graph and its incoming transition count."""
    transitions = count_page_transitions(
        requests, gap_ms=gap_ms, asset_endings=asset_endings
    )
    return page_rank(transitions.toDF("source", "target", "weight")).toDF(
        "url", "score", "moves_in"
    )
