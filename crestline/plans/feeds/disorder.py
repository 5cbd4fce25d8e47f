"""Profile out-of-order arrival in a feed to choose the watermark delay for its streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.predicates import all_not_null
from crestline.functions.times import HOUR, MINUTE, SECOND, event_ms, floor_to
from crestline.operators.ordering import compute_range_boundaries, with_preceding_max
from crestline.operators.windows import SlidingWindow
from crestline.plans.presets import PAGE_WINDOW
from crestline.sources.feeds import Feed


def profile_disorder(
    lines: DataFrame,
    *,
    feed: Feed,
    window: SlidingWindow = PAGE_WINDOW,
    delays: Sequence[int] = (0, 5, 60, 3600),
) -> DataFrame:
    """Count late lines, and lines that miss some or all windows, per watermark delay in seconds.

    Assumes the worst case, in which the watermark advances after every line, in ``line_id`` order.
    """
    event_times = feed.events(lines).select("line_id", event_ms().alias("time_ms"))
    arrivals = with_preceding_max(
        event_times,
        "line_id",
        "time_ms",
        "latest_ms",
        compute_range_boundaries(lines, "line_id"),
    )
    metrics = F.array(*(_lateness_metrics(window, delay) for delay in delays))
    return arrivals.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))


def audit_clocks(events: DataFrame, *, tolerance_ms: int = HOUR) -> DataFrame:
    """Check each delivery for clock skew that would advance the watermark prematurely.

    ``bulk_end_ms`` is the end of the minute containing the delivery's 99th percentile event time.
    ``runaway_events`` counts events at least ``tolerance_ms`` past it, at minute granularity.
    """
    minute_counts = (
        events.filter(all_not_null("event_time"))
        .groupBy("delivery", floor_to(event_ms(), MINUTE).alias("minute"))
        .agg(F.count("*").alias("cnt"), F.max(event_ms()).alias("latest_ms"))
    )
    delivery_spec = Window.partitionBy("delivery")
    cumulative = F.sum("cnt").over(delivery_spec.orderBy("minute"))
    total = F.sum("cnt").over(delivery_spec)
    is_outlier = F.col("minute") >= F.col("bulk_end_ms") + tolerance_ms
    return (
        minute_counts.withColumn(
            "past_bulk", F.when(100 * cumulative >= 99 * total, F.col("minute"))
        )
        .withColumn("bulk_end_ms", F.min("past_bulk").over(delivery_spec) + MINUTE)
        .groupBy("delivery", "bulk_end_ms")
        .agg(
            F.max("latest_ms").alias("latest_ms"),
            F.sum("cnt").alias("timed_events"),
            F.sum(F.when(is_outlier, F.col("cnt")).otherwise(0)).alias(
                "runaway_events"
            ),
        )
    )


def _lateness_metrics(window: SlidingWindow, delay_seconds: int) -> Column:
    time_ms = F.col("time_ms")
    watermark_ms = F.col("latest_ms") - delay_seconds * SECOND
    misses_any_window = window.first_end(time_ms) <= watermark_ms
    misses_all_windows = window.last_end(time_ms) <= watermark_ms
    return F.struct(
        F.lit(delay_seconds).alias("delay_seconds"),
        F.count("*").alias("good_lines"),
        F.count_if(time_ms < watermark_ms).alias("late_lines"),
        F.count_if(misses_any_window & ~misses_all_windows).alias("partly_lost"),
        F.count_if(misses_all_windows).alias("wholly_lost"),
    )
