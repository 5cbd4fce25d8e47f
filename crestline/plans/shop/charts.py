"""Batch item rankings over stored shop events. Events are not deduplicated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions.predicates import (
    BEHAVIORS,
    is_item_action,
    is_item_view,
    all_not_null,
)
from crestline.functions.times import (
    DAY,
    FIRST_MONDAY,
    HOUR,
    WEEK,
    event_ms,
    floor_to,
    hour_of_day,
)
from crestline.operators.contenders import filter_top_n_candidates
from crestline.operators.ranking import top_keys, top_n, top_per_window
from crestline.operators.sketches import approximate_top_keys
from crestline.operators.windows import (
    WINDOW_END,
    FIRST_END,
    LAST_END,
    SlidingWindow,
    as_spans,
    count_runs,
    distinct_runs,
    pane_totals,
    sum_spans,
    with_previous_window,
)
from crestline.plans.presets import ITEM_WINDOW, TOP_ITEMS
from crestline.sources.folders import output_path
from crestline.sources.tables import write_table

# Length and origin of each calendar grain. Each grain is rolled up from the previous one.
_GRAINS = {"hour": (HOUR, 0), "day": (DAY, 0), "week": (WEEK, FIRST_MONDAY)}


def rank_items(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per window."""
    return top_keys(events.filter(is_item_view()), "item_id", window, n)


def rank_items_per_category(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW, n: int = TOP_ITEMS
) -> DataFrame:
    """Rank items within each category, using the ``category_id`` recorded on each view event."""
    views = events.filter(is_item_view() & all_not_null("category_id"))
    return top_keys(views, "item_id", window, n, by=["category_id"])


def rank_items_per_behavior(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW, n: int = TOP_ITEMS
) -> DataFrame:
    """Rank items separately by views, cart additions, favourites and purchases."""
    return top_keys(
        events.filter(is_item_action(*BEHAVIORS)), "item_id", window, n, by=["behavior"]
    )


def rank_categories(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed categories, each with its distinct viewed item count and top item."""
    categorized = events.filter(is_item_view() & all_not_null("category_id"))
    views = filter_top_n_candidates(categorized, "category_id", window, n)
    category_totals = distinct_runs(
        views, ["category_id"], window, "item_id", "distinct_items"
    )
    ranking = top_per_window(category_totals, "category_id", window, n)
    item_counts = count_runs(views, ["category_id", "item_id"], window)
    top_items = top_per_window(
        item_counts, "item_id", window, 1, by=["category_id"]
    ).select(
        WINDOW_END,
        "category_id",
        F.col("item_id").alias("lead_item_id"),
        F.col("cnt").alias("lead_cnt"),
    )
    return ranking.join(top_items.hint("merge"), [WINDOW_END, "category_id"]).select(
        *ranking.columns, "lead_item_id", "lead_cnt"
    )


def rank_items_by_viewers(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW, n: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by distinct viewers, so repeat views from reloads and bots do not affect ranks."""
    views = events.filter(is_item_view() & all_not_null("user_id"))
    candidates = filter_top_n_candidates(
        views, "item_id", window, n, score=F.count_distinct("user_id")
    )
    runs = distinct_runs(candidates, ["item_id"], window, "user_id", "viewers")
    ranking = top_per_window(runs, "item_id", window, n, score="viewers")
    return ranking.select(WINDOW_END, "row_num", "item_id", "viewers", "cnt")


def rank_rising_items(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW, n: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by their increase in views over the preceding non-overlapping window."""
    spans = as_spans(
        pane_totals(events.filter(is_item_view()), ["item_id"], window), window
    )
    gains = (
        sum_spans(with_previous_window(spans, window), ["item_id"], window)
        .withColumn("gain", F.col("cnt") - F.col("prev_cnt"))
        .filter(F.col("gain") > 0)
    )
    return top_per_window(gains, "item_id", window, n, score="gain")


def rank_items_with_decay(events: DataFrame, *, n: int = TOP_ITEMS) -> DataFrame:
    """Rank items after each hour with views, by trailing 24-hour views with a one-hour half-life.

    All scores decay at the same rate, so the order changes only when views enter or leave the
    window. Weights are therefore computed relative to midnight, as exact integers that double each
    hour, and the sum is then rescaled to the ranked hour (forward decay; Cormode et al., 2009).
    """
    window = SlidingWindow(DAY, HOUR)
    views = events.filter(is_item_view())
    next_midnight = floor_to(F.col(FIRST_END) - HOUR, DAY) + DAY
    weight = F.col("cnt") * F.pow(2, hour_of_day(F.col(FIRST_END) - HOUR)).cast(
        "bigint"
    )
    zero = F.lit(0).cast("bigint")
    same_day = (F.col(FIRST_END), next_midnight, weight, zero)
    next_day = (next_midnight + HOUR, F.col(LAST_END), zero, weight)
    segments = F.stack(F.lit(2), *same_day, *next_day).alias(
        FIRST_END, LAST_END, "today", "yesterday"
    )
    spans = (
        as_spans(pane_totals(views, ["item_id"], window), window)
        .select("item_id", segments)
        .filter(F.col(FIRST_END) <= F.col(LAST_END))
    )
    unscaled_scores = sum_spans(spans, ["item_id"], window).select(
        "item_id",
        FIRST_END,
        LAST_END,
        (F.col("today") + F.col("yesterday") / 2**24).alias("level"),
    )
    active_hours = views.select(
        window.first_end(event_ms()).alias(WINDOW_END)
    ).distinct()
    score = F.col("level") / F.pow(2, hour_of_day(F.col(WINDOW_END) - HOUR))
    return (
        top_per_window(unscaled_scores, "item_id", window, n, score="level")
        .join(active_hours, WINDOW_END, "left_semi")
        .select(
            F.col(WINDOW_END).alias("hour_end_ms"),
            "row_num",
            "item_id",
            score.alias("score"),
        )
    )


def estimate_top_items(
    events: DataFrame,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    n: int = TOP_ITEMS,
    error: float = 0.002,
) -> DataFrame:
    """Estimate the top items using sketches, accurate to ``error`` times the window's views."""
    ranking = approximate_top_keys(
        events.filter(is_item_view()), "item_id", window, n, error
    )
    return ranking.withColumnRenamed("total", "window_views")


def publish_period_charts(
    events: DataFrame, output: str, *, n: int = TOP_ITEMS
) -> DataFrame:
    """Write hourly, daily and weekly item rankings to ``charts``, partitioned by grain."""
    views = events.filter(is_item_view()).select(
        "item_id", event_ms().alias("period_start_ms"), F.lit(1).alias("cnt")
    )
    period_keys = ["grain", "period_start_ms"]
    totals = _roll_up_counts(views).withColumnRenamed("cnt", "period_views")
    # An inner join would push down a different filter to each grain, preventing shuffle reuse.
    rankings = top_n(_roll_up_counts(views, "item_id"), period_keys, "item_id", n).join(
        totals, period_keys, "left"
    )
    return write_table(rankings, output_path(rankings, output, "charts"), ["grain"])


def _roll_up_counts(counts: DataFrame, *keys: str) -> DataFrame:
    rollups = []
    for grain, (length_ms, origin_ms) in _GRAINS.items():
        start = floor_to(F.col("period_start_ms"), length_ms, origin_ms).alias(
            "period_start_ms"
        )
        counts = counts.groupBy(start, *keys).agg(F.sum("cnt").alias("cnt"))
        rollups.append(counts.withColumn("grain", F.lit(grain)))
    return reduce(DataFrame.unionByName, rollups)
