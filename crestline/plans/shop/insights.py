"""Item ranking analytics: rank changes, streaks, traffic concentration and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.predicates import (
    BEHAVIORS,
    BUY,
    CART,
    FAVORITE,
    VIEW,
    is_item_action,
    is_item_view,
    all_not_null,
)
from crestline.functions.times import DAY, event_ms, floor_to
from crestline.operators.changes import find_ranking_streaks
from crestline.operators.contenders import filter_top_n_candidates
from crestline.operators.joins import LookupTable
from crestline.operators.ordering import (
    compute_range_boundaries,
    repartition_by_range,
    with_full_rank,
    with_range,
)
from crestline.operators.ranking import top_n, top_per_window
from crestline.operators.shares import WINDOW_ROWS_PER_TASK, task_count
from crestline.operators.sketches import count_quantiles
from crestline.operators.windows import (
    WINDOW_END,
    SlidingWindow,
    count_runs,
    distinct_runs,
    explode_windows,
    pane_totals,
    window_counts,
)
from crestline.plans.presets import ITEM_WINDOW, TOP_ITEMS
from crestline.plans.shop.charts import rank_items
from crestline.sources.scratch import materialize


def rank_moves(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW, n: int = TOP_ITEMS
) -> DataFrame:
    """Classify the rank change of each item in the current or previous window's top ``n``."""
    ranking = materialize(rank_items(events, window=window, n=n).drop("cnt"))
    prev_ranking = ranking.select(
        (F.col(WINDOW_END) + window.slide_ms).alias(WINDOW_END),
        "item_id",
        F.col("row_num").alias("prev_row_num"),
    )
    # Items that dropped out have no count in the ranking, so recount views for all ranked items.
    ranked_items = LookupTable(ranking.select("item_id").distinct())
    views = ranked_items.join(events.filter(is_item_view()), ["item_id"], "left_semi")
    rank = F.col("row_num")
    prev_rank = F.col("prev_row_num")
    change_type = (
        F.when(prev_rank.isNull(), "new")
        .when(rank.isNull(), "out")
        .when(rank < prev_rank, "up")
        .when(rank > prev_rank, "down")
        .otherwise("same")
    )
    return (
        ranking.join(prev_ranking, [WINDOW_END, "item_id"], "full")
        .join(
            window_counts(views, ["item_id"], window), [WINDOW_END, "item_id"], "left"
        )
        .select(
            WINDOW_END,
            "item_id",
            rank,
            prev_rank,
            change_type.alias("move"),
            F.zeroifnull("cnt").alias("cnt"),
        )
    )


def top_spells(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW, n: int = TOP_ITEMS
) -> DataFrame:
    """Find each item's streaks of consecutive windows in the top ``n``."""
    return find_ranking_streaks(
        rank_items(events, window=window, n=n), "item_id", window
    )


def peak_windows(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """Return each viewed item's earliest peak window and its best rank across all windows.

    Pane totals are range-partitioned by item, and each task explodes, ranks and aggregates its own
    items. An item contributes at most one row per window to its task, regardless of its view count.
    """
    views = events.filter(is_item_view())
    panes = materialize(pane_totals(views, ["item_id"], window))
    num_tasks = task_count(
        events.sparkSession, panes.count() * window.overlap, WINDOW_ROWS_PER_TASK
    )
    boundaries = compute_range_boundaries(panes, "item_id", at_least=num_tasks)
    partitioned = repartition_by_range(
        with_range(panes, "item_id", boundaries), boundaries
    )
    runs = count_runs(partitioned, ["item_id", "range"], window, totalled=True)
    ranks = with_full_rank(
        explode_windows(runs, window),
        [WINDOW_END],
        "item_id",
        boundaries,
        in_place=True,
    )
    # Find the earliest window and best rank for each item and view count.
    stats_by_count = (
        ranks.groupBy("item_id", "range", "cnt")
        .agg(
            F.min(WINDOW_END).alias("peak_end_ms"), F.min("row_num").alias("best_rank")
        )
        .withColumn("best_rank", F.min("best_rank").over(Window.partitionBy("item_id")))
    )
    peaks = top_n(stats_by_count, ["item_id"], "peak_end_ms", 1).select(
        "item_id", F.col("cnt").alias("peak_cnt"), "peak_end_ms", "best_rank"
    )
    return (
        views.groupBy("item_id").agg(F.count("*").alias("views")).join(peaks, "item_id")
    )


def shop_traffic(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW, n: int = TOP_ITEMS
) -> DataFrame:
    """Compute views, exact distinct viewers and items, and the top ``n`` view share per window."""
    views = events.filter(is_item_view())
    viewer_counts = distinct_runs(
        views, [], window, "user_id", "viewers", views=F.count("*")
    )
    item_counts = distinct_runs(views, [], window, "item_id", "distinct_items")
    top_n_views = (
        rank_items(events, window=window, n=n)
        .groupBy(WINDOW_END)
        .agg(F.sum("cnt").alias("listed"))
    )
    top_share = (F.col("listed") / F.col("views")).alias("top_share")
    return (
        explode_windows(viewer_counts, window)
        .join(explode_windows(item_counts, window), WINDOW_END)
        .join(top_n_views, WINDOW_END)
        .select(WINDOW_END, "views", "viewers", "distinct_items", top_share)
    )


def chart_conversion(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed items with cart, favourite and purchase counts and conversion rate."""
    behaviors = {"cnt": VIEW, "carts": CART, "favs": FAVORITE, "buys": BUY}
    counts = {
        name: F.count_if(F.col("behavior") == behavior)
        for name, behavior in behaviors.items()
    }
    actions = events.filter(is_item_action(*BEHAVIORS))
    candidates = filter_top_n_candidates(
        actions, "item_id", window, n, score=counts["cnt"]
    )
    runs = count_runs(candidates, ["item_id"], window, **counts).filter(
        F.col("cnt") > 0
    )
    ranking = top_per_window(runs, "item_id", window, n)
    return ranking.withColumn("buy_rate", F.col("buys") / F.col("cnt"))


def also_viewed(events: DataFrame, *, n: int = TOP_ITEMS) -> DataFrame:
    """Rank co-viewed items by shared viewers for each UTC day's most viewed items.

    A user's viewed items are paired only with the day's top ``n`` items, avoiding a full self-join.
    """
    views = events.filter(is_item_view()).withColumn(
        "day_start_ms", floor_to(event_ms(), DAY)
    )
    day_item_keys = ["day_start_ms", "item_id"]
    top_items = top_n(
        views.groupBy(*day_item_keys).count(), ["day_start_ms"], "item_id", n, "count"
    )
    user_views = views.filter(all_not_null("user_id")).select(*day_item_keys, "user_id")
    top_item_viewers = (
        LookupTable(top_items.select(*day_item_keys))
        .join(user_views, day_item_keys, "left_semi")
        .distinct()
    )
    other_views = user_views.withColumnRenamed("item_id", "other_item_id").distinct()
    co_view_counts = (
        LookupTable(top_item_viewers)
        .join(other_views, ["day_start_ms", "user_id"])
        .filter(F.col("item_id") != F.col("other_item_id"))
        .groupBy(*day_item_keys, "other_item_id")
        .agg(F.count("*").alias("shared_viewers"))
    )
    return top_n(
        co_view_counts, day_item_keys, "other_item_id", n, score="shared_viewers"
    )


def view_count_quantiles(
    events: DataFrame, *, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """Estimate the p50, p90 and p99 of views per item in each window."""
    runs = count_runs(events.filter(is_item_view()), ["item_id"], window)
    quantiles = count_quantiles(runs, window, {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return quantiles.withColumnRenamed("keys", "distinct_items")
