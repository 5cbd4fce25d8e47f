"""Personalized item recommendations based on each user's category affinity.

The probability that a user views an item next is modelled as the probability that they pick its
category, times the item's share of that category's views. The category probability is estimated
from the user's history and smoothed towards the global distribution.

Item order is the same for all users within a category, and also across the categories a user has
never visited. Scoring only the top items of a few ranked *scopes* (the ``shelf`` column) therefore
gives exact results: one scope per visited category, plus a global one. This avoids a cross join of
users with the full catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions.predicates import is_item_view, all_not_null
from crestline.operators.joins import LookupTable
from crestline.operators.ordering import compute_range_boundaries, with_full_rank
from crestline.operators.ranking import top_n
from crestline.plans.models.outcome import ModelResult, write_model_result
from crestline.plans.presets import TOP_ITEMS
from crestline.sources.folders import output_path
from crestline.sources.scratch import materialize
from crestline.sources.tables import write_table

# Sentinel ID for the global scope. Category IDs are 32-bit, so none can collide with it.
WHOLE_SHOP = 2**32

# Smoothing strength: the global prior has the weight of this many of the user's own views.
PRIOR_VIEWS = 4.0

# Ranks per page. Nearly all users need only the first page of each scope.
PAGE_PLACES = 200

_USER_ITEM_KEY = ["user_id", "item_id"]


def recommend_items(
    events: DataFrame, output: str, *, cutoff_ms: int, n: int = TOP_ITEMS
) -> ModelResult:
    """Recommend each user's top ``n`` items among those they had not viewed before the cutoff.

    The model is saved as the ``model/shelves`` and ``model/tastes`` tables. The report counts the
    users who later viewed a recommended item, and gives the same count for a popularity baseline
    of the most viewed unseen items.
    """
    model_path = output_path(events, output, "model")
    views = events.filter(is_item_view())
    is_train = F.col("event_time") < F.timestamp_millis(F.lit(cutoff_ms))
    items = materialize(_items(views.filter(is_train)))
    interactions = materialize(
        views.filter(is_train & all_not_null("user_id"))
        .groupBy(*_USER_ITEM_KEY)
        .count()
    )
    scope_views = LookupTable(
        _explode_scopes(items).groupBy("shelf").agg(F.sum("cnt").alias("shelf_views"))
    )
    rankings = write_table(
        _rank_items_by_scope(items, scope_views), f"{model_path}/shelves"
    )
    affinities = write_table(
        _compute_user_affinities(interactions, items, scope_views),
        f"{model_path}/tastes",
    )

    def evaluate(recommendations: DataFrame) -> DataFrame:
        baseline = _recommend_top_unseen(
            affinities.filter(F.col("shelf") == WHOLE_SHOP), rankings, interactions, n
        )
        return _count_hits(recommendations, baseline, views.filter(~is_train))

    return write_model_result(
        _recommend_top_unseen(affinities, rankings, interactions, n), evaluate, output
    )


def _items(views: DataFrame) -> DataFrame:
    """Return each item's view count (``cnt``) and the category in which it was viewed most."""
    top_category = F.max_by(
        "category_id", F.struct(all_not_null("category_id"), "count", "category_id")
    )
    return (
        views.groupBy("item_id", "category_id")
        .count()
        .groupBy("item_id")
        .agg(F.sum("count").alias("cnt"), top_category.alias("category_id"))
    )


def _explode_scopes(rows: DataFrame) -> DataFrame:
    """Emit each row once for the global scope and once for its category, if it has one."""
    scopes = F.explode(F.array(F.lit(WHOLE_SHOP), F.col("category_id")))
    return (
        rows.withColumn("shelf", scopes)
        .filter(all_not_null("shelf"))
        .drop("category_id")
    )


def _rank_items_by_scope(items: DataFrame, scope_views: LookupTable) -> DataFrame:
    """Compute each item's rank (``place``) and ``share`` of views within each of its scopes."""
    ranked = with_full_rank(
        _explode_scopes(items),
        ["shelf"],
        "item_id",
        compute_range_boundaries(items, "item_id"),
    )
    view_share = F.col("cnt") / F.col("shelf_views")
    return scope_views.join(ranked, ["shelf"]).select(
        "shelf", F.col("row_num").alias("place"), "item_id", view_share.alias("share")
    )


def _compute_user_affinities(
    interactions: DataFrame, items: DataFrame, scope_views: LookupTable
) -> DataFrame:
    """Compute the selection probability (``weight``) and seen item count per user and scope."""
    categorized = LookupTable(items.select("item_id", "category_id")).join(
        interactions, ["item_id"]
    )
    user_scope_counts = materialize(
        _explode_scopes(categorized)
        .groupBy("user_id", "shelf")
        .agg(F.sum("count").alias("views"), F.count("*").alias("seen_items"))
    )
    is_global = F.col("shelf") == WHOLE_SHOP
    user_totals = user_scope_counts.filter(is_global).select(
        "user_id", F.col("views").alias("all_views")
    )
    global_views = scope_views.table.agg(F.max("shelf_views")).scalar()
    observed_views = F.when(is_global, 0).otherwise(F.col("views"))
    prior = PRIOR_VIEWS * F.col("shelf_views") / global_views
    weight = (observed_views + prior) / (F.col("all_views") + PRIOR_VIEWS)
    return scope_views.join(
        user_scope_counts.join(user_totals, "user_id"), ["shelf"]
    ).select("user_id", "shelf", weight.alias("weight"), "seen_items")


def _recommend_top_unseen(
    affinities: DataFrame, rankings: DataFrame, interactions: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` unseen items, scoring each scope only as deep as needed."""
    max_rank = F.col("seen_items") + n
    page_size = F.lit(PAGE_PLACES)
    ranks = F.explode(
        F.sequence("start", F.least(F.col("start") + page_size - 1, max_rank))
    )
    first_pages = affinities.withColumn("start", F.lit(1))
    # A bot may have viewed most of the catalogue, so repartition the later pages to avoid skew.
    later_pages = (
        affinities.filter(max_rank > page_size)
        .withColumn("start", F.explode(F.sequence(page_size + 1, max_rank, page_size)))
        .repartition("user_id", "shelf", "start")
    )
    join_keys = ["shelf", "place"]
    first_page_lookup = LookupTable(rankings.filter(F.col("place") <= page_size))
    scores = (
        first_page_lookup.join(first_pages.withColumn("place", ranks), join_keys)
        .unionByName(
            later_pages.withColumn("place", ranks).join(
                rankings.hint("merge"), join_keys
            )
        )
        .join(interactions, _USER_ITEM_KEY, "left_anti")
        .groupBy(*_USER_ITEM_KEY)
        .agg(F.max(F.col("weight") * F.col("share")).alias("score"))
    )
    return top_n(scores, ["user_id"], "item_id", n, score="score")


def _count_hits(
    recommendations: DataFrame, baseline: DataFrame, test_views: DataFrame
) -> DataFrame:
    combined = recommendations.select(
        *_USER_ITEM_KEY, F.lit(True).alias("is_personal")
    ).union(baseline.select(*_USER_ITEM_KEY, F.lit(False)))
    viewed = test_views.select(*_USER_ITEM_KEY, F.lit(True).alias("viewed")).distinct()
    return (
        combined.join(viewed, _USER_ITEM_KEY, "left")
        .groupBy("user_id")
        .agg(
            F.bool_or(F.col("viewed") & F.col("is_personal")).alias("hit"),
            F.bool_or(F.col("viewed") & ~F.col("is_personal")).alias("baseline_hit"),
        )
        .agg(
            F.count("*").alias("users"),
            F.count_if("hit").alias("hits"),
            F.count_if("baseline_hit").alias("baseline_hits"),
        )
    )
