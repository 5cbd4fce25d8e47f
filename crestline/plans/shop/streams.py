"""Streaming jobs on typed shop events. Each resumes from the checkpoint in its output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions.predicates import (
    BUY,
    VIEW,
    is_item_action,
    is_item_view,
    all_not_null,
)
from crestline.functions.times import HOUR, event_ms
from crestline.operators.changes import UPDATE_BEFORE, change_feed, rankings_as_of
from crestline.operators.joins import LookupTable
from crestline.operators.lookback import count_lookback_events
from crestline.operators.ranking import RANK_KEY, top_per_window
from crestline.operators.windows import WINDOW_END, SlidingWindow, pane_totals
from crestline.plans.presets import ITEM_DELAY_MS, ITEM_WINDOW, TOP_ITEMS
from crestline.plans.shop.growing import IncrementalRanking
from crestline.plans.storage import choose_partition_period
from crestline.sources.folders import claim_output_folder
from crestline.sources.periods import PeriodTable
from crestline.sources.scratch import cached
from crestline.streaming.clock import LATEST, WATERMARK
from crestline.streaming.closing import WatermarkedWindowCounter
from crestline.streaming.deliveries import StagedDeliveries, build_delivery_job
from crestline.streaming.history import EventHistory
from crestline.streaming.job import StreamJob, for_each_batch
from crestline.streaming.sinks import BatchTable


def stream_closed_item_rankings(
    events: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    delay_ms: int = HOUR,
    n: int = TOP_ITEMS,
) -> StreamJob:
    """Append each window's item ranking to ``ranking`` when it closes. Intended for scheduled runs."""
    settings = {"window": window, "delay_ms": delay_ms, "n": n}
    folder = claim_output_folder(
        events.sparkSession, output, "closed item rankings", **settings
    )
    table = BatchTable(
        folder / "ranking",
        f"{WINDOW_END} bigint, row_num bigint, item_id bigint, cnt bigint, closed_after int",
    )

    def publish(runs: DataFrame, deliveries: StagedDeliveries) -> None:
        ranking = top_per_window(runs, "item_id", window, n)
        closed_ranking = deliveries.clock.with_first_to_reach(
            ranking, F.col(WINDOW_END), "closed_after"
        )
        table.append(closed_ranking, deliveries.number)

    counter = WatermarkedWindowCounter(events, folder, "item_id", window, delay_ms)
    return counter.job(is_item_view(), publish, table.read)


def stream_late_views(
    events: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    delay_ms: int = ITEM_DELAY_MS,
) -> StreamJob:
    """Append views that arrive too late for at least one window to ``late_views``."""
    settings = {"window": window, "delay_ms": delay_ms}
    folder = claim_output_folder(events.sparkSession, output, "late views", **settings)
    table = BatchTable(
        folder / "late_views",
        "delivery int, user_id bigint, item_id bigint, event_time_ms bigint, "
        "watermark_ms bigint, missed_windows int",
    )

    def summarize(batch: DataFrame) -> DataFrame:
        viewed_item_id = F.when(is_item_view(), F.col("item_id")).alias("item_id")
        return batch.select(
            "delivery", "user_id", viewed_item_id, event_ms().alias(LATEST)
        )

    def process_deliveries(deliveries: StagedDeliveries) -> None:
        event_time_ms = F.col(LATEST)
        missed_windows = window.missed(event_time_ms, F.col(WATERMARK)).cast("int")
        views = deliveries.clock.on_arrival(
            deliveries.rows.filter(all_not_null("item_id"))
        )
        views_with_lateness = views.withColumns(
            {"event_time_ms": event_time_ms, "missed_windows": missed_windows}
        )
        table.append(views_with_lateness.filter(missed_windows > 0), deliveries.number)

    return build_delivery_job(
        events, folder, summarize, process_deliveries, table.read, delay_ms
    )


def stream_rank_changes(
    events: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    n: int = TOP_ITEMS,
) -> StreamJob:
    """Append each delivery's item ranking inserts and updates to the ``changes`` feed.

    Also maintains the current ``ranking``. Changes are recorded per delivery, even when several
    deliveries are processed together.
    """
    folder = claim_output_folder(
        events.sparkSession, output, "rank changes", window=window, n=n
    )
    ranking = IncrementalRanking(folder, window)
    changes_table = BatchTable(
        folder / "changes",
        f"delivery int, {WINDOW_END} bigint, row_num bigint, op string, item_id bigint, cnt bigint",
    )

    def summarize(batch: DataFrame) -> DataFrame:
        return pane_totals(
            batch.filter(is_item_view()), ["item_id", "delivery"], window
        )

    def process_deliveries(deliveries: StagedDeliveries) -> None:
        previous_ranking, candidates = ranking.offers(
            deliveries.rows, deliveries.number, "delivery"
        )
        snapshots = rankings_as_of(candidates, "item_id", n, "delivery")
        snapshots = snapshots.unionByName(previous_ranking, allowMissingColumns=True)
        changes = change_feed(snapshots, RANK_KEY, "delivery", ["item_id", "cnt"])
        published_changes = changes_table.append(
            changes.filter(all_not_null("delivery")), deliveries.number
        )
        ranking.update(apply_rank_changes(published_changes), deliveries.number)

    return build_delivery_job(
        events, folder, summarize, process_deliveries, changes_table.read
    )


def apply_rank_changes(changes: DataFrame) -> DataFrame:
    """Reconstruct the ranking from a change feed.

    Counts only increase, so the latest entry for a rank is also its best (highest count, then
    lowest item ID), and the changes do not need to be ordered.
    """
    best_entry = F.min(F.struct((-F.col("cnt")).alias("shortfall"), "item_id"))
    return (
        changes.filter(F.col("op") != UPDATE_BEFORE)
        .groupBy(*RANK_KEY)
        .agg(
            best_entry["item_id"].alias("item_id"),
            (-best_entry["shortfall"]).alias("cnt"),
        )
    )


def stream_deduplicated_ranking(
    events: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    n: int = TOP_ITEMS,
) -> StreamJob:
    """Maintain ``ranking`` from views deduplicated by user, item and event time.

    Duplicates share an event time, so each view is only compared with views from the same hour.
    """
    folder = claim_output_folder(
        events.sparkSession, output, "distinct views", window=window, n=n
    )
    ranking = IncrementalRanking(folder, window)
    dedup_keys = ("user_id", "item_id", "event_time")
    history = EventHistory(
        folder / "seen", "user_id bigint, item_id bigint, event_time timestamp", HOUR, 0
    )

    def process_batch(views: DataFrame, batch_id: int) -> None:
        hours = history.periods_reached(views)
        previous_views = history.reaching(hours).filter(F.col("batch") < batch_id)
        is_duplicate = [
            views[key].eqNullSafe(previous_views[key]) for key in dedup_keys
        ]
        history.add(
            views.distinct().join(previous_views, is_duplicate, "left_anti"),
            batch_id,
            views.count(),
        )

        new_views = history.reaching(hours).filter(F.col("batch") == batch_id)
        panes = pane_totals(new_views, ["item_id", "batch"], window)
        _, candidates = ranking.offers(panes, batch_id, "batch")
        ranking.update(
            rankings_as_of(candidates, "item_id", n, "batch").drop("batch"), batch_id
        )

    views = events.filter(is_item_view()).select(*dedup_keys)
    return StreamJob(
        folder.spark, [for_each_batch(views, folder, process_batch)], ranking.table.read
    )


def stream_purchase_matches(
    events: DataFrame, output: str, *, lookback_ms: int = HOUR
) -> StreamJob:
    """Count the buyer's views of the item within ``lookback_ms`` before each purchase.

    Results are upserted into ``matches``. A view that arrives after its purchase updates the match.
    """
    folder = claim_output_folder(
        events.sparkSession, output, "purchase matches", lookback_ms=lookback_ms
    )
    join_keys = ["user_id", "item_id"]
    upsert_keys = [*join_keys, "buy_time_ms"]
    table = PeriodTable(
        folder / "matches",
        "user_id bigint, item_id bigint, buy_time_ms bigint, views bigint, last_view_ms bigint",
        F.col("buy_time_ms"),
        choose_partition_period(lookback_ms),
    )
    history = EventHistory(
        folder / "history",
        "user_id bigint, item_id bigint, behavior string, event_time timestamp",
        max(lookback_ms, HOUR),
        lookback_ms,
    )

    def process_batch(actions: DataFrame, batch_id: int) -> None:
        periods = history.periods_reached(actions)
        history.add(actions, batch_id, actions.count())
        stored_actions = history.reaching(periods).withColumn("time_ms", event_ms())
        purchases, views = (
            stored_actions.filter(F.col("behavior") == behavior)
            for behavior in (BUY, VIEW)
        )
        candidate_purchases = purchases.filter(history.is_in(event_ms(), periods))
        affected_purchases = _get_affected_purchases(
            candidate_purchases, actions, join_keys, batch_id
        )
        with cached(
            affected_purchases.select(*join_keys, "time_ms").distinct()
        ) as probes:
            view_counts = count_lookback_events(
                probes, views.select(*join_keys, "time_ms"), join_keys, lookback_ms
            )
            with cached(
                view_counts.toDF(*upsert_keys, "views", "last_view_ms")
            ) as matches:
                table.upsert(matches, upsert_keys, batch_id, table.periods_for(matches))

    is_relevant = is_item_action(VIEW, BUY) & all_not_null("user_id")
    actions = events.filter(is_relevant).select(*join_keys, "behavior", "event_time")
    return StreamJob(
        folder.spark, [for_each_batch(actions, folder, process_batch)], table.read
    )


def _get_affected_purchases(
    purchases: DataFrame, actions: DataFrame, join_keys: list[str], batch_id: int
) -> DataFrame:
    """Return the micro-batch's purchases, plus earlier ones matching ``actions`` on user and item.

    Few user-item pairs have a purchase, so the actions are filtered to those pairs before any are
    held in memory.
    """
    is_new = F.col("batch") == batch_id
    previous_purchases = purchases.filter(~is_new)
    purchase_lookup = LookupTable(previous_purchases.select(*join_keys).distinct())
    matched_keys = purchase_lookup.matching(
        actions.select(*join_keys), join_keys
    ).distinct()
    return purchases.filter(is_new).unionByName(
        previous_purchases.join(matched_keys, join_keys, "left_semi")
    )
