"""Batch jobs that update stored item counts and rankings with late-arriving views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.predicates import is_item_view
from crestline.functions.times import event_ms, floor_to, count_steps
from crestline.operators.joins import LookupTable
from crestline.operators.ranking import RANK_KEY, top_per_window
from crestline.operators.shares import task_count
from crestline.operators.windows import (
    WINDOW_END,
    FIRST_END,
    LAST_END,
    SlidingWindow,
    as_spans,
    count_runs,
    explode_windows,
    pane_totals,
    spans_after,
    spans_until,
    sum_spans,
)
from crestline.plans.presets import ITEM_DELAY_MS, ITEM_WINDOW, TOP_ITEMS
from crestline.plans.shop.charts import rank_items
from crestline.plans.storage import open_ranking_table, open_window_table, write_events
from crestline.sources.folders import Notebook, claim_output_folder
from crestline.sources.periods import PERIOD
from crestline.sources.register import DeliveryRegistry
from crestline.sources.scratch import materialize
from crestline.sources.tables import read_stored, write_table

_DELTA_SCHEMA = (
    f"delivery int, item_id bigint, {FIRST_END} bigint, {LAST_END} bigint, cnt bigint"
)

COUNTS_PER_TASK = 500_000


def extract_item_views(events: DataFrame, output: str) -> DataFrame:
    """Write item views to ``item_views``, partitioned by UTC date, for downstream item jobs."""
    views = events.filter(is_item_view()).select(
        "user_id", "item_id", "category_id", event_ms().alias("event_time_ms")
    )
    return write_events(views, output, "item_views")


def merge_item_counts(
    events: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    fold_after: int = 4,
) -> DataFrame:
    """Merge each new delivery into the stored item window counts and return the updated counts.

    A delivery's counts are appended to ``deltas``, so a late view adds only a row or two and causes
    no rewrite. Once ``fold_after`` deliveries are pending, they are compacted into the affected
    partitions of ``counts`` with one upsert. Pending deltas are merged on read. The job is
    idempotent and independent of delivery order, and a restart completes an interrupted merge.
    """
    folder = claim_output_folder(
        events.sparkSession, output, "merged item counts", window=window
    )
    schema = "item_id bigint, cnt bigint, first_delivery int, last_delivery int"
    table = open_window_table(folder / "counts", schema, window)
    deltas_folder = folder / "deltas"
    views = events.filter(is_item_view()).select("delivery", "item_id", "event_time")
    with DeliveryRegistry(folder / "_deliveries").taking_in(views) as ingestion:
        ingestion.store(
            count_runs(views, ["delivery", "item_id"], window), deltas_folder
        )

    def read_deltas(delivery_ids: list[int]) -> DataFrame:
        runs = read_stored(folder.spark, _DELTA_SCHEMA, deltas_folder.path)
        return runs.filter(F.col("delivery").isin(delivery_ids))

    def merge_deltas(stored_counts: DataFrame, runs: DataFrame) -> DataFrame:
        return _upsert_counts(stored_counts, runs, window, table.period_ms)

    def apply_compaction(compaction: dict) -> None:
        if compaction["version"] not in table.merged_versions():
            runs = read_deltas(compaction["deliveries"])
            periods = table.periods_for(
                runs.select(_explode_periods(table.period_ms).alias(WINDOW_END))
            )
            table.merge(runs, merge_deltas, compaction["version"], periods)

    compaction_store = Notebook(folder / "_folds")
    apply_compaction(
        last_compaction := compaction_store.read()
        or {"version": 0, "deliveries": [], "before": []}
    )
    compacted = last_compaction["before"] + last_compaction["deliveries"]
    pending = sorted(set(deltas_folder.numbers("delivery")).difference(compacted))
    if len(pending) < fold_after:
        return (
            merge_deltas(table.read(), read_deltas(pending))
            if pending
            else table.read()
        )
    compaction_store.write(
        compaction := {
            "version": last_compaction["version"] + 1,
            "deliveries": pending,
            "before": compacted,
        }
    )
    apply_compaction(compaction)
    return table.read()


def rank_items_on_time(
    events: DataFrame,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    delay_ms: int = ITEM_DELAY_MS,
    n: int = TOP_ITEMS,
) -> DataFrame:
    """Reproduce the streaming ranking, excluding views from windows closed by earlier deliveries."""
    # This unpartitioned window sorts only one row per delivery.
    preceding_deliveries = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        events.groupBy("delivery")
        .agg(F.max(event_ms()).alias("latest"))
        .select(
            "delivery",
            (F.max("latest").over(preceding_deliveries) - delay_ms).alias("watermark"),
        )
    )
    panes = pane_totals(events.filter(is_item_view()), ["item_id", "delivery"], window)
    spans = as_spans(LookupTable(watermarks).join(panes, ["delivery"]), window)
    on_time_spans = spans_after(spans, window, F.col("watermark")).drop(
        "delivery", "watermark"
    )
    return top_per_window(
        sum_spans(on_time_spans, ["item_id"], window), "item_id", window, n
    )


def restate_item_ranking(
    events: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    delay_ms: int = ITEM_DELAY_MS,
    n: int = TOP_ITEMS,
) -> DataFrame:
    """Restate the ``ranking`` table from all views, including late ones, and return changed rows.

    If nothing has been published yet, the on-time ranking is published first. Each restatement's
    changes are stored under ``corrections``.
    """
    settings = {"window": window, "delay_ms": delay_ms, "n": n}
    folder = claim_output_folder(
        events.sparkSession, output, "restated ranking", **settings
    )
    table = open_ranking_table(folder / "ranking", "item_id bigint", window)
    table.finish_merge()
    if not table.merged_versions():
        on_time_ranking = materialize(
            rank_items_on_time(events, window=window, delay_ms=delay_ms, n=n)
        )
        table.upsert(on_time_ranking, RANK_KEY, 0, table.periods_for(on_time_ranking))
    version = table.merged_versions()[-1] + 1

    corrected = rank_items(events, window=window, n=n)
    published = table.read().toDF(*RANK_KEY, "published_item_id", "published_cnt")
    same_item = F.col("item_id").eqNullSafe(F.col("published_item_id"))
    same_count = F.col("cnt").eqNullSafe(F.col("published_cnt"))
    changed_rows = corrected.join(published, list(RANK_KEY), "left").filter(
        ~(same_item & same_count)
    )
    corrections = write_table(
        changed_rows, (folder / "corrections" / f"version={version}").path
    )
    updates = corrections.select(*corrected.columns)
    table.upsert(updates, RANK_KEY, version, table.periods_for(updates))
    return corrections


def _explode_periods(period_ms: int) -> Column:
    """Explode a span into the start time of each partition period in which it has windows."""
    return F.explode(
        F.sequence(floor_to(F.col(FIRST_END), period_ms), LAST_END, F.lit(period_ms))
    )


def _upsert_counts(
    stored_counts: DataFrame, runs: DataFrame, window: SlidingWindow, period_ms: int
) -> DataFrame:
    """Upsert per-delivery counts into the stored counts, keyed by window and item.

    Runs are exploded only after the shuffle, in the task that sums them. Range partitioning by
    period and item keeps the number of files per task low. The task count scales with the number
    of rows, so task size stays bounded.
    """
    delivery = F.col("delivery")
    window_end = F.col(WINDOW_END)
    period = F.col(PERIOD)
    new_spans = runs.withColumns(
        {"first_delivery": delivery, "last_delivery": delivery}
    ).drop("delivery")
    spans = (
        stored_counts.withColumns({FIRST_END: window_end, LAST_END: window_end})
        .drop(WINDOW_END)
        .unionByName(new_spans)
    )
    num_rows = spans.agg(
        F.sum(count_steps(F.col(LAST_END) - F.col(FIRST_END), window.slide_ms) + 1)
    ).first()[0]
    num_tasks = task_count(spans.sparkSession, num_rows or 0, COUNTS_PER_TASK)

    start_clipped_spans = spans_after(
        spans.withColumn(PERIOD, _explode_periods(period_ms)), window, period - 1
    )
    clipped_spans = spans_until(start_clipped_spans, window, period + (period_ms - 1))
    return (
        explode_windows(
            clipped_spans.repartitionByRange(num_tasks, PERIOD, "item_id"), window
        )
        .groupBy(PERIOD, WINDOW_END, "item_id")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
        )
        .drop(PERIOD)
    )
