"""Streaming jobs over parsed requests. Output tables are updated when late requests arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions.predicates import is_page_view, all_not_null
from crestline.functions.times import event_ms
from crestline.functions.urls import ASSET_ENDINGS
from crestline.operators.ranking import RANK_KEY, top_keys
from crestline.operators.sketches import frequent_keys, summarize_panes
from crestline.operators.windows import (
    WINDOW_END,
    FIRST_END,
    LAST_END,
    SlidingWindow,
    as_spans,
    explode_windows,
    pane_totals,
    spans_after,
    spans_until,
    sum_spans,
    with_previous_window,
)
from crestline.plans.presets import PAGE_DELAY_MS, PAGE_WINDOW, TOP_PAGES
from crestline.plans.storage import open_window_table
from crestline.sources.folders import claim_output_folder
from crestline.sources.periods import PeriodTable, collect_periods
from crestline.streaming.clock import LATEST, WATERMARK
from crestline.streaming.deliveries import StagedDeliveries, build_delivery_job
from crestline.streaming.history import EventHistory
from crestline.streaming.job import StreamJob, for_each_batch

_URL_PANE_SCHEMA = "url string, event_time timestamp, cnt bigint"


def stream_page_leaderboard(
    requests: DataFrame,
    output: str,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    delay_ms: int = PAGE_DELAY_MS,
    n: int = TOP_PAGES,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> StreamJob:
    """Upsert page rankings into ``board`` as requests arrive; ``is_open`` marks provisional rows."""
    settings = {
        "window": window,
        "delay_ms": delay_ms,
        "n": n,
        "asset_endings": asset_endings,
    }
    folder = claim_output_folder(
        requests.sparkSession, output, "page leaderboard", **settings
    )
    columns = "row_num bigint, url string, cnt bigint, is_open boolean"
    leaderboard = open_window_table(folder / "board", columns, window)
    history = EventHistory(
        folder / "history", _URL_PANE_SCHEMA, leaderboard.period_ms, window.size_ms
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        with_page_urls = batch_df.withColumn(
            "url", F.when(is_page_view(asset_endings), F.col("url"))
        )
        aggregations = {"cnt": F.count("url"), LATEST: F.max(event_ms())}
        return pane_totals(with_page_urls, ["delivery", "url"], window, **aggregations)

    def process_deliveries(deliveries: StagedDeliveries) -> None:
        clock = deliveries.clock
        panes = deliveries.rows.filter(all_not_null("url")).select(
            "url", "event_time", "cnt"
        )
        periods = set(history.periods_reached(panes))
        if clock.initial is not None:
            # Previously open windows may close now, even if they received no new views.
            periods.update(leaderboard.periods_after(clock.initial))
        history.add(panes, deliveries.number)
        ranking = top_keys(history.reaching(periods), "url", window, n, weight="cnt")
        updates = ranking.withColumn("is_open", F.col(WINDOW_END) > clock.now())
        leaderboard.upsert(updates, RANK_KEY, deliveries.number, periods)

    return build_delivery_job(
        requests,
        folder,
        aggregate_batch,
        process_deliveries,
        leaderboard.read,
        delay_ms,
    )


def stream_lateness_losses(
    requests: DataFrame,
    output: str,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    delay_ms: int = PAGE_DELAY_MS,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> StreamJob:
    """Maintain counts in ``losses`` of page views that arrived after their window closed."""
    settings = {"window": window, "delay_ms": delay_ms, "asset_endings": asset_endings}
    folder = claim_output_folder(
        requests.sparkSession, output, "lateness losses", **settings
    )
    columns = "counted bigint, dropped bigint, loss_share double"
    losses_table = open_window_table(folder / "losses", columns, window)
    history = EventHistory(
        folder / "history",
        "watermark_ms bigint, event_time timestamp, cnt bigint",
        losses_table.period_ms,
        window.size_ms,
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        aggregations = {
            "cnt": F.count_if(is_page_view(asset_endings)),
            LATEST: F.max(event_ms()),
        }
        return pane_totals(batch_df, ["delivery"], window, **aggregations)

    def process_deliveries(deliveries: StagedDeliveries) -> None:
        panes = deliveries.clock.on_arrival(deliveries.rows.filter(F.col("cnt") > 0))
        periods = history.periods_reached(panes)
        history.add(panes.select(WATERMARK, "event_time", "cnt"), deliveries.number)
        losses_table.replace(
            _count_dropped_per_window(history.reaching(periods), window), periods
        )

    return build_delivery_job(
        requests,
        folder,
        aggregate_batch,
        process_deliveries,
        losses_table.read,
        delay_ms,
    )


def stream_spike_alerts(
    requests: DataFrame,
    output: str,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    min_views: int = 5,
    growth: float = 3,
    asset_endings: Sequence[str] = ASSET_ENDINGS,
) -> StreamJob:
    """Maintain the ``alerts`` table with the first window of each spike in a page's views.

    A page is spiking when it has at least ``min_views`` views and at least ``growth`` times its
    count one window length earlier. Late requests can add, move or retract an alert.
    """
    window.require_whole_slides()
    settings = {
        "min_views": min_views,
        "growth": growth,
        "asset_endings": asset_endings,
    }
    folder = claim_output_folder(
        requests.sparkSession, output, "spike alerts", window=window, **settings
    )
    alerts_table = open_window_table(
        folder / "alerts", "url string, cnt bigint, prev_cnt bigint", window
    )
    lookback_ms = 2 * window.size_ms + window.slide_ms
    history = EventHistory(
        folder / "history", _URL_PANE_SCHEMA, alerts_table.period_ms, lookback_ms
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        periods = history.periods_reached(batch_df)
        history.add(pane_totals(batch_df, ["url"], window), batch_id)
        panes = history.reaching(periods).drop("batch")
        alerts_table.replace(
            _detect_spike_starts(panes, window, min_views, growth), periods
        )

    def read_alerts() -> DataFrame:
        return alerts_table.read().select("url", WINDOW_END, "cnt", "prev_cnt")

    views = requests.filter(is_page_view(asset_endings)).select("event_time", "url")
    return StreamJob(
        folder.spark, [for_each_batch(views, folder, process_batch)], read_alerts
    )


def stream_frequent_urls(
    requests: DataFrame,
    output: str,
    *,
    window: SlidingWindow = PAGE_WINDOW,
    share: float = 0.05,
    error: float = 0.01,
) -> StreamJob:
    """Track URLs with at least ``share`` of a window's requests, within ``error``, in ``frequent``.

    The only state is the ``summaries`` table: at most ``1 / error`` URLs and a total per pane.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and smaller than the share")
    settings = {"window": window, "share": share, "error": error}
    folder = claim_output_folder(
        requests.sparkSession, output, "frequent URLs", **settings
    )
    columns = "url string, est_cnt bigint, window_requests bigint"
    frequent_table = open_window_table(folder / "frequent", columns, window)
    period_ms = frequent_table.period_ms
    summaries_table = PeriodTable(
        folder / "summaries", _URL_PANE_SCHEMA, event_ms(), period_ms
    )

    def merge_summaries(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return summarize_panes(updates.unionByName(existing), "url", error)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_totals = batch_df.withColumn("url", F.explode(F.array("url", F.lit(None))))
        periods = collect_periods(
            batch_df, period_ms, event_ms(), event_ms() + window.size_ms
        )
        summaries_table.merge(
            pane_totals(with_totals, ["url"], window),
            merge_summaries,
            batch_id,
            periods,
        )
        panes = summaries_table.read(
            {*periods, *(period - period_ms for period in periods)}
        )
        frequent_urls = frequent_keys(panes, "url", window, share - error)
        frequent_table.replace(
            frequent_urls.withColumnRenamed("total", "window_requests"), periods
        )

    valid_requests = requests.filter(all_not_null("url", "event_time")).select(
        "event_time", "url"
    )
    return StreamJob(
        folder.spark,
        [for_each_batch(valid_requests, folder, process_batch)],
        frequent_table.read,
    )


def _count_dropped_per_window(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    spans = as_spans(panes, window)
    watermark = F.col("watermark_ms")
    on_time = spans_after(spans, window, watermark).select(
        FIRST_END, LAST_END, "cnt", F.lit(0)
    )
    late = spans_until(spans, window, watermark).select(
        FIRST_END, LAST_END, F.lit(0), "cnt"
    )
    span_counts = sum_spans(
        on_time.union(late).toDF(FIRST_END, LAST_END, "counted", "dropped"), [], window
    )
    loss_share = F.col("dropped") / (F.col("dropped") + F.col("counted"))
    return explode_windows(
        span_counts.filter("dropped > 0").withColumn("loss_share", loss_share), window
    )


def _detect_spike_starts(
    panes: DataFrame, window: SlidingWindow, min_views: int, growth: float
) -> DataFrame:
    span_counts = sum_spans(
        with_previous_window(as_spans(panes, window), window), ["url"], window
    )
    is_spike = (F.col("cnt") >= min_views) & (
        F.col("cnt") >= growth * F.col("prev_cnt")
    )
    spikes = span_counts.filter(is_spike)
    continuation_keys = spikes.select(
        "url", (F.col(LAST_END) + window.slide_ms).alias(FIRST_END)
    )
    spike_starts = spikes.join(
        continuation_keys.hint("merge"), ["url", FIRST_END], "left_anti"
    )
    return spike_starts.select(
        F.col(FIRST_END).alias(WINDOW_END), "url", "cnt", "prev_cnt"
    )
