"""Batch and streaming jobs that build item counts, rankings and reports from raw behaviour logs.

Malformed lines are skipped unless ``strict`` is set. In streaming jobs, every valid line advances
the watermark, and a late view is counted only in those of its windows that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crestline.functions.predicates import VIEW, is_item_view
from crestline.operators.ranking import prefilter_top_counts, top_per_window
from crestline.operators.shares import task_count
from crestline.operators.sql import rank_counts_sql, rank_events_sql, rank_runs_sql
from crestline.operators.windows import (
    WINDOW_END,
    SlidingWindow,
    count_runs,
    explode_windows,
    window_counts,
)
from crestline.plans.presets import (
    ITEM_DELAY_MS,
    ITEM_REPORT_LAYOUT,
    ITEM_WINDOW,
    TOP_ITEMS,
)
from crestline.plans.storage import (
    publish_ranking,
    publish_reports,
    open_ranking_table,
    write_window_rows,
)
from crestline.sources.feeds import BehaviorFeed
from crestline.sources.folders import Location, claim_output_folder
from crestline.sources.tables import stream_folder
from crestline.streaming.closing import WatermarkedWindowCounter
from crestline.streaming.deliveries import StagedDeliveries
from crestline.streaming.job import StreamJob, for_each_batch
from crestline.streaming.sinks import BatchTable, RankingSink, ReportSink

EVENTS_VIEW = "shop_events"
COUNTS_VIEW = "item_window_counts"
LIVE_EVENTS_VIEW = "live_shop_events"
LIVE_COUNTS_VIEW = "live_item_window_counts"

VIEW_COLUMNS = (
    "user_id",
    "item_id",
    "category_id",
    "behavior",
    "event_time",
    "delivery",
)
COUNTS_SCHEMA = f"{WINDOW_END} bigint, item_id bigint, cnt bigint"

_IS_VIEW_SQL = f"behavior = '{VIEW}'"

_LINES_PER_TASK = 500_000


def report_items(
    lines: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    n: int = TOP_ITEMS,
    strict: bool = False,
    echo: bool = False,
) -> DataFrame:
    """Write a text report of each window's most viewed items to ``text``."""
    views = BehaviorFeed().events(lines, strict).filter(is_item_view())
    # Use a single pass: parsing twice would cost more than prefiltering top-N candidates saves.
    ranking = top_per_window(
        count_runs(views, ["item_id"], window), "item_id", window, n
    )
    return publish_reports(ranking, ITEM_REPORT_LAYOUT, output, echo)


def item_ranking_sql(window: SlidingWindow = ITEM_WINDOW, n: int = TOP_ITEMS) -> str:
    """Build the SQL query that ranks items in the ``shop_events`` view."""
    return rank_events_sql(EVENTS_VIEW, "item_id", window, n, _IS_VIEW_SQL)


def rank_items_with_sql(
    lines: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    n: int = TOP_ITEMS,
    strict: bool = False,
    echo: bool = False,
) -> DataFrame:
    """Parse lines into the ``shop_events`` temp view and write the item ranking to ``ranking``."""
    BehaviorFeed().events(lines, strict).select(*VIEW_COLUMNS).createOrReplaceTempView(
        EVENTS_VIEW
    )
    return publish_ranking(
        lines.sparkSession.sql(item_ranking_sql(window, n)), output, echo
    )


def publish_item_counts(
    lines: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Write view counts per item and window to ``counts``.

    The result is also registered as the ``item_window_counts`` temp view.
    """
    views = BehaviorFeed().events(lines, strict).filter(is_item_view())
    num_tasks = task_count(lines.sparkSession, lines.count(), _LINES_PER_TASK)
    counts = write_window_rows(
        window_counts(views, ["item_id"], window, num_tasks), output, "counts"
    )
    counts.createOrReplaceTempView(COUNTS_VIEW)
    return counts


def rank_published_counts(spark: SparkSession, n: int = TOP_ITEMS) -> DataFrame:
    """Rank items from the view registered by ``publish_item_counts``, without reparsing the logs."""
    counts = prefilter_top_counts(spark.table(COUNTS_VIEW), "item_id", n)
    return spark.sql(rank_counts_sql("{counts}", "item_id", n), counts=counts)


def stream_item_reports(
    lines: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    delay_ms: int = ITEM_DELAY_MS,
    n: int = TOP_ITEMS,
    strict: bool = False,
    echo: bool = False,
) -> StreamJob:
    """Append each window's item report to ``reports`` and ``text`` once, when the window closes."""
    folder, counter = _build_window_counter(
        lines, output, "item reports", window, delay_ms, strict, n=n
    )
    sink = ReportSink(folder, ITEM_REPORT_LAYOUT, echo)

    def publish(runs: DataFrame, deliveries: StagedDeliveries) -> None:
        sink.append(top_per_window(runs, "item_id", window, n), deliveries.number)

    return counter.job(is_item_view(), publish, sink.read)


def stream_item_ranking_with_sql(
    lines: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    delay_ms: int = ITEM_DELAY_MS,
    n: int = TOP_ITEMS,
    strict: bool = False,
    echo: bool = False,
) -> StreamJob:
    """Register the stream as ``live_shop_events`` and upsert its item ranking into ``ranking``."""
    folder, counter = _build_window_counter(
        lines, output, "item ranking", window, delay_ms, strict, n=n
    )
    sink = RankingSink(
        open_ranking_table(folder / "ranking", "item_id bigint", window), echo
    )
    ranking_sql = rank_runs_sql("{closed}", "item_id", window, n)

    def publish(runs: DataFrame, deliveries: StagedDeliveries) -> None:
        sink.upsert(folder.spark.sql(ranking_sql, closed=runs), deliveries.number)

    return counter.sql_job(LIVE_EVENTS_VIEW, _IS_VIEW_SQL, publish, sink.table.read)


def stream_item_counts(
    lines: DataFrame,
    output: str,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    delay_ms: int = ITEM_DELAY_MS,
    strict: bool = False,
) -> StreamJob:
    """Append final item counts to ``counts``, exposed as the ``live_item_window_counts`` view."""
    folder, counter = _build_window_counter(
        lines, output, "item counts", window, delay_ms, strict
    )
    table = BatchTable(folder / "counts", COUNTS_SCHEMA)
    table.folder.make_folder()
    read_item_counts_stream(folder.spark, output).createOrReplaceTempView(
        LIVE_COUNTS_VIEW
    )

    def publish(runs: DataFrame, deliveries: StagedDeliveries) -> None:
        table.append(explode_windows(runs, window), deliveries.number)

    return counter.job(is_item_view(), publish, table.read)


def read_item_counts_stream(
    spark: SparkSession, output: str, max_files: int | None = None
) -> DataFrame:
    """Read the output of ``stream_item_counts`` as a stream, for downstream applications."""
    return stream_folder(spark, f"{output}/counts", COUNTS_SCHEMA, max_files)


def stream_ranking_from_counts(
    counts: DataFrame, output: str, *, n: int = TOP_ITEMS
) -> StreamJob:
    """Consume published item counts and maintain each window's most viewed items in ``ranking``.

    The ranking is computed in SQL over the ``live_item_window_counts`` view. A window's counts may
    span several micro-batches, so previously ranked items are reranked together with the new ones.
    """
    folder = claim_output_folder(
        counts.sparkSession, output, "ranking from counts", n=n
    )
    table = open_ranking_table(folder / "ranking", "item_id bigint", ITEM_WINDOW)
    counts.createOrReplaceTempView(LIVE_COUNTS_VIEW)

    def rerank(current_ranking: DataFrame, new_counts: DataFrame) -> DataFrame:
        candidates = new_counts.unionByName(current_ranking.drop("row_num"))
        # A micro-batch runs in a separate session, so this replaces the view only in that session.
        prefilter_top_counts(candidates, "item_id", n).createOrReplaceTempView(
            LIVE_COUNTS_VIEW
        )
        return new_counts.sparkSession.sql(
            rank_counts_sql(LIVE_COUNTS_VIEW, "item_id", n)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, rerank, batch_id, table.periods_for(batch))

    return StreamJob(
        folder.spark, [for_each_batch(counts, folder, process_batch)], table.read
    )


def _build_window_counter(
    lines: DataFrame,
    output: str,
    job_name: str,
    window: SlidingWindow,
    delay_ms: int,
    strict: bool,
    **settings: object,
) -> tuple[Location, WatermarkedWindowCounter]:
    spark = lines.sparkSession
    events = BehaviorFeed().events(lines, strict).select(*VIEW_COLUMNS)
    folder = claim_output_folder(
        spark, output, job_name, window=window, delay_ms=delay_ms, **settings
    )
    return folder, WatermarkedWindowCounter(events, folder, "item_id", window, delay_ms)
