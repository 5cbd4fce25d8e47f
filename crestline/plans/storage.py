"""Table layout and write helpers for job output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions.times import HOUR
from crestline.operators.ranking import RANK_KEY
from crestline.operators.reports import ReportLayout, render_reports
from crestline.operators.windows import WINDOW_END, SlidingWindow
from crestline.sources.folders import Location, output_path
from crestline.sources.periods import PeriodTable
from crestline.sources.scratch import materialize
from crestline.sources.tables import write_date_partitioned_table, write_table
from crestline.sources.text import print_reports, print_rows, write_reports


def choose_partition_period(lookback_ms: int) -> int:
    """Return a partition period (ms) long enough that few events affect two partitions."""
    return max(6 * lookback_ms, HOUR)


def open_window_table(
    folder: Location, columns: str, window: SlidingWindow
) -> PeriodTable:
    """Open an updatable table whose schema is ``window_end_ms`` followed by ``columns``."""
    return PeriodTable(
        folder,
        f"{WINDOW_END} bigint, {columns}",
        F.col(WINDOW_END),
        choose_partition_period(window.size_ms),
    )


def open_ranking_table(
    folder: Location, key_column: str, window: SlidingWindow
) -> PeriodTable:
    """Open an updatable ranking table. ``key_column`` is DDL, such as ``"item_id bigint"``."""
    return open_window_table(
        folder, f"row_num bigint, {key_column}, cnt bigint", window
    )


def write_window_rows(df: DataFrame, output: str, table_name: str) -> DataFrame:
    """Write rows partitioned by the UTC date of their window end and return the stored table."""
    return write_date_partitioned_table(
        df, output_path(df, output, table_name), F.col(WINDOW_END), "window_date"
    )


def write_events(df: DataFrame, output: str, table_name: str) -> DataFrame:
    """Write rows partitioned by the UTC date of ``event_time_ms`` and return the stored table."""
    path = output_path(df, output, table_name)
    return write_date_partitioned_table(df, path, F.col("event_time_ms"), "event_date")


def publish_ranking(ranking: DataFrame, output: str, echo: bool) -> DataFrame:
    """Write and return the ``ranking`` table. Also print it if ``echo`` is set."""
    stored_df = write_table(ranking, output_path(ranking, output, "ranking"))
    if echo:
        print_rows(stored_df, RANK_KEY)
    return stored_df


def publish_reports(
    ranking: DataFrame, layout: ReportLayout, output: str, echo: bool
) -> DataFrame:
    """Write a ranking's reports to ``text`` and return them. Also print them if ``echo`` is set."""
    reports = materialize(render_reports(ranking, layout))
    write_reports(reports, output_path(reports, output, "text"))
    if echo:
        print_reports(reports)
    return reports
