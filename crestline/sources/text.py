"""Human-readable output. Reports are ordered by window, each followed by a blank line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_reports(reports: DataFrame, path: str) -> None:
    """Write reports as text files, overwriting any existing output."""
    _sort_reports(reports).write.mode("overwrite").text(path)


def print_reports(reports: DataFrame) -> None:
    """Print reports, fetching one partition at a time."""
    for row in _sort_reports(reports).toLocalIterator():
        print(row.report)


def print_rows(df: DataFrame, order_by: Sequence[Column | str]) -> None:
    """Print the column names and all rows, tab-separated, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.orderBy(*order_by).toLocalIterator():
        print(*row, sep="\t")


def _sort_reports(reports: DataFrame) -> DataFrame:
    return reports.orderBy("window_end_ms").select("report")
