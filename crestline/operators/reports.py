"""Render rankings as text, one report per window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions.times import format_utc_time
from crestline.operators.windows import WINDOW_END


@dataclass(frozen=True)
class ReportLayout:
    """Format strings for a report's header and entries.

    ``%1$s`` is the UTC window end, ``%2$s`` is the key and ``%3$s`` is its count.
    """

    key: str
    head: str
    entry: str


def render_reports(ranking: DataFrame, layout: ReportLayout) -> DataFrame:
    """Render one ``report`` per window of a ranking, with the entries in rank order."""
    window_end = format_utc_time(F.col(WINDOW_END))
    entry = F.format_string(layout.entry, window_end, layout.key, "cnt")
    entries = F.sort_array(F.collect_list(F.struct("row_num", entry.alias("text"))))
    report = F.concat(
        F.format_string(layout.head, window_end), F.array_join(entries["text"], "")
    )
    return ranking.groupBy(WINDOW_END).agg(report.alias("report"))
