"""Sliding-window top-N for event tables other than the two built-in feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from crestline.functions.predicates import all_not_null
from crestline.functions.times import as_utc_timestamp
from crestline.operators.ranking import top_keys
from crestline.operators.windows import SlidingWindow, with_window_start
from crestline.plans.presets import ITEM_WINDOW, TOP_ITEMS


def rank_any_key(
    table: DataFrame,
    *,
    time_column: str,
    key: str,
    where: Column | str = "true",
    window: SlidingWindow = ITEM_WINDOW,
    n: int = TOP_ITEMS,
) -> DataFrame:
    """Return the ``n`` most frequent values of ``key`` per window among rows matching ``where``.

    Rows with a null key or timestamp are dropped. The slide need not divide the window length.
    """
    events = table.filter(where).select(
        as_utc_timestamp(table, time_column).alias("event_time"),
        table[key].alias("key"),
    )
    ranking = top_keys(
        events.filter(all_not_null("key", "event_time")), "key", window, n
    )
    return with_window_start(ranking, window).withColumnRenamed("key", key)
