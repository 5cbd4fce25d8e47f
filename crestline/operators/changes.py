"""Ranking changes over time: consecutive-window streaks and change feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.times import floor_to
from crestline.operators.ranking import top_n
from crestline.operators.windows import WINDOW_END, FIRST_END, LAST_END, SlidingWindow

# Change feed operations: an insert, and the before and after images of an update.
INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"


def find_ranking_streaks(
    ranking: DataFrame, key: str, window: SlidingWindow
) -> DataFrame:
    """Return one row per key and maximal streak of consecutive windows in which it is ranked.

    Streaks are first found within each time segment of ``window.stretch_ms``. Only those touching
    a segment boundary are then merged, so an always-ranked key adds one row per segment to the
    second pass.
    """
    slide_ms = window.slide_ms
    segment_start = floor_to(F.col(FIRST_END), window.stretch_ms, origin=window.size_ms)
    is_interior = (F.col(FIRST_END) > segment_start) & (
        F.col(LAST_END) + slide_ms < segment_start + window.stretch_ms
    )

    def merge_adjacent_streaks(streaks: DataFrame, partition_expr: Column) -> DataFrame:
        running_count = F.sum("window_count").over(
            Window.partitionBy(key, "within").orderBy(FIRST_END)
        )
        return (
            streaks.withColumn("within", partition_expr)
            .withColumn("spell", F.col(LAST_END) - running_count * slide_ms)
            .groupBy(key, "within", "spell")
            .agg(
                F.min(FIRST_END).alias(FIRST_END),
                F.max(LAST_END).alias(LAST_END),
                F.sum("window_count").alias("window_count"),
                F.min("best_rank").alias("best_rank"),
                F.max("peak_cnt").alias("peak_cnt"),
            )
            .drop("within", "spell")
        )

    initial_streaks = ranking.select(
        key, WINDOW_END, WINDOW_END, F.lit(1), "row_num", "cnt"
    ).toDF(key, FIRST_END, LAST_END, "window_count", "best_rank", "peak_cnt")
    return merge_adjacent_streaks(
        merge_adjacent_streaks(initial_streaks, segment_start),
        F.when(is_interior, F.col(FIRST_END)),
    )


def change_feed(
    snapshots: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Convert versioned snapshots into a change feed of inserts and updates, marked by ``op``.

    ``snapshots`` has one row per ``key_cols`` and ``version_col``. Assumes rows are never deleted.
    """
    current = F.struct(*value_cols)
    previous = F.col("before")
    operations = F.when(previous.isNull(), F.array(F.lit(INSERT))).when(
        previous != current, F.array(F.lit(UPDATE_BEFORE), F.lit(UPDATE_AFTER))
    )
    row_image = F.when(F.col("op") == UPDATE_BEFORE, previous).otherwise(current)
    return (
        snapshots.withColumn(
            "before",
            F.lag(current).over(Window.partitionBy(*key_cols).orderBy(version_col)),
        )
        .withColumn("op", F.explode(operations))
        .select(
            version_col,
            *key_cols,
            "op",
            *(row_image[name].alias(name) for name in value_cols),
        )
    )


def rankings_as_of(updates: DataFrame, key: str, n: int, version_col: str) -> DataFrame:
    """Return each window's top ``n`` as of every version that updates it.

    An update is a key's new ``cnt`` in a window; updates with a null version apply first. Counts
    never decrease, so only each version's top ``n`` updates are needed, which keeps the data small.
    """
    top_updates = top_n(updates, [WINDOW_END, version_col], key, n)
    versions = F.collect_set(version_col).over(Window.partitionBy(WINDOW_END))
    counts_as_of = (
        top_updates.withColumn("as_of", versions)
        .withColumn("as_of", F.explode("as_of"))
        .filter(F.isnull(version_col) | (F.col(version_col) <= F.col("as_of")))
        .groupBy(WINDOW_END, F.col("as_of").alias(version_col), key)
        .agg(F.max("cnt").alias("cnt"))
    )
    return top_n(counts_as_of, [WINDOW_END, version_col], key, n)
