"""Top-N rankings. Higher scores rank first, ties go to the smaller key, and ties never add rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.times import count_steps
from crestline.operators.contenders import filter_top_n_candidates
from crestline.operators.joins import LookupTable
from crestline.operators.windows import (
    WINDOW_END,
    FIRST_END,
    LAST_END,
    SlidingWindow,
    count_runs,
    explode_windows,
)

# Columns that uniquely identify a ranking row.
RANK_KEY = (WINDOW_END, "row_num")

# More buckets make ``prefilter_top_counts`` more selective. They never change the ranking.
_BUCKETS_PER_RANK = 4


def top_n(
    df: DataFrame, by: Sequence[str], key: str, n: int, score: str = "cnt"
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank as ``row_num``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each group to
    ``n`` rows per partition before the shuffle, so a large group never lands whole in one task.
    """
    return _rank_and_limit(df, by, key, n, score, F.row_number())


def prefilter_top_counts(counts: DataFrame, key: str, n: int) -> DataFrame:
    """Filter counts to a small superset of each window's top ``n``.

    Spark sorts a whole partition before limiting it to ``n`` rows, and one input split of stored
    counts can hold tens of millions. A first scan therefore takes the smallest key per window,
    count and hash bucket, which needs no sort. Rows that rank below the ``n``-th of these
    candidates cannot be in the top ``n``.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_BUCKETS_PER_RANK * n))
    candidates = counts.groupBy(WINDOW_END, "cnt", bucket.alias("bucket")).agg(
        F.min(key).alias(key)
    )
    nth_candidates = top_n(candidates, [WINDOW_END], key, n).filter(
        F.col("row_num") == n
    )
    thresholds = LookupTable(
        nth_candidates.select(WINDOW_END, "cnt", key).toDF(
            WINDOW_END, "bar_cnt", "bar_key"
        )
    )
    count, threshold = F.col("cnt"), F.col("bar_cnt")
    is_below_threshold = (count < threshold) | (
        (count == threshold) & (F.col(key) > F.col("bar_key"))
    )
    return (
        thresholds.join(counts, [WINDOW_END], "left")
        .filter(~is_below_threshold.eqNullSafe(True))
        .select(*counts.columns)
    )


def top_per_window(
    runs: DataFrame,
    key: str,
    window: SlidingWindow,
    n: int,
    by: Sequence[str] = (),
    score: str = "cnt",
) -> DataFrame:
    """Return the top ``n`` runs per window and group, preserving their other columns.

    Among runs that cover the same windows, only the top ``n`` can rank in any of them. To make
    such matches common, each run is replaced by two intervals, one aligned to each end, whose
    length is a power of two. The number of rows to explode then depends on the number of windows
    rather than on key cardinality.
    """
    num_windows = count_steps(F.col(LAST_END) - F.col(FIRST_END), window.slide_ms) + 1
    # Add 0.5 so floating-point error cannot put log2 of a power of two just below its exponent.
    interval_length = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.log2(num_windows + 0.5).cast("int")
    )
    interval_starts = F.array_distinct(
        F.array(FIRST_END, F.col(LAST_END) - F.col("reach"))
    )
    intervals = (
        runs.withColumn("reach", (interval_length - 1) * window.slide_ms)
        .withColumn(FIRST_END, F.explode(interval_starts))
        .withColumn(LAST_END, F.col(FIRST_END) + F.col("reach"))
        .drop("reach")
    )
    top_intervals = top_n(intervals, [FIRST_END, LAST_END, *by], key, n, score).drop(
        "row_num"
    )
    # Where a run's two intervals overlap, they produce duplicate rows with the same dense rank.
    ranked = _rank_and_limit(
        explode_windows(top_intervals, window),
        [WINDOW_END, *by],
        key,
        n,
        score,
        F.dense_rank(),
    )
    return ranked.distinct()


def top_keys(
    events: DataFrame,
    key: str,
    window: SlidingWindow,
    n: int,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the ``n`` most frequent keys in stored events per window and group, with ``cnt``.

    For pre-aggregated rows, ``weight`` names the column holding the event count. The input is
    scanned twice and must have no nulls in ``event_time``, ``key`` or ``by``.
    """
    count = F.sum(weight) if weight else F.count("*")
    projected = events.select("event_time", key, *by, *([weight] if weight else []))
    candidate_events = filter_top_n_candidates(projected, key, window, n, by, count)
    return top_per_window(
        count_runs(candidate_events, [key, *by], window, cnt=count), key, window, n, by
    )


def _rank_and_limit(
    df: DataFrame, by: Sequence[str], key: str, n: int, score: str, rank_expr: Column
) -> DataFrame:
    if n < 1:
        raise ValueError("a top list needs at least one place")
    rank = rank_expr.over(Window.partitionBy(*by).orderBy(F.desc(score), key))
    other_cols = [name for name in df.columns if name not in (*by, key)]
    return (
        df.withColumn("row_num", rank)
        .filter(F.col("row_num") <= n)
        .select(*by, F.col("row_num").cast("bigint"), key, *other_cols)
    )
