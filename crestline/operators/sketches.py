"""Approximate sliding-window aggregations using one fixed-size sketch per pane."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.operators.ranking import top_n
from crestline.operators.windows import (
    WINDOW_END,
    FIRST_END,
    LAST_END,
    SlidingWindow,
    as_spans,
    count_runs,
    explode_windows,
    pane_totals,
    window_counts,
)


def approximate_top_keys(
    events: DataFrame, key: str, window: SlidingWindow, n: int, error: float
) -> DataFrame:
    """Estimate the ``n`` most frequent keys per window, with ``est_cnt`` and the exact ``total``.

    Estimates are within ``error * total`` of the true count. There is no shuffle by key: each task
    emits one frequent-items sketch per pane.
    """
    # A sketch with m slots and a 75% load factor overestimates by at most 3.5 / m of its row count
    # and may omit keys up to twice that frequent.
    max_items_tracked = F.lit(max(math.ceil(0.75 * 7 / error), 100 * n))
    # If all keys are rare, the sketch may return fewer than n. Fallback keys pad the result.
    bucket = F.pmod(F.xxhash64(key), F.lit(n))
    fallback_aggs = {
        f"spare_{index}": F.min(F.when(bucket == index, F.col(key)))
        for index in range(n)
    }
    sketch = F.call_function("approx_top_k_accumulate", F.col(key), max_items_tracked)
    panes = pane_totals(
        events, [], window, sketch=sketch, total=F.count("*"), **fallback_aggs
    )

    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    fallback_keys = F.array_except(
        F.array_compact(F.array(*fallback_aggs)), F.col("frequent.item")
    )
    fallback_estimates = F.transform(
        fallback_keys,
        lambda item: F.struct(
            item.alias("item"), F.lit(1).cast("bigint").alias("count")
        ),
    )
    estimates = (
        explode_windows(as_spans(panes, window), window)
        .groupBy(WINDOW_END)
        .agg(
            F.call_function(
                "approx_top_k_estimate", merged_sketch, max_items_tracked
            ).alias("frequent"),
            F.sum("total").alias("total"),
            *(F.min(name).alias(name) for name in fallback_aggs),
        )
        .select(
            WINDOW_END,
            F.inline(F.concat("frequent", fallback_estimates)).alias(key, "est_cnt"),
            "total",
        )
    )
    return top_n(estimates, [WINDOW_END], key, n, score="est_cnt")


def approximate_distinct(
    events: DataFrame,
    window: SlidingWindow,
    columns: Mapping[str, str],
    precision: int = 14,
) -> DataFrame:
    """Estimate the number of distinct non-null values per window for each of ``columns``.

    ``columns`` maps output names to input columns. The HyperLogLog sketches have ``2 ** precision``
    registers, for a standard error of 0.8% by default. Sketches are merged in two stages, from
    panes into overlapping blocks and then into windows, so a 120-pane window takes 22 unions
    instead of 120.
    """
    window.require_whole_slides()
    # Values are hashed because the sketch would skip an empty string.
    sketches = {
        name: F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), precision
        )
        for name, column in columns.items()
    }
    merged = as_spans(pane_totals(events, [], window, **sketches), window)
    merged = merged.select(F.col(FIRST_END).alias(WINDOW_END), *columns)
    block_size = math.isqrt(window.overlap)
    last_block_offset = window.overlap - block_size
    for offsets in (
        range(block_size),
        [*range(0, last_block_offset, block_size), last_block_offset],
    ):
        window_ends = F.array(
            *(F.col(WINDOW_END) + offset * window.slide_ms for offset in offsets)
        )
        merged = (
            merged.withColumn(WINDOW_END, F.explode(window_ends))
            .groupBy(WINDOW_END)
            .agg(*(F.hll_union_agg(name).alias(name) for name in columns))
        )
    return merged.select(
        WINDOW_END, *(F.hll_sketch_estimate(name).alias(name) for name in columns)
    )


def summarize_panes(counts: DataFrame, key: str, error: float) -> DataFrame:
    """Reduce ``cnt`` per pane and key to a Misra-Gries summary of at most ``1 / error`` keys per pane.

    The null-key row holds the pane's exact total and is preserved. The largest evicted count is
    subtracted from every other count, so each undercounts by less than ``error`` times the total.
    Summaries can be merged and reduced again without loosening that bound (Agarwal et al.,
    "Mergeable Summaries", 2012).
    """
    merged_counts = counts.groupBy("event_time", key).agg(F.sum("cnt").alias("cnt"))
    # The total sorts first, then the retained keys, then the largest evicted key.
    cutoff_rank = math.floor(1 / error) + 2
    max_evicted_count = F.max(
        F.when(F.col("row_num") == cutoff_rank, F.col("cnt")).otherwise(0)
    )
    decrement = F.when(F.isnull(key), 0).otherwise(
        max_evicted_count.over(Window.partitionBy("event_time"))
    )
    return (
        top_n(merged_counts, ["event_time"], key, cutoff_rank)
        .select("event_time", key, (F.col("cnt") - decrement).alias("cnt"))
        .filter(F.col("cnt") > 0)
    )


def frequent_keys(
    summaries: DataFrame, key: str, window: SlidingWindow, min_support: float
) -> DataFrame:
    """Find each window's heavy hitters from pane summaries: ``est_cnt >= min_support * total``."""
    totals = window_counts(
        summaries.filter(F.isnull(key)), [], window, total=F.sum("cnt")
    )
    runs = count_runs(
        summaries.filter(F.isnotnull(key)), [key], window, est_cnt=F.sum("cnt")
    )
    threshold = F.lit(min_support).cast("decimal(10, 9)") * F.col("total")
    return (
        explode_windows(runs, window)
        .join(totals, WINDOW_END)
        .filter(F.col("est_cnt") >= threshold)
    )


def count_quantiles(
    runs: DataFrame, window: SlidingWindow, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the number of ``keys`` and the named quantiles of their ``cnt`` per window.

    The summary here is a histogram. Counts that sum to S have fewer than ``sqrt(2 * S)`` distinct
    values, so the histogram stays small and the quantiles are exact.
    """
    grouped_runs = runs.groupBy("cnt", FIRST_END, LAST_END).agg(
        F.count("*").alias("keys")
    )
    histogram = (
        explode_windows(grouped_runs, window)
        .groupBy(WINDOW_END, "cnt")
        .agg(F.sum("keys").alias("keys"))
    )
    window_spec = Window.partitionBy(WINDOW_END)
    cumulative = histogram.select(
        WINDOW_END,
        "cnt",
        F.sum("keys").over(window_spec.orderBy("cnt")).alias("at_most"),
        F.sum("keys").over(window_spec).alias("keys"),
    )
    quantile_conditions = {
        name: F.col("at_most")
        >= F.lit(probability).cast("decimal(10, 9)") * F.col("keys")
        for name, probability in quantiles.items()
    }
    return cumulative.groupBy(WINDOW_END, "keys").agg(
        *(
            F.min(F.when(condition, F.col("cnt"))).alias(name)
            for name, condition in quantile_conditions.items()
        )
    )
