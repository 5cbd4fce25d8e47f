"""A range join that returns aggregates instead of matched row pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.times import floor_to
from crestline.operators.joins import LookupTable


def count_lookback_events(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], lookback_ms: int
) -> DataFrame:
    """For each distinct probe, count the events with matching keys in its lookback window.

    Both inputs must have the key columns and ``time_ms``, and both window bounds are inclusive.
    The result adds ``cnt`` and ``latest_ms``, the time of the latest matching event or null.
    Counts are running totals within time buckets, so the cost per key is the sum of its row counts
    on the two sides rather than their product.
    """
    time_ms, count = F.col("time_ms"), F.col("count")
    bucket = floor_to(time_ms, lookback_ms)
    probe_keys = LookupTable(probes.select(*keys).distinct())
    # An event counts from its timestamp, carries over into the next bucket, and expires there.
    delta_expr = F.stack(
        F.lit(3),
        *(bucket, time_ms, count),
        *(bucket + lookback_ms, time_ms, count),
        *(bucket + lookback_ms, time_ms + (lookback_ms + 1), -count),
    )
    deltas = (
        probe_keys.matching(events, keys)
        .groupBy(*keys, "time_ms")
        .count()
        .select(
            *keys,
            time_ms.alias("latest_ms"),
            delta_expr.alias("slot", "time_ms", "step"),
        )
    )
    distinct_probes = (
        probes.select(*keys, "time_ms").distinct().withColumn("slot", bucket)
    )
    running_window = Window.partitionBy(*keys, "slot").orderBy("time_ms")
    running_count = F.zeroifnull(F.sum("step").over(running_window))
    latest_ms = F.when(running_count > 0, F.max("latest_ms").over(running_window))
    return (
        deltas.unionByName(distinct_probes, allowMissingColumns=True)
        .withColumns({"cnt": running_count, "latest_ms": latest_ms})
        .filter(F.isnull("step"))
        .select(*keys, "time_ms", "cnt", "latest_ms")
    )
