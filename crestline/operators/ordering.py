"""Order-dependent columns over groups too large for one task.

Each operator range-partitions the rows, processes the partitions in parallel, and combines the
results using a summary of one or two rows per partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.sources.scratch import materialize

_RANGES_PER_PARTITION = 4
_MAX_RANGES = 50_000


def compute_range_boundaries(
    df: DataFrame, column: str, at_least: int = 0
) -> list[float]:
    """Return boundaries that split a numeric column into ranges with similar row counts.

    Defaults to a few ranges per shuffle partition. Use ``at_least`` to request more if those
    would be too large.
    """
    num_ranges = _range_count(df, at_least)
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    quantiles = F.percentile_approx(
        F.col(column).cast("double"), probabilities, accuracy=4 * num_ranges
    )
    return sorted(set(df.agg(quantiles).first()[0] or [0.0]))


def with_range(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Add the column's bucket index as ``range``. The index never decreases as values increase."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol="range"
    )
    return bucketizer.transform(df).withColumn("range", F.col("range").cast("int"))


def repartition_by_range(df: DataFrame, boundaries: Sequence[float]) -> DataFrame:
    """Put each ``range`` in its own partition, so aggregations and joins on it need no reshuffle.

    Rows with a null range go to the first partition. This leaves no nulls for a join to filter
    out before the shuffle, so all consumers of the result can reuse the same exchange.
    """
    filled = df.withColumn("range", F.zeroifnull("range"))
    return filled.repartitionById(len(boundaries) + 1, "range")


def with_preceding_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    output_col: str,
    boundaries: Sequence[float],
) -> DataFrame:
    """Add the maximum ``value_col`` of all preceding rows, ordered by the unique ``order_col``."""
    bucketed = with_range(df, order_col, boundaries)
    preceding_frame = (Window.unboundedPreceding, -1)
    # One row per range, so the size of this table is bounded by the number of boundaries.
    prefix_maxima = (
        bucketed.groupBy("range")
        .agg(F.max(value_col).alias("most"))
        .select(
            "range",
            F.max("most")
            .over(Window.orderBy("range").rowsBetween(*preceding_frame))
            .alias("most"),
        )
    )
    local_max = F.max(value_col).over(
        Window.partitionBy("range").orderBy(order_col).rowsBetween(*preceding_frame)
    )
    return (
        bucketed.withColumn(output_col, local_max)
        .join(F.broadcast(prefix_maxima), "range")
        .select(*df.columns, F.greatest(output_col, "most").alias(output_col))
    )


def with_full_rank(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    boundaries: Sequence[float],
    score: str = "cnt",
    in_place: bool = False,
) -> DataFrame:
    """Rank all rows in each group as ``row_num``, by descending score and then ascending key.

    ``score`` is a count, so a group has few distinct scores, but most keys may tie at 1. Ties are
    therefore bucketed by ranges of the numeric ``key``, and only the bucket counts are sorted per
    group.

    Set ``in_place`` if ``repartition_by_range`` has already partitioned the input on the same
    boundaries. Only the bucket counts are then shuffled.
    """
    bucketed = df if in_place else with_range(df, key, boundaries)
    bucket_cols = [*by, score, "range"]
    running_window = Window.partitionBy(*by).orderBy(F.desc(score), "range")
    rank_offsets = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(
            *bucket_cols,
            (F.sum("count").over(running_window) - F.col("count")).alias("ahead"),
        )
    )
    if in_place:
        # Use a sort-merge join: the offsets grow with the data, and rows are already sorted by bucket.
        rank_offsets = repartition_by_range(rank_offsets, boundaries).hint("merge")
    return (
        bucketed.withColumn(
            "row_num",
            F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(key)),
        )
        .join(rank_offsets, bucket_cols)
        .select(*df.columns, (F.col("ahead") + F.col("row_num")).alias("row_num"))
    )


def with_previous_row(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add the preceding row, ordered by all columns, as ``previous``.

    Range partitioning on all columns keeps partitions balanced even if the leading columns are
    skewed. Only the first and last row of each partition go through a second, global sort.
    """
    order_cols = df.columns
    row = F.struct(*df.columns)
    partition_window = Window.partitionBy("piece").orderBy(*order_cols)
    is_boundary = F.isnull("previous") | F.lead("piece").over(partition_window).isNull()
    # Materialize because each execution of a range shuffle samples its own boundaries.
    lagged = materialize(
        df.distinct()
        .repartitionByRange(_range_count(df), *order_cols)
        .withColumn("piece", F.spark_partition_id())
        .withColumn("previous", F.lag(row).over(partition_window))
        .select(*order_cols, "previous", is_boundary.alias("is_edge"))
    )
    global_previous = F.coalesce(
        "previous", F.lag(row).over(Window.orderBy(*order_cols))
    )
    boundary_rows = lagged.filter("is_edge").withColumn("previous", global_previous)
    return lagged.filter("NOT is_edge").unionByName(boundary_rows).drop("is_edge")


def _range_count(df: DataFrame, at_least: int = 0) -> int:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(_RANGES_PER_PARTITION * shuffle_partitions, at_least), _MAX_RANGES)
