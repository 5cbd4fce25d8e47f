"""Partition sizing for stages whose per-task memory would otherwise grow with the data."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Sized for tasks that explode panes into narrow numeric window rows and then sort them.
WINDOW_ROWS_PER_TASK = 1_000_000


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that caps each task at ``max_per_task`` and uses the session's cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        -(-total_size // max_per_task),
        min(shuffle_partitions, spark.sparkContext.defaultParallelism),
    )
