"""Event history for jobs that update their results instead of dropping late data.

No watermark could ever evict such a job's state, so it does not belong in Spark's state store.
Each micro-batch writes a summary of its events, partitioned by event-time period. The job then
recomputes the affected result periods, reading only the history that they depend on.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.functions.times import event_ms, floor_to
from crestline.operators.shares import task_count
from crestline.sources.folders import Location
from crestline.sources.periods import PERIOD, collect_periods
from crestline.sources.tables import read_stored, replace_partitions

EVENTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class EventHistory:
    """Stores rows that each affect results up to ``reach_ms`` after their ``event_time``."""

    folder: Location
    schema: str
    period_ms: int
    reach_ms: int

    def __post_init__(self) -> None:
        if self.reach_ms > self.period_ms:
            raise ValueError("a row must not reach further than the next period")

    def periods_reached(self, events: DataFrame) -> list[int]:
        """Return the result periods that the events can affect."""
        return collect_periods(
            events, self.period_ms, event_ms(), event_ms() + self.reach_ms
        )

    def is_in(self, time_ms: Column, periods: Collection[int]) -> Column:
        """Return a predicate that is true when ``time_ms`` falls in one of the periods."""
        return floor_to(time_ms, self.period_ms).isin(*periods)

    def add(self, rows: DataFrame, batch_id: int, most_rows: int | None = None) -> None:
        """Write a micro-batch to the history, overwriting any previous attempt at that batch.

        Each task sorts all the rows it writes. Raw events are numerous and compress well, so pass
        the upper bound ``most_rows`` to repartition them by row count instead of shuffle size.
        """
        partition_cols = {
            PERIOD: floor_to(event_ms(), self.period_ms),
            "batch": F.lit(batch_id),
        }
        output_df = rows.withColumns(partition_cols)
        if most_rows is None:
            output_df = output_df.hint("rebalance", PERIOD)
        else:
            num_tasks = task_count(rows.sparkSession, most_rows, EVENTS_PER_TASK)
            output_df = output_df.repartitionByRange(
                num_tasks, PERIOD, F.xxhash64(*rows.columns)
            )
        replace_partitions(output_df, self.folder.path, list(partition_cols))

    def reaching(self, periods: Collection[int]) -> DataFrame:
        """Read all rows that affect the given periods, each with the ``batch`` that wrote it."""
        spark = self.folder.spark
        schema = f"{self.schema}, {PERIOD} bigint, batch bigint"
        required = {
            *periods,
            *(period - self.period_ms for period in periods if self.reach_ms),
        }
        stored_periods = required.intersection(self.folder.numbers(PERIOD))
        paths = [
            (self.folder / f"{PERIOD}={period}").path
            for period in sorted(stored_periods)
        ]
        if not paths:
            return read_stored(spark, schema).drop(PERIOD)
        df = (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        in_range = self.is_in(event_ms(), periods) | self.is_in(
            event_ms() + self.reach_ms, periods
        )
        return df.filter(in_range).drop(PERIOD)
