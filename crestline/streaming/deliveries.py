"""Streaming jobs whose results depend on complete deliveries, not micro-batch boundaries.

A micro-batch may contain parts of one or more deliveries, in any order, so it only stages partial
aggregates. Once the query has processed all files available at its start, the staged deliveries
are complete. The job then *commits* them: it identifies late data, closes windows and publishes
results. All files of a delivery must therefore become visible atomically.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from crestline.sources.folders import Location, Notebook
from crestline.sources.scratch import ScratchFolderManager
from crestline.sources.tables import read_stored, write_table
from crestline.streaming.clock import DeliveryWatermarks
from crestline.streaming.job import EndOfInput, StreamJob, for_each_batch


@dataclass(frozen=True, eq=False)
class StagedDeliveries:
    """The staged ``rows`` of complete deliveries. ``number`` is the zero-based commit ID."""

    rows: DataFrame
    number: int
    state: Location
    watermark_ms: int | None
    delay_ms: int | None

    @cached_property
    def clock(self) -> DeliveryWatermarks:
        return DeliveryWatermarks(self.rows, self.watermark_ms, self.delay_ms)

    def with_carried(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the state saved by the previous commit."""
        paths = [self._slot(self.number - 1)] if self.number else []
        return df.unionByName(read_stored(df.sparkSession, df.schema, *paths))

    def carry_over(self, df: DataFrame) -> None:
        """Save state for the next commit, preserving the previous state in case of a retry."""
        write_table(df, self._slot(self.number))

    def _slot(self, commit_id: int) -> str:
        return (self.state / f"carried-{commit_id % 2}").path


def build_delivery_job(
    stream: DataFrame,
    output: Location,
    aggregate: Callable[[DataFrame], DataFrame],
    commit: Callable[[StagedDeliveries], None],
    read_output: Callable[[], DataFrame],
    delay_ms: int | None = None,
    end_of_input: EndOfInput | None = None,
) -> StreamJob:
    """Build a job that stages ``aggregate(micro_batch)`` and calls ``commit`` when drained.

    After a failure, ``commit`` is retried with the same deliveries. If ``delay_ms`` is set, the job
    tracks a watermark and the aggregates must include ``delivery`` and ``latest_ms``.
    """
    staging = _StagingArea(output / "state", commit, delay_ms)
    writer = for_each_batch(
        stream, output, lambda df, batch_id: staging.add(aggregate(df), batch_id)
    )
    return StreamJob(output.spark, [writer], read_output, end_of_input, staging.settle)


class _StagingArea:
    """Stores staged micro-batch aggregates and tracks commit progress."""

    def __init__(
        self,
        state: Location,
        commit: Callable[[StagedDeliveries], None],
        delay_ms: int | None,
    ) -> None:
        self._state = state
        self._settle = commit
        self._delay_ms = delay_ms
        self._progress = Notebook(state / "progress")
        self._own = ScratchFolderManager()

    def add(self, aggregated_df: DataFrame, batch_id: int) -> None:
        self._own.make(self._staged(batch_id))
        write_table(aggregated_df, self._staged(batch_id).path)

    def settle(self) -> None:
        initial_progress = {
            "number": 0,
            "next_batch": 0,
            "watermark_ms": None,
            "begun": [],
        }
        progress = self._progress.read() or initial_progress
        if progress["begun"]:
            progress = self._complete(progress)
        staged_ids = (self._state / "staged").numbers("batch")
        if pending := [
            batch_id for batch_id in staged_ids if batch_id >= progress["next_batch"]
        ]:
            # Record the batch IDs first so that a retry excludes micro-batches staged later.
            self._progress.write(progress := progress | {"begun": pending})
            self._complete(progress)
        self._own.remove()

    def _complete(self, progress: dict) -> dict:
        batch_ids = progress["begun"]
        commit_id = progress["number"]
        df = self._state.spark.read.parquet(
            *(self._staged(batch_id).path for batch_id in batch_ids)
        )
        staged = StagedDeliveries(
            df, commit_id, self._state, progress["watermark_ms"], self._delay_ms
        )
        self._settle(staged)
        new_progress = {
            "number": commit_id + 1,
            "next_batch": batch_ids[-1] + 1,
            "watermark_ms": None if self._delay_ms is None else staged.clock.final,
            "begun": [],
        }
        self._progress.write(new_progress)
        return new_progress

    def _staged(self, batch_id: int) -> Location:
        return self._state / "staged" / f"batch={batch_id}"
