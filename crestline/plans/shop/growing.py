"""Incremental item ranking that accepts arbitrarily late views, with cost proportional to new data.

Counts never decrease, so a window's new top N can only contain its stored top N and the items with
new views. Only those items are recounted, from pane totals, and only in the affected periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.predicates import all_not_null
from crestline.functions.times import HOUR
from crestline.operators.ranking import RANK_KEY
from crestline.operators.shares import WINDOW_ROWS_PER_TASK, task_count
from crestline.operators.windows import (
    WINDOW_END,
    SHARD_COLUMNS,
    SlidingWindow,
    sharded_window_counts,
)
from crestline.plans.storage import open_ranking_table
from crestline.sources.folders import Location
from crestline.sources.scratch import cached
from crestline.streaming.history import EventHistory

_PANE_SCHEMA = "item_id bigint, event_time timestamp, cnt bigint"


class IncrementalRanking:
    """Maintains a job's ``ranking`` table and the ``history`` of pane totals it is derived from."""

    def __init__(self, folder: Location, window: SlidingWindow) -> None:
        self.table = open_ranking_table(folder / "ranking", "item_id bigint", window)
        self._window, window_ms = window, window.size_ms
        self._history = EventHistory(
            folder / "history", _PANE_SCHEMA, max(window_ms, HOUR), window_ms
        )

    def offers(
        self, panes: DataFrame, batch_id: int, version: str
    ) -> tuple[DataFrame, DataFrame]:
        """Persist new pane totals and return the affected periods' stored ranks and candidates.

        The candidates are each viewed item's running total per window as of each ``version`` in
        ``panes``, plus the stored ranks with a null version.
        """
        self.table.finish_merge()
        periods = self._history.periods_reached(panes)
        self._history.add(panes.drop(version), batch_id)
        prior_panes = (
            self._history.reaching(periods)
            .filter(F.col("batch") < batch_id)
            .drop("batch")
        )
        matched_panes = prior_panes.join(
            panes.select("item_id").distinct(), "item_id", "left_semi"
        )
        combined_panes = panes.unionByName(matched_panes, allowMissingColumns=True)
        # Each task sorts its window rows twice: here for the running sum, and later for the top N.
        max_sort_rows = 2 * (panes.count() + prior_panes.count()) * self._window.overlap
        num_tasks = task_count(panes.sparkSession, max_sort_rows, WINDOW_ROWS_PER_TASK)
        running_total = F.sum("cnt").over(
            Window.partitionBy("item_id", WINDOW_END, *SHARD_COLUMNS).orderBy(version)
        )
        totals = (
            sharded_window_counts(
                combined_panes, "item_id", self._window, num_tasks, by=[version]
            )
            .withColumn("cnt", running_total)
            .filter(all_not_null(version))
            .drop(*SHARD_COLUMNS)
        )
        bounds = (
            start + offset
            for start in periods
            for offset in (0, self._history.period_ms - 1)
        )
        stored_ranks = self.table.read(
            {bound - bound % self.table.period_ms for bound in bounds}
        )
        return stored_ranks, totals.unionByName(
            stored_ranks.drop("row_num"), allowMissingColumns=True
        )

    def update(self, ranks: DataFrame, batch_id: int) -> None:
        """Upsert new and changed ranks, once per batch."""
        with cached(ranks):
            self.table.upsert(ranks, RANK_KEY, batch_id, self.table.periods_for(ranks))
