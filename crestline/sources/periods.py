"""Parquet tables partitioned by time period, so updates rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.times import floor_to
from crestline.sources.folders import Location
from crestline.sources.tables import read_stored, replace_partitions, write_table

PERIOD = "period_ms"


def collect_periods(rows: DataFrame, period_ms: int, *times_ms: Column) -> list[int]:
    """Collect the sorted, distinct period starts (partition values) for the given time columns."""
    period_starts = F.array(*(floor_to(time_col, period_ms) for time_col in times_ms))
    return sorted(
        row[0] for row in rows.select(F.explode(period_starts)).distinct().collect()
    )


@dataclass(frozen=True, eq=False)
class PeriodTable:
    """A single-writer table partitioned by the period containing ``time_ms``.

    Readers see plain Parquet. A merge writes the affected partitions to ``_staged``, publishes
    them to the table, and finally writes a commit marker for its version under ``_merged``.
    A failure before staging completes leaves the table unchanged. After that point, the next
    merge completes the commit. New partitions are published by rename; only those that
    overwrite existing partitions are written a second time.
    """

    folder: Location
    schema: str
    time_ms: Column
    period_ms: int

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given periods without listing files in the others."""
        folders = [self.folder] if periods is None else self._stored_parts(periods)
        return read_stored(
            self.folder.spark, self.schema, *(folder.path for folder in folders)
        )

    def periods_for(self, rows: DataFrame) -> list[int]:
        """Return the periods that ``rows`` fall into under this table's partitioning."""
        return collect_periods(rows, self.period_ms, self.time_ms)

    def periods_after(self, time_ms: int) -> list[int]:
        """Return the stored periods that end after ``time_ms``."""
        return [
            start
            for start in self.folder.numbers(PERIOD)
            if start + self.period_ms > time_ms
        ]

    def merged_versions(self) -> list[int]:
        """Return the versions committed to the table."""
        return (self.folder / "_merged").numbers("version")

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        version: int,
        periods: Collection[int],
    ) -> None:
        """Upsert rows into the given periods, replacing existing rows with the same keys."""

        def keep_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = updates.withColumn("age", F.lit(0)).unionByName(
                existing.withColumn("age", F.lit(1))
            )
            recency_rank = F.row_number().over(Window.partitionBy(*keys).orderBy("age"))
            return (
                combined.withColumn("age", recency_rank)
                .filter(F.col("age") == 1)
                .drop("age")
            )

        self.merge(changes, keep_latest, version, periods)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        version: int,
        periods: Collection[int],
    ) -> None:
        """Write the rows of ``combine(existing, changes)`` within ``periods``, once per version."""
        self.finish_merge()
        if self._receipt(version).exists():
            return
        if not periods:
            self._receipt(version).write_text()
            return
        combined = self._within(combine(self.read(periods), changes), periods)
        write_table(combined, self._staged.path, [PERIOD])
        (self._staged / f"_version-{version}").write_text()
        self.finish_merge()

    def finish_merge(self) -> None:
        """Commit any fully staged merge that has no commit marker yet."""
        for name in self._staged.names():
            if name.startswith("_version-"):
                commit_marker = self._receipt(int(name.removeprefix("_version-")))
                if not commit_marker.exists():
                    self._install()
                    commit_marker.write_text()

    def replace(self, rows: DataFrame, periods: Collection[int]) -> None:
        """Overwrite ``periods`` with the matching ``rows``, which must not derive from this table."""
        partitions = self._stored_parts(periods)
        replace_partitions(
            self._within(rows, periods), self.folder.path, [PERIOD], partitions
        )

    def _install(self) -> None:
        for period in set(self._staged.numbers(PERIOD)).difference(
            self.folder.numbers(PERIOD)
        ):
            (self._staged / f"{PERIOD}={period}").move_to(self._part(period))
        if self._staged.numbers(PERIOD):
            staged_df = read_stored(self.folder.spark, self.schema, self._staged.path)
            replace_partitions(self._with_period(staged_df), self.folder.path, [PERIOD])

    @property
    def _staged(self) -> Location:
        return self.folder / "_staged" / "rows"

    def _part(self, period: int) -> Location:
        return self.folder / f"{PERIOD}={period}"

    def _stored_parts(self, periods: Collection[int]) -> list[Location]:
        return [
            self._part(start)
            for start in set(self.folder.numbers(PERIOD)) & set(periods)
        ]

    def _receipt(self, version: int) -> Location:
        return self.folder / "_merged" / f"version={version}"

    def _with_period(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PERIOD, floor_to(self.time_ms, self.period_ms))

    def _within(self, rows: DataFrame, periods: Collection[int]) -> DataFrame:
        return self._with_period(rows).filter(F.col(PERIOD).isin(*periods))
