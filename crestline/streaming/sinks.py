"""Idempotent sinks for streaming jobs: retrying a batch does not write duplicates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crestline.operators.ranking import RANK_KEY
from crestline.operators.reports import ReportLayout, render_reports
from crestline.operators.windows import WINDOW_END
from crestline.sources.folders import Location
from crestline.sources.periods import PeriodTable
from crestline.sources.scratch import cached
from crestline.sources.tables import read_stored, write_table
from crestline.sources.text import print_reports, print_rows, write_reports


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table that other jobs can read as a stream.

    Each batch is committed atomically by a rename and is never rewritten.
    """

    folder: Location
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the schema's columns unless the batch already exists; return the stored batch."""
        temp_dir = self.folder / "_draft" / "rows"
        batch_dir = self.folder / f"batch={batch_id}"
        if not batch_dir.exists():
            write_table(
                df.select(*StructType.fromDDL(self.schema).names), temp_dir.path
            )
            temp_dir.move_to(batch_dir)
        return read_stored(self.folder.spark, self.schema, batch_dir.path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return read_stored(self.folder.spark, self.schema, self.folder.path)


@dataclass(frozen=True)
class RankingSink:
    """Upserts rankings keyed by window end and rank, and prints them if ``echo`` is set."""

    table: PeriodTable
    echo: bool = False

    def upsert(self, ranking: DataFrame, batch_id: int) -> None:
        with cached(ranking):
            periods = self.table.periods_for(ranking)
            self.table.upsert(ranking, RANK_KEY, batch_id, periods)
            if self.echo and periods:
                print_rows(ranking, RANK_KEY)


@dataclass(frozen=True)
class ReportSink:
    """Writes reports to the ``reports`` table, ``text`` folder and, if ``echo`` is set, stdout."""

    output: Location
    layout: ReportLayout
    echo: bool = False

    def append(self, ranking: DataFrame, batch_id: int) -> None:
        reports = self._table.append(render_reports(ranking, self.layout), batch_id)
        write_reports(reports, (self.output / "text" / f"batch={batch_id:010d}").path)
        if self.echo:
            print_reports(reports)

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.output / "reports", f"{WINDOW_END} bigint, report string"
        )
