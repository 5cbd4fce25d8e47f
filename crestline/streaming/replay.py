"""Run a streaming job over stored tables, as a simulated live run or as a backfill."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.sources.folders import Location
from crestline.sources.scratch import new_scratch_path, temporary_folder
from crestline.sources.tables import stream_folder
from crestline.streaming.job import StreamJob

# Small row groups let many tasks read a delivery in parallel even if it has only a few files.
_ROW_GROUP_BYTES = 2 * 2**20


class ReplaySource:
    """A file stream source that replays a table one delivery at a time.

    The table is copied once, in parallel and without a shuffle. A delivery may span many files.
    """

    def __init__(
        self, table: DataFrame, folder: Location, max_files: int | None = None
    ) -> None:
        self._waiting = folder / "waiting"
        self._arrived = folder / "arrived"
        writer = table.withColumn("part", F.col("delivery")).write.partitionBy("part")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            self._waiting.path
        )
        self._arrived.make_folder()
        self.deliveries = self._waiting.numbers("part")
        self.stream = stream_folder(
            folder.spark, self._arrived.path, table.schema, max_files
        )

    def release(self, delivery_id: int) -> None:
        """Move a delivery's files into the stream's input folder, if the delivery exists."""
        if delivery_id in self.deliveries:
            (self._waiting / f"part={delivery_id}").move_to(
                self._arrived / f"part-{delivery_id}"
            )


def replay(job_factory: Callable[..., StreamJob], *tables: DataFrame) -> DataFrame:
    """Replay tables through ``job_factory(*streams, output)`` and return the published output.

    The job stops after every delivery and resumes from its checkpoint for the next, as it would
    under a scheduler. Windows that are open after the last delivery stay open.
    """
    spark = tables[0].sparkSession
    with temporary_folder(spark) as folder:
        sources = [
            ReplaySource(table, folder / f"input-{index}")
            for index, table in enumerate(tables)
        ]
        job = job_factory(
            *(source.stream for source in sources), new_scratch_path(spark)
        )
        for delivery_id in sorted(
            {id_ for source in sources for id_ in source.deliveries}
        ):
            for source in sources:
                source.release(delivery_id)
            job.catch_up()
    return job.published()


def backfill(job_factory: Callable[..., StreamJob], *streams: DataFrame) -> DataFrame:
    """Run ``job_factory(*streams, output)`` to completion and return the published output.

    Results do not depend on how many deliveries are pending, so the tables need not be copied.
    """
    job = job_factory(*streams, new_scratch_path(streams[0].sparkSession))
    job.finish()
    return job.published()
