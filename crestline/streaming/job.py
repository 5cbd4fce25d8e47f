"""Streaming jobs that can run indefinitely, on a schedule, or until the end of their input."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crestline.functions.times import SECOND, duration_ms
from crestline.sources.folders import Location

# The start of the year 20000, later than any window of an event with a four-digit year.
_END_OF_TIME_MS = 568_971_820_800_000
_LAST_DELIVERY = 2**31 - 1


@dataclass(frozen=True)
class EndOfInput:
    """Signals the end of a bounded input, which a file stream cannot detect by itself.

    The signal arrives as a final delivery: a sentinel row with a null key, later than any event.
    """

    folder: Location

    def attach(self, events: DataFrame) -> DataFrame:
        """Union the events with a stream that emits the sentinel row after ``send`` is called."""
        signal_dir = self.folder / "sent"
        signal_dir.make_folder()
        sentinel_df = self.folder.spark.readStream.text(signal_dir.path).select(
            F.timestamp_millis(F.lit(_END_OF_TIME_MS)).alias("event_time"),
            F.lit(_LAST_DELIVERY).alias("delivery"),
        )
        return events.unionByName(sentinel_df, allowMissingColumns=True).select(
            *events.columns
        )

    def send(self) -> None:
        temp_path = self.folder / "draft"
        signal_path = self.folder / "sent" / "signal"
        if not signal_path.exists():
            temp_path.write_text("end of input\n")
            temp_path.move_to(signal_path)


@dataclass(frozen=True)
class StreamJob:
    """A set of checkpointed streaming queries and a reader for their published output.

    ``on_drained`` is called each time the queries finish processing all available files.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    published: Callable[[], DataFrame]
    end_of_input: EndOfInput | None = None
    on_drained: Callable[[], None] | None = None

    def catch_up(self) -> None:
        """Process all available files and stop. Open windows stay open for the next run."""
        with ExitStack() as stack:
            queries = []
            for writer in self.writers:
                queries.append(writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()
        if self.on_drained:
            self.on_drained()

    def follow(self, interval: str = "10 seconds") -> None:
        """Process new files every ``interval`` until interrupted or a query fails."""
        interval_seconds = duration_ms(interval) / SECOND
        while True:
            next_start = time.monotonic() + interval_seconds
            self.catch_up()
            time.sleep(max(0, next_start - time.monotonic()))

    def finish(self) -> None:
        """Process the remaining input and finalize all windows. Any subsequent event is late."""
        if self.end_of_input:
            self.end_of_input.send()
        self.catch_up()


def for_each_batch(
    stream: DataFrame, output: Location, step: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``step(batch, batch_id)``; a failed batch is rerun on restart."""
    checkpoint = output / "checkpoint"
    return stream.writeStream.foreachBatch(step).option(
        "checkpointLocation", checkpoint.path
    )


def append_to_table(stream: DataFrame, output: Location, name: str) -> DataStreamWriter:
    """Return a writer that appends each row exactly once to the Parquet table ``name``."""
    return stream.writeStream.format("parquet").options(
        path=(output / name).path,
        checkpointLocation=(output / "checkpoint" / name).path,
    )
