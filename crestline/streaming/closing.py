"""Final counts for closed windows, with one state row per key and pane.

A streaming ``window`` aggregation keeps a state row per key and *window*: 120 per pane for a
ten-minute window with a five-second slide. Here newly closed windows are aggregated with the batch
operators, and only the panes that still overlap an open window are retained in state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.functions.times import format_duration, event_ms
from crestline.operators.sql import count_runs_sql
from crestline.operators.windows import (
    FIRST_END,
    LAST_END,
    SlidingWindow,
    as_spans,
    pane_totals,
    spans_after,
    spans_until,
    sum_spans,
)
from crestline.sources.folders import Location
from crestline.streaming.clock import LATEST, WATERMARK
from crestline.streaming.deliveries import StagedDeliveries, build_delivery_job
from crestline.streaming.job import EndOfInput, StreamJob


class WatermarkedWindowCounter:
    """Counts streaming events per ``key`` in sliding windows, finalizing each window once.

    All events contribute to the watermark, even those excluded from the counts. A late event is
    counted only in the windows that are still open.
    """

    def __init__(
        self,
        events: DataFrame,
        output: Location,
        key: str,
        window: SlidingWindow,
        delay_ms: int,
    ) -> None:
        self._output = output
        self._key = key
        self._window = window
        self._delay_ms = delay_ms
        self._ending = EndOfInput(output / "end_of_input")
        self._events = self._ending.attach(events)

    def job(
        self,
        where: Column,
        publish: Callable[[DataFrame, StagedDeliveries], None],
        read_output: Callable[[], DataFrame],
    ) -> StreamJob:
        """Build a job that calls ``publish(runs, staged)`` with newly closed windows' count runs.

        ``publish`` must be idempotent, since it may be retried with the same arguments.
        """

        def aggregate_batch(events: DataFrame) -> DataFrame:
            keyed_df = events.withColumn(self._key, F.when(where, F.col(self._key)))
            aggregations = {"cnt": F.count(self._key), LATEST: F.max(event_ms())}
            panes = pane_totals(
                keyed_df, ["delivery", self._key], self._window, **aggregations
            )
            return as_spans(panes, self._window)

        return self._job(aggregate_batch, publish, read_output)

    def sql_job(
        self,
        view_name: str,
        where: str,
        publish: Callable[[DataFrame, StagedDeliveries], None],
        read_output: Callable[[], DataFrame],
    ) -> StreamJob:
        """Like ``job``, but register the events as a temporary view and count them with SQL.

        Other queries may aggregate the view too. It is watermarked with the job's delay, and the
        job's end-of-input signal closes its remaining windows.
        """
        watermarked_df = self._events.withWatermark(
            "event_time", format_duration(self._delay_ms)
        )
        watermarked_df.createOrReplaceTempView(view_name)
        query = count_runs_sql(
            view_name, self._key, self._window, where, by=["delivery"]
        )

        def aggregate_batch(events: DataFrame) -> DataFrame:
            # A micro-batch runs in a separate session, where the view refers to just its rows.
            events.createOrReplaceTempView(view_name)
            return events.sparkSession.sql(query)

        return self._job(aggregate_batch, publish, read_output)

    def _job(
        self, aggregate: Callable, publish: Callable, read_output: Callable
    ) -> StreamJob:
        key, window = self._key, self._window

        def commit(staged: StagedDeliveries) -> None:
            watermark = staged.clock.now()
            counts = staged.clock.on_arrival(staged.rows.filter(F.col("cnt") > 0))
            on_time_spans = spans_after(counts, window, F.col(WATERMARK))
            spans = staged.with_carried(
                on_time_spans.select(key, FIRST_END, LAST_END, "cnt")
            )
            publish(
                sum_spans(spans_until(spans, window, watermark), [key], window), staged
            )
            open_spans = spans_after(spans, window, watermark).groupBy(
                key, FIRST_END, LAST_END
            )
            staged.carry_over(open_spans.agg(F.sum("cnt").alias("cnt")))

        return build_delivery_job(
            self._events,
            self._output,
            aggregate,
            commit,
            read_output,
            self._delay_ms,
            self._ending,
        )
