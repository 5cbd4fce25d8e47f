"""Sums and distinct counts over sliding event-time windows.

Spark's ``window`` function duplicates every event once per window before aggregating, which is 120
times for ten minutes sliding by five seconds. These operators avoid shuffling those duplicates by
using three representations:

* A **span** is a row whose measures contribute to every window from ``first_end_ms`` to
  ``last_end_ms``. Events between two window boundaries (a *pane*) share one span per key.
* A **run** is a span that holds a key's full total, so the runs of a key never overlap. They come
  from a running sum that adds each span where it starts and subtracts it after it ends.
* A **window row** has one ``window_end_ms``. Runs are exploded last, and only where needed.

To limit skew, a hot key is pre-aggregated to one row per pane before the first shuffle, and no
later group covers more than one fixed-size time bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.times import duration_ms, event_ms, floor_to, count_steps

FIRST_END = "first_end_ms"
LAST_END = "last_end_ms"
WINDOW_END = "window_end_ms"

# The time bucket and key hash columns that ``sharded_window_counts`` partitions by.
SHARD_COLUMNS = ("share_stretch", "share_hash")

# Running sums restart after this many window lengths, which bounds the rows sorted per key.
_WINDOWS_PER_TIME_BUCKET = 64


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open windows of ``size_ms`` that start at every multiple of ``slide_ms``."""

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError("the slide must be positive and no longer than the window")

    @classmethod
    def of(cls, size: str, slide: str) -> SlidingWindow:
        """Build from durations such as ``"1 hour"`` and ``"5 minutes"``."""
        return cls(duration_ms(size), duration_ms(slide))

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain a single event."""
        return -(-self.size_ms // self.slide_ms)

    @property
    def stretch_ms(self) -> int:
        """The length of the time buckets used to partition a key's rows."""
        return _WINDOWS_PER_TIME_BUCKET * self.overlap * self.slide_ms

    def require_whole_slides(self) -> None:
        """Raise ``ValueError`` unless the window size is a multiple of the slide."""
        if self.size_ms % self.slide_ms:
            raise ValueError(
                "this job needs a window length that is a multiple of the slide"
            )

    def first_end(self, time_ms: Column) -> Column:
        """Return the end of the earliest window containing ``time_ms``: the first end after it."""
        return floor_to(time_ms, self.slide_ms, origin=self.size_ms) + self.slide_ms

    def last_end(self, time_ms: Column) -> Column:
        """Return the end of the latest window containing ``time_ms``."""
        return floor_to(time_ms, self.slide_ms) + self.size_ms

    def pane_start(self, time_ms: Column) -> Column:
        """Return the latest window start or end at or before ``time_ms``."""
        start = floor_to(time_ms, self.slide_ms)
        if self.size_ms % self.slide_ms == 0:
            return start
        return F.greatest(start, floor_to(time_ms, self.slide_ms, origin=self.size_ms))

    def missed(self, time_ms: Column, watermark_ms: Column) -> Column:
        """Count the windows of ``time_ms`` that end at or before the watermark; 0 if it is null."""
        first_end_ms = self.first_end(time_ms)
        closed_range_ms = F.least(watermark_ms, self.last_end(time_ms)) - first_end_ms
        return F.when(
            watermark_ms >= first_end_ms,
            count_steps(closed_range_ms, self.slide_ms) + 1,
        ).otherwise(0)


def pane_totals(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow, **measures: Column
) -> DataFrame:
    """Aggregate events per key and pane; ``event_time`` becomes the pane's start.

    Without ``measures`` the events are counted as ``cnt``.
    """
    measures = measures or {"cnt": F.count("*")}
    pane_start = F.timestamp_millis(window.pane_start(event_ms())).alias("event_time")
    return events.groupBy(*keys, pane_start).agg(*_alias_columns(measures))


def as_spans(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Replace ``event_time`` with the range of windows that contain it."""
    bounds = {
        FIRST_END: window.first_end(event_ms()),
        LAST_END: window.last_end(event_ms()),
    }
    return panes.withColumns(bounds).drop("event_time")


def spans_after(
    spans: DataFrame, window: SlidingWindow, watermark_ms: Column
) -> DataFrame:
    """Clip spans to the windows still open at the watermark. A null watermark keeps everything."""
    first_open_end = F.greatest(FIRST_END, window.first_end(watermark_ms))
    return spans.withColumn(FIRST_END, first_open_end).filter(
        F.col(FIRST_END) <= F.col(LAST_END)
    )


def spans_until(
    spans: DataFrame, window: SlidingWindow, watermark_ms: Column
) -> DataFrame:
    """Clip spans to the windows closed by the watermark. A null watermark returns no rows."""
    last_closed_end = F.least(
        LAST_END, window.first_end(watermark_ms) - window.slide_ms
    )
    return spans.filter(F.col(FIRST_END) <= watermark_ms).withColumn(
        LAST_END, last_closed_end
    )


def with_previous_window(spans: DataFrame, window: SlidingWindow) -> DataFrame:
    """Add the measure ``prev_cnt``, which sums to the ``cnt`` of one window length earlier."""
    window.require_whole_slides()
    zero = F.lit(0).cast("bigint")
    current = F.struct(FIRST_END, LAST_END, "cnt", zero.alias("prev_cnt"))
    shifted = F.struct(
        (F.col(FIRST_END) + window.size_ms).alias(FIRST_END),
        (F.col(LAST_END) + window.size_ms).alias(LAST_END),
        zero.alias("cnt"),
        F.col("cnt").alias("prev_cnt"),
    )
    return spans.select(
        *_other_columns(spans, FIRST_END, LAST_END, "cnt"),
        F.inline(F.array(current, shifted)),
    )


def sum_spans(
    spans: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    num_partitions: int | None = None,
) -> DataFrame:
    """Convert aggregated spans to runs, summing every column except the keys and bounds.

    Windows in which all of a key's measures are zero produce no run. ``num_partitions`` overrides
    the session's shuffle partition count for the sort.
    """
    measures = {
        name: F.col(name) for name in _other_columns(spans, *keys, FIRST_END, LAST_END)
    }
    deltas = _spans_to_deltas(
        _split_by_time_bucket(spans, window), keys, window, measures, measures
    )
    if num_partitions:
        deltas = deltas.repartition(num_partitions, *keys, "stretch")
    return _running_totals(deltas, keys, window, list(measures))


def count_runs(
    events: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    num_partitions: int | None = None,
    totalled: bool = False,
    **measures: Column,
) -> DataFrame:
    """Compute runs of the event count ``cnt`` per key, or of the given additive aggregates.

    Set ``totalled`` for input pre-aggregated by ``pane_totals``; its measure columns are reused.
    """
    panes = events if totalled else pane_totals(events, keys, window, **measures)
    return sum_spans(as_spans(panes, window), keys, window, num_partitions)


def distinct_runs(
    events: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    value_col: str,
    output_col: str,
    **measures: Column,
) -> DataFrame:
    """Like ``count_runs``, adding the exact distinct count of ``value_col`` as ``output_col``.

    Nulls are not counted. A value contributes +1 when it enters the window and -1 when it leaves.
    Occurrences with overlapping spans only extend that range, so no set of values is ever built.
    """
    panes = pane_totals(events, [*keys, value_col], window, **measures)
    measure_cols = {
        name: F.col(name)
        for name in _other_columns(panes, *keys, value_col, "event_time")
    }
    order_spec = Window.partitionBy(*keys, value_col, "stretch").orderBy(
        FIRST_END, LAST_END
    )
    is_null = F.col(value_col).isNull()
    overlaps_previous = F.lag(LAST_END).over(order_spec) >= F.col(FIRST_END)
    overlaps_next = F.lead(FIRST_END).over(order_spec) <= F.col(LAST_END)
    value_spans = _split_by_time_bucket(as_spans(panes, window), window).withColumns(
        {
            "enters": F.when(is_null | overlaps_previous, 0).otherwise(1),
            "leaves": F.when(is_null | overlaps_next, 0).otherwise(1),
        }
    )
    added = {**measure_cols, output_col: F.col("enters")}
    removed = {**measure_cols, output_col: F.col("leaves")}
    deltas = (
        _spans_to_deltas(value_spans, keys, window, added, removed)
        .groupBy(*keys, "stretch", FIRST_END)
        .agg(*(F.sum(name).alias(name) for name in added))
    )
    return _running_totals(deltas, keys, window, list(added))


def explode_windows(spans: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode spans or runs into one row per window."""
    window_ends = F.explode(
        F.sequence(FIRST_END, LAST_END, F.lit(window.slide_ms))
    ).alias(WINDOW_END)
    return spans.select(window_ends, *_other_columns(spans, FIRST_END, LAST_END))


def window_counts(
    events: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    num_partitions: int | None = None,
    totalled: bool = False,
    **measures: Column,
) -> DataFrame:
    """Return one row per window and key with the count ``cnt`` or the given additive aggregates."""
    return explode_windows(
        count_runs(events, keys, window, num_partitions, totalled, **measures), window
    )


def sharded_window_counts(
    panes: DataFrame,
    key: str,
    window: SlidingWindow,
    num_partitions: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``window_counts`` from stored pane totals, range-partitioned to balance the panes.

    A partition holds a subset of the keys in one time bucket, or adjacent low-volume buckets.
    ``SHARD_COLUMNS`` identify the shard, so groupings that include them need no further shuffle.
    """

    def floor_to_bucket(window_end: Column) -> Column:
        return floor_to(window_end, window.stretch_ms, origin=window.size_ms)

    bucket_col, hash_col = SHARD_COLUMNS
    first = floor_to_bucket(window.first_end(event_ms()))
    last = floor_to_bucket(window.last_end(event_ms()))
    sharded_panes = (
        panes.withColumn(
            bucket_col, F.explode(F.sequence(first, last, F.lit(window.stretch_ms)))
        )
        .repartitionByRange(num_partitions, bucket_col, F.xxhash64(key))
        .withColumn(hash_col, F.xxhash64(key))
    )
    counts = window_counts(
        sharded_panes, [key, *by, *SHARD_COLUMNS], window, totalled=True
    )
    # Panes whose windows cross a bucket boundary are in both buckets; keep each bucket's own windows.
    return counts.filter(floor_to_bucket(F.col(WINDOW_END)) == F.col(bucket_col))


def with_window_start(df: DataFrame, window: SlidingWindow) -> DataFrame:
    """Add ``window_start_ms`` to window rows as the first column."""
    return df.select((F.col(WINDOW_END) - window.size_ms).alias("window_start_ms"), "*")


def _split_by_time_bucket(spans: DataFrame, window: SlidingWindow) -> DataFrame:
    """Add the time bucket column ``stretch``, splitting the few spans that cross a boundary."""
    bucket_ms = window.stretch_ms
    first, last = (
        floor_to(F.col(end), bucket_ms, origin=window.size_ms)
        for end in (FIRST_END, LAST_END)
    )
    buckets = F.explode(F.sequence(first, last, F.lit(bucket_ms)))
    bounds = {
        FIRST_END: F.greatest(FIRST_END, "stretch"),
        LAST_END: F.least(LAST_END, F.col("stretch") + (bucket_ms - window.slide_ms)),
    }
    return spans.withColumn("stretch", buckets).withColumns(bounds)


def _spans_to_deltas(
    spans: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    added: Mapping[str, Column],
    removed: Mapping[str, Column],
) -> DataFrame:
    """Emit two rows per span: an increment at its first window and a decrement after its last."""
    increment = F.struct(FIRST_END, *_alias_columns(added))
    decrement = F.struct(
        (F.col(LAST_END) + window.slide_ms).alias(FIRST_END),
        *_alias_columns({name: -amount for name, amount in removed.items()}),
    )
    return spans.select(*keys, "stretch", F.inline(F.array(increment, decrement)))


def _running_totals(
    deltas: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    measures: Sequence[str],
) -> DataFrame:
    order_spec = Window.partitionBy(*keys, "stretch").orderBy(FIRST_END)
    cumulative_spec = order_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = deltas.select(
        *keys,
        FIRST_END,
        (F.lead(FIRST_END).over(order_spec) - window.slide_ms).alias(LAST_END),
        *(F.sum(name).over(cumulative_spec).alias(name) for name in measures),
    )
    # When several deltas share a window, only the last produces a non-empty run.
    has_positive_measure = F.greatest(F.lit(0), *measures) > 0
    return runs.filter((F.col(FIRST_END) <= F.col(LAST_END)) & has_positive_measure)


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _other_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]
