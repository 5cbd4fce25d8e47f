"""Spark SQL query builders for sliding top-N, for use with views instead of DataFrames.

View names, keys and predicates are SQL fragments and are interpolated without escaping.
"""

from __future__ import annotations

from collections.abc import Sequence

from crestline.functions.times import format_duration
from crestline.operators.windows import SlidingWindow

_WINDOW_COUNTS_SQL = """\
SELECT unix_millis(window.end) AS window_end_ms, {key}, count({key}) AS cnt
-- Unwanted rows lose their key instead of being filtered, so they still move a watermark.
FROM (SELECT event_time, CASE WHEN {where} THEN {key} END AS {key} FROM {view})
GROUP BY window(event_time, '{size}', '{slide}'), {key}
HAVING cnt > 0"""

_RANK_COUNTS_SQL = """\
SELECT window_end_ms, CAST(row_num AS BIGINT) AS row_num, {key}, cnt
FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, {key}) AS row_num
  FROM {counts}
)
WHERE row_num <= {n}"""

_COUNT_RUNS_SQL = """\
WITH timed AS (
  -- Unwanted rows lose their key instead of being filtered, so their time still counts.
  SELECT {by}CASE WHEN {where} THEN {key} END AS {key}, unix_millis(event_time) AS time_ms
  FROM {view}
),
-- Events that lie in the same windows are counted together.
panes AS (
  SELECT {by}{key}, count({key}) AS cnt, max(time_ms) AS latest_ms,
         time_ms - pmod(time_ms - {size}, {slide}) + {slide} AS first_end,
         time_ms - pmod(time_ms, {slide}) + {size} AS last_end
  FROM timed
  GROUP BY ALL
),
-- A key's count steps up at a pane's first window and down after its last. Each stretch of
-- windows starts again from nothing, so no task sorts the whole history of a busy key.
steps AS (
  SELECT {by}{key}, latest_ms, stretch, step_at, step
  FROM panes
  LATERAL VIEW explode(sequence(first_end - pmod(first_end - {size}, {stretch}),
                                last_end, {stretch})) AS stretch
  LATERAL VIEW stack(2, greatest(first_end, stretch), cnt,
                        least(last_end + {slide}, stretch + {stretch}), -cnt) AS step_at, step
)
SELECT {by}{key}, step_at AS first_end_ms,
       lead(step_at) OVER (PARTITION BY {by}{key}, stretch ORDER BY step_at) - {slide}
         AS last_end_ms,
       sum(step) OVER (PARTITION BY {by}{key}, stretch ORDER BY step_at ROWS UNBOUNDED PRECEDING)
         AS cnt,
       latest_ms
FROM steps"""

_RANK_RUNS_SQL = """\
-- Two pieces whose length is a power of two cover a run of windows with the same count.
WITH pieces AS (
  SELECT {key}, cnt, reach,
         explode(array_distinct(array(first_end_ms, last_end_ms - reach))) AS first_end
  FROM (
    SELECT *, (last_end_ms - first_end_ms) div {slide} + 1 AS windows,
           (shiftleft(1L, int(log2(windows + 0.5D))) - 1) * {slide} AS reach
    FROM {runs}
    WHERE cnt > 0 AND first_end_ms <= last_end_ms
  )
),
-- Only the best of equal pieces can be listed, so only they are expanded to windows.
counts AS (
  SELECT {key}, cnt, explode(sequence(first_end, first_end + reach, {slide})) AS window_end_ms
  FROM (
    SELECT *, row_number() OVER (PARTITION BY first_end, reach ORDER BY cnt DESC, {key}) AS place
    FROM pieces
  )
  WHERE place <= {n}
)
SELECT DISTINCT window_end_ms, CAST(row_num AS BIGINT) AS row_num, {key}, cnt
FROM (
  SELECT *, dense_rank() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, {key}) AS row_num
  FROM counts
)
WHERE row_num <= {n}"""


def window_counts_sql(
    view: str, key: str, window: SlidingWindow, where: str = "true"
) -> str:
    """Build SQL to count per key and Spark ``window``; also valid on a watermarked stream."""
    size = format_duration(window.size_ms)
    slide = format_duration(window.slide_ms)
    return _WINDOW_COUNTS_SQL.format(
        view=view, key=key, where=where, size=size, slide=slide
    )


def rank_counts_sql(counts_view: str, key: str, n: int) -> str:
    """Build SQL to select each window's top ``n`` from a view of window counts."""
    return _RANK_COUNTS_SQL.format(counts=counts_view, key=key, n=n)


def count_runs_sql(
    view: str,
    key: str,
    window: SlidingWindow,
    where: str = "true",
    by: Sequence[str] = (),
) -> str:
    """Build SQL for windowed counts per key and ``by`` group, without duplicating rows per window.

    Each row gives a key's ``cnt`` in all windows from ``first_end_ms`` to ``last_end_ms``, a range
    that may be empty. The maximum ``latest_ms`` is the latest time of any event, counted or not.
    """
    durations = {
        "size": window.size_ms,
        "slide": window.slide_ms,
        "stretch": window.stretch_ms,
    }
    group_prefix = "".join(f"{name}, " for name in by)
    return _COUNT_RUNS_SQL.format(
        view=view, key=key, where=where, by=group_prefix, **durations
    )


def rank_runs_sql(runs_view: str, key: str, window: SlidingWindow, n: int) -> str:
    """Build SQL to select each window's top ``n`` from a view of ``count_runs_sql`` results."""
    return _RANK_RUNS_SQL.format(runs=runs_view, key=key, n=n, slide=window.slide_ms)


def rank_events_sql(
    view: str, key: str, window: SlidingWindow, n: int, where: str = "true"
) -> str:
    """Build SQL to select each window's top ``n`` from a view of stored events."""
    runs_sql = count_runs_sql(f"(SELECT * FROM {view} WHERE {where})", key, window)
    return rank_runs_sql(f"(\n{runs_sql}\n)", key, window, n)
