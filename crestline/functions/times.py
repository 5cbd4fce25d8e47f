"""Time helpers that use epoch milliseconds so results never depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# 1970-01-05, the first Monday after the epoch.
FIRST_MONDAY = 4 * DAY

_UNITS = {
    "millisecond": 1,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": WEEK,
}
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def duration_ms(text: str) -> int:
    """Parse a duration such as ``"5 minutes"`` into milliseconds."""
    match = re.fullmatch(r"([0-9]+) *([a-z]+?)s?", text.strip().lower())
    if not match or match[2] not in _UNITS:
        raise ValueError(
            f"{text!r} is not a duration like '5 minutes'; units: {', '.join(_UNITS)}"
        )
    return int(match[1]) * _UNITS[match[2]]


def format_duration(milliseconds: int) -> str:
    """Format a duration in its largest exact unit, parseable by ``duration_ms`` and Spark."""
    unit = max(
        (name for name in _UNITS if milliseconds % _UNITS[name] == 0), key=_UNITS.get
    )
    count = milliseconds // _UNITS[unit]
    return f"{count} {unit}{'' if count == 1 else 's'}" if count else "0 seconds"


def event_ms() -> Column:
    """Return the ``event_time`` column as integer epoch milliseconds."""
    return F.unix_millis("event_time")


def floor_to(time: Column, step: int, origin: int = 0) -> Column:
    """Round ``time`` down to the nearest ``origin + i * step``, including times before 1970."""
    offset = origin % step
    return time - F.pmod(time - offset if offset else time, F.lit(step))


def count_steps(duration: Column, step: int) -> Column:
    """Return the number of whole steps in a non-negative duration."""
    return F.call_function("div", duration, F.lit(step))


def hour_of_day(time_ms: Column) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return count_steps(F.pmod(time_ms, F.lit(DAY)), HOUR).cast("int")


def utc_date(time_ms: Column) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(count_steps(floor_to(time_ms, DAY), DAY).cast("int"))


def format_utc_time(time_ms: Column) -> Column:
    """Format a time in UTC with at least one fractional digit, like ``2024-03-07 01:05:00.0``."""
    elapsed = F.expr("INTERVAL '0.001' SECOND") * time_ms
    text = (F.expr(_NTZ_EPOCH) + elapsed).cast("string")
    return F.concat(text, F.when(time_ms % SECOND == 0, ".0").otherwise(""))


def as_utc_timestamp(df: DataFrame, column: str) -> Column:
    """Return a timestamp column as ``TimestampType``, interpreting ``TIMESTAMP_NTZ`` as UTC."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return F.col(column)
    if isinstance(data_type, TimestampNTZType):
        seconds = (F.col(column) - F.expr(_NTZ_EPOCH)).cast("decimal(20, 6)")
        return F.timestamp_seconds(seconds)
    raise TypeError(f"column {column!r} is {data_type.simpleString()}, not a timestamp")
