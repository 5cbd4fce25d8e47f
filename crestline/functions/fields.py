"""Strict parsers for fields in raw input lines. Each parser returns null for invalid input."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from crestline.functions.times import HOUR, MINUTE

LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"

_INTEGER = r" *[+-]?[0-9]+ *"
# 0 to 9999999999. Larger values are nearly always milliseconds that were sent by mistake.
_EPOCH_SECONDS = r" *(?:[+]?0*[0-9]{1,10}|-0+) *"
_LOG_TIME = (
    r"[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_UTC_OFFSET = r"[+-](?:0[0-9]|1[0-4])[0-5][0-9]"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer that fits ``sql_type``, allowing space padding."""
    return F.when(_matches_fully(text, _INTEGER), text.try_cast(sql_type))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds from 0 to 9999999999 into a timestamp."""
    return F.when(
        _matches_fully(text, _EPOCH_SECONDS),
        F.timestamp_seconds(text.try_cast("bigint")),
    )


def parse_log_time(text: Column, offset_ms: Column) -> Column:
    """Parse a zero-padded log timestamp whose local time is ``offset_ms`` ahead of UTC."""
    parsed_as_utc = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(LOG_TIME_FORMAT + "X")
    )
    timestamp = F.timestamp_millis(F.unix_millis(parsed_as_utc) - offset_ms)
    return F.when(_matches_fully(text, _LOG_TIME), timestamp)


def parse_utc_offset_ms(text: Column) -> Column:
    """Parse a ``+HHMM`` or ``-HHMM`` offset into milliseconds ahead of UTC."""
    hhmm = text.try_cast("int")
    offset_ms = (hhmm / 100).cast("int") * HOUR + hhmm % 100 * MINUTE
    return F.when(_matches_fully(text, _UTC_OFFSET), offset_ms)


def checked_utc_offset(text: str) -> str:
    """Return the offset unchanged, or raise ``ValueError`` if it is not ``+HHMM`` or ``-HHMM``."""
    if not re.fullmatch(_UTC_OFFSET, text):
        raise ValueError(f"{text!r} is not a UTC offset like '+0800'")
    return text
