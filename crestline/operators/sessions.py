"""Sessionization: split each actor's events into sessions at inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.times import event_ms, floor_to
from crestline.operators.joins import LookupTable


def aggregate_session_values(
    events: DataFrame, actor_col: str, value_col: str, gap_ms: int
) -> DataFrame:
    """Compute ``first_time``, ``last_time`` and ``cnt`` per session and distinct ``value_col``.

    A gap longer than ``gap_ms`` starts a new session, identified by ``actor_col`` and
    ``session_start``. No such gap fits inside a time bucket of that length, so sessions are derived
    from two timestamps per actor and bucket, which avoids sorting all events of a hot key.
    """
    bucketed = events.withColumn("slot", floor_to(event_ms(), gap_ms))
    time_bounds = (
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    actor_window = Window.partitionBy(actor_col).orderBy("slot")
    inactivity_us = F.unix_micros("first_time") - F.unix_micros(
        F.lag("last_time").over(actor_window)
    )
    new_session_start = F.when(inactivity_us <= gap_ms * 1000, None).otherwise(
        F.col("first_time")
    )
    sessions = (
        bucketed.groupBy(actor_col, "slot")
        .agg(*time_bounds)
        .withColumn("opening", new_session_start)
        .select(
            actor_col,
            "slot",
            F.max("opening").over(actor_window).alias("session_start"),
        )
    )
    value_stats = bucketed.groupBy(actor_col, "slot", value_col).agg(
        *time_bounds, F.count("*").alias("cnt")
    )
    return (
        LookupTable(sessions)
        .join(value_stats, [actor_col, "slot"])
        .groupBy(actor_col, "session_start", value_col)
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("cnt").alias("cnt"),
        )
    )
