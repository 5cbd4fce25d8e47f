"""Run the ingestion and profiling jobs with default parameters on the tables in a data directory.

Jobs that write output use a new scratch directory. ``_ms`` columns are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestline.functions.times import event_ms
from crestline.operators.windows import SlidingWindow
from crestline.plans.feeds import custom, disorder, ingest, repair
from crestline.plans.presets import ITEM_WINDOW
from crestline.sources.feeds import AccessFeed, BehaviorFeed, Feed
from crestline.sources.scratch import new_scratch_path
from crestline.sources.tables import read_table, stream_table
from crestline.streaming.replay import backfill

_BEHAVIOR, _ACCESS = BehaviorFeed(), AccessFeed()


def _lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, f"{feed.name}_lines")


def _loaded(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    events = ingest.load_lines(
        _lines(spark, data_dir, feed), new_scratch_path(spark), feed=feed
    )
    events_with_millis = events.withColumn("event_time", event_ms()).drop("event_date")
    return events_with_millis.withColumnRenamed("event_time", "event_time_ms")


def ingest_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load behaviour lines into a typed, date-partitioned table, quarantining invalid lines."""
    return _loaded(spark, data_dir, _BEHAVIOR)


def ingest_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access log into a typed, date-partitioned table, quarantining invalid lines."""
    return _loaded(spark, data_dir, _ACCESS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines of both feeds with their rejection reasons, for repair."""
    output = new_scratch_path(spark)
    ingest.quarantine_lines(_lines(spark, data_dir, _BEHAVIOR), output, feed=_BEHAVIOR)
    return ingest.quarantine_lines(
        _lines(spark, data_dir, _ACCESS), output, feed=_ACCESS
    )


def replay_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded behaviour events after replaying the repairable quarantined lines."""
    output = new_scratch_path(spark)
    ingest.load_lines(_lines(spark, data_dir, _BEHAVIOR), output, feed=_BEHAVIOR)
    columns = (
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        event_ms().alias("event_time_ms"),
    )
    events = repair.replay_quarantine(spark, output)
    return events.select("line_id", "delivery", *columns, "repaired")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines per feed and reason, to show which errors to fix first."""
    shop_invalid, site_invalid = (
        feed.bad_lines(_lines(spark, data_dir, feed)) for feed in (_BEHAVIOR, _ACCESS)
    )
    return ingest.summarize_bad_lines(shop_invalid.unionByName(site_invalid))


def strict_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds, all-or-nothing per delivery, and return the ``ledger`` audit table."""
    output = new_scratch_path(spark)
    ingest.load_whole_deliveries(
        _lines(spark, data_dir, _BEHAVIOR), output, feed=_BEHAVIOR
    )
    return ingest.load_whole_deliveries(
        _lines(spark, data_dir, _ACCESS), output, feed=_ACCESS
    )


def ingest_feeds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lines of both feeds into typed tables and return their hourly totals."""
    streams = (
        stream_table(spark, data_dir, table)
        for table in ("behavior_lines", "access_lines")
    )
    return backfill(ingest.stream_both_feeds, *streams)


def arrival_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log lines that page streams would drop at watermark delays of 0 to 1 hour."""
    return disorder.profile_disorder(_lines(spark, data_dir, _ACCESS), feed=_ACCESS)


def behavior_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the behaviour lines that item streams would drop at watermark delays of 0 to 6 hours."""
    lines = _lines(spark, data_dir, _BEHAVIOR)
    delays = (0, 300, 3600, 21600)
    return disorder.profile_disorder(
        lines, feed=_BEHAVIOR, window=ITEM_WINDOW, delays=delays
    )


def runaway_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clock-skewed events that would close windows early, per feed and delivery."""

    def audit_feed(feed: Feed) -> DataFrame:
        events = read_table(spark, data_dir, f"{feed.name}_events")
        return disorder.audit_clocks(events).select(F.lit(feed.name).alias("feed"), "*")

    return audit_feed(_BEHAVIOR).unionByName(audit_feed(_ACCESS))


def top_keys_custom_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active users in ``events`` per 24-hour window sliding by five hours."""
    window = SlidingWindow.of("24 hours", "5 hours")
    events = read_table(spark, data_dir, "events")
    return custom.rank_any_key(events, time_column="ts", key="user_id", window=window)
