"""Ingest raw lines into typed tables in permissive, strict or streaming mode.

Each feed has its own table ``<feed>_events`` in the output directory, with the schema that
downstream jobs expect. Each of the three modes needs its own output directory.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestline.functions.times import HOUR, event_ms, floor_to, utc_date
from crestline.sources.feeds import AccessFeed, BehaviorFeed, Feed
from crestline.sources.folders import Location, claim_output_folder
from crestline.sources.register import (
    DeliveryConflictError,
    DeliveryRegistry,
    PendingDeliveries,
)
from crestline.sources.scratch import materialize
from crestline.sources.tables import (
    collect_delivery_ids,
    read_stored,
    replace_partitions,
    write_table,
)
from crestline.streaming.job import StreamJob, append_to_table

QUARANTINE_SCHEMA = (
    "feed string, line_id bigint, delivery int, reason string, line string"
)
LEDGER_SCHEMA = (
    "feed string, delivery int, total_lines bigint, bad_lines bigint, first_bad_line_id bigint, "
    "status string, stored_rows bigint"
)


def loaded_folder(spark: SparkSession, output: str) -> Location:
    """Claim and return the directory where ``load_lines`` writes its tables."""
    return claim_output_folder(spark, output, "load")


def load_lines(
    lines: DataFrame, output: str, *, feed: Feed, replace: bool = False
) -> DataFrame:
    """Write valid lines to the event table, quarantine invalid ones, and return the table.

    The table is partitioned by UTC date and delivery. Reloading an unchanged delivery leaves its
    files untouched. Different lines under an existing delivery ID are rejected unless ``replace``
    is set. Streaming readers of the table see a replacement as additional rows, so restart them
    from scratch.
    """
    output_dir = loaded_folder(lines.sparkSession, output)
    events = parse_dated_events(lines, feed)
    table_dir = output_dir / f"{feed.name}_events"
    with _ingest_context(lines, output_dir, feed, replace) as pending:
        pending.store(events, table_dir, ["event_date"])
        pending.store(feed.bad_lines(lines), output_dir / "quarantine", ["feed"])
        refresh_quarantine_report(output_dir)
    return read_stored(table_dir.spark, events.schema, table_dir.path)


def quarantine_lines(
    lines: DataFrame, output: str, *, feed: Feed, replace: bool = False
) -> DataFrame:
    """Write invalid lines unchanged to ``quarantine`` and return that table for all feeds.

    Counts per feed and reason are written to ``quarantine_report``.
    """
    output_dir = claim_output_folder(lines.sparkSession, output, "quarantine")
    with _ingest_context(lines, output_dir, feed, replace) as pending:
        pending.store(feed.bad_lines(lines), output_dir / "quarantine", ["feed"])
        return refresh_quarantine_report(output_dir)


def refresh_quarantine_report(output_dir: Location) -> DataFrame:
    """Rebuild ``quarantine_report`` and return the quarantine table."""
    quarantine = read_stored(
        output_dir.spark, QUARANTINE_SCHEMA, (output_dir / "quarantine").path
    )
    write_table(
        summarize_bad_lines(quarantine), (output_dir / "quarantine_report").path
    )
    return quarantine


def summarize_bad_lines(bad_lines: DataFrame) -> DataFrame:
    """Count invalid lines per feed and reason, with the first line ID as an example."""
    return bad_lines.groupBy("feed", "reason").agg(
        F.count("*").alias("bad_lines"), F.min("line_id").alias("first_line_id")
    )


def load_whole_deliveries(
    lines: DataFrame, output: str, *, feed: Feed, replace: bool = False
) -> DataFrame:
    """Load only fully valid deliveries and return the ``ledger`` audit table for all feeds.

    Every line is validated before anything is written, and each delivery is written as one
    partition. Failed deliveries can be retried. Loaded deliveries are skipped if unchanged;
    different lines under the same ID are rejected unless all are valid and ``replace`` is set.
    """
    spark = lines.sparkSession
    output_dir = claim_output_folder(spark, output, "strict load")
    table_dir = output_dir / f"{feed.name}_events"
    ledger_dir = output_dir / "ledger"
    audit = materialize(
        feed.verdicts(lines)
        .groupBy("feed", "delivery")
        .agg(
            F.count("*").alias("total_lines"),
            F.count("reason").alias("bad_lines"),
            F.min(F.when(F.isnotnull("reason"), F.col("line_id"))).alias(
                "first_bad_line_id"
            ),
        )
        .withColumn(
            "status", F.when(F.col("bad_lines") == 0, "loaded").otherwise("failed")
        )
    )
    failed_ids = collect_delivery_ids(audit.filter(F.col("status") == "failed"))
    if conflicting_ids := set(failed_ids).intersection(
        _delivery_register(output_dir, feed).numbers()
    ):
        raise DeliveryConflictError(
            f"delivery {min(conflicting_ids)} is already stored with other rows"
        )

    is_valid_delivery = ~F.col("delivery").isin(failed_ids)
    events = parse_dated_events(lines.filter(is_valid_delivery), feed, strict=True)
    with _ingest_context(
        lines.filter(is_valid_delivery), output_dir, feed, replace
    ) as pending:
        pending.store(events, table_dir)

    stored = read_stored(spark, events.schema, table_dir.path)
    row_counts = (
        stored.filter(F.col("delivery").isin(collect_delivery_ids(audit)))
        .groupBy("delivery")
        .count()
    )
    ledger_entries = audit.join(
        row_counts.withColumnRenamed("count", "stored_rows"), "delivery", "left"
    )
    replace_partitions(
        ledger_entries.fillna(0, ["stored_rows"]), ledger_dir.path, ["feed", "delivery"]
    )
    return read_stored(spark, LEDGER_SCHEMA, ledger_dir.path)


def stream_lines_into_tables(lines: DataFrame, output: str, *, feed: Feed) -> StreamJob:
    """Append each incoming line exactly once to ``<feed>_events`` or ``<feed>_quarantine``."""
    output_dir = claim_output_folder(lines.sparkSession, output, "streamed load")
    events = parse_dated_events(lines, feed)
    writers = [
        append_to_table(events, output_dir, f"{feed.name}_events").partitionBy(
            "event_date"
        ),
        append_to_table(feed.bad_lines(lines), output_dir, f"{feed.name}_quarantine"),
    ]

    def read_events() -> DataFrame:
        return read_stored(
            output_dir.spark, events.schema, (output_dir / f"{feed.name}_events").path
        )

    return StreamJob(output_dir.spark, writers, read_events)


def hourly_totals(events: DataFrame, feed: Feed) -> DataFrame:
    """Return row counts and line ID ranges per delivery and UTC hour, for source reconciliation."""
    hour_start = floor_to(event_ms(), HOUR).alias("hour_start_ms")
    return events.groupBy(F.lit(feed.name).alias("feed"), "delivery", hour_start).agg(
        F.count("*").alias("stored_rows"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


def stream_both_feeds(
    behavior_lines: DataFrame, access_lines: DataFrame, output: str
) -> StreamJob:
    """Ingest both feeds in one streaming job whose result is the hourly totals of their tables."""
    shop_job = stream_lines_into_tables(behavior_lines, output, feed=BehaviorFeed())
    site_job = stream_lines_into_tables(access_lines, output, feed=AccessFeed())

    def compute_totals() -> DataFrame:
        shop_totals = hourly_totals(shop_job.published(), BehaviorFeed())
        return shop_totals.unionByName(
            hourly_totals(site_job.published(), AccessFeed())
        )

    return StreamJob(
        shop_job.spark, [*shop_job.writers, *site_job.writers], compute_totals
    )


def parse_dated_events(lines: DataFrame, feed: Feed, strict: bool = False) -> DataFrame:
    """Parse valid lines into typed events and add their UTC ``event_date``."""
    return feed.events(lines, strict).withColumn("event_date", utc_date(event_ms()))


def _delivery_register(output_dir: Location, feed: Feed) -> DeliveryRegistry:
    return DeliveryRegistry(output_dir / "_deliveries" / feed.name)


def _ingest_context(
    lines: DataFrame, output_dir: Location, feed: Feed, replace: bool
) -> AbstractContextManager[PendingDeliveries]:
    # Include the feed config: the same lines parse to different events in another time zone.
    lines_with_config = lines.select(
        "line_id", "delivery", "line", F.lit(repr(feed)).alias("reading")
    )
    return _delivery_register(output_dir, feed).taking_in(lines_with_config, replace)
