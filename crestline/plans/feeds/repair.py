"""Repair quarantined behaviour lines and move them into the event table without a full reload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crestline.plans.feeds.ingest import (
    QUARANTINE_SCHEMA,
    parse_dated_events,
    loaded_folder,
    refresh_quarantine_report,
)
from crestline.sources.feeds import BehaviorFeed
from crestline.sources.folders import Location, Notebook
from crestline.sources.tables import (
    SHOP_EVENT_SCHEMA,
    collect_delivery_ids,
    read_stored,
    replace_partitions,
    write_table,
)

_FEED = BehaviorFeed()
_EVENTS_SCHEMA = f"line_id bigint, {SHOP_EVENT_SCHEMA}, repaired boolean"


def repair_line(line: Column) -> Column:
    """Fix common producer errors: semicolon delimiters, quoted fields and millisecond timestamps."""
    normalized = F.translate(line, ';"', ",")
    return F.regexp_replace(
        normalized, r"\A((?:[^,]*,){4}[0-9]{10})[0-9]{3}(?=,|\z)", "$1"
    )


def replay_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Move repairable quarantined behaviour lines into the event table and return that table.

    ``table`` is the output directory of ``load``. Repaired rows are appended with ``repaired`` set,
    and all other lines stay in quarantine unchanged. An interrupted run is completed by the next
    one, so every line ends up in exactly one of the two tables.
    """
    output_dir = loaded_folder(spark, table)
    staging_dir = output_dir / "_replay" / "lines"
    state_store = Notebook(output_dir / "_replay" / "begun")

    def apply_pending_replay() -> None:
        if state := state_store.read():
            _move_repaired_lines(
                read_stored(spark, QUARANTINE_SCHEMA, staging_dir.path),
                state["deliveries"],
                output_dir,
            )
            state_store.write(None)

    apply_pending_replay()
    quarantine = read_stored(spark, QUARANTINE_SCHEMA, (output_dir / "quarantine").path)
    lines = quarantine.filter(F.col("feed") == _FEED.name)
    if deliveries := collect_delivery_ids(_FEED.events(_with_repaired_lines(lines))):
        # Update both tables from a staged copy, which survives a failure between the two writes.
        write_table(lines.filter(F.col("delivery").isin(deliveries)), staging_dir.path)
        state_store.write({"deliveries": deliveries})
        apply_pending_replay()
    return _events(output_dir)


def _events(output_dir: Location) -> DataFrame:
    path = (output_dir / f"{_FEED.name}_events").path
    return read_stored(output_dir.spark, _EVENTS_SCHEMA, path).fillna(
        False, ["repaired"]
    )


def _with_repaired_lines(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "delivery", repair_line(F.col("line")).alias("line"))


def _move_repaired_lines(
    lines: DataFrame, deliveries: list[int], output_dir: Location
) -> None:
    join_keys = ["delivery", "line_id"]
    repaired = parse_dated_events(_with_repaired_lines(lines), _FEED).withColumn(
        "repaired", F.lit(True)
    )
    existing = _events(output_dir).filter(
        F.col("repaired") & F.col("delivery").isin(deliveries)
    )
    writer = repaired.join(existing, join_keys, "left_anti").write.partitionBy(
        "event_date", "delivery"
    )
    writer.mode("append").parquet((output_dir / f"{_FEED.name}_events").path)

    quarantine_dir = output_dir / "quarantine"
    partition_dirs = [
        quarantine_dir / f"feed={_FEED.name}" / f"delivery={delivery}"
        for delivery in deliveries
    ]
    remaining = lines.join(repaired, join_keys, "left_anti")
    replace_partitions(
        remaining, quarantine_dir.path, ["feed", "delivery"], partition_dirs
    )
    refresh_quarantine_report(output_dir)
