"""Request log retention: expire raw requests and archive them as anonymized counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestline.functions.times import DAY, event_ms, floor_to, utc_date
from crestline.plans.presets import PAGE_WINDOW
from crestline.sources.folders import Location, Notebook, claim_output_folder
from crestline.sources.periods import PeriodTable
from crestline.sources.register import DeliveryRegistry
from crestline.sources.tables import SITE_REQUEST_SCHEMA, read_stored, write_table

_ARCHIVE_KEYS = ("time_ms", "method", "url")


def store_requests(requests: DataFrame, output: str) -> DataFrame:
    """Append new deliveries to the ``requests`` log table, partitioned by UTC date.

    A delivery is never ingested twice, even after its requests have expired. Returns the full log.
    """
    folder = _open_log_folder(requests.sparkSession, output)
    dated_requests = requests.withColumn("event_date", utc_date(event_ms()))
    with DeliveryRegistry(folder / "_deliveries").taking_in(requests) as pending:
        pending.store(dated_requests, folder / "requests", ["event_date"])
    return _read_log(folder).drop("event_date")


def expire_requests(
    spark: SparkSession, table: str, archive: str, *, cutoff: date
) -> DataFrame:
    """Replace requests before the UTC date ``cutoff`` with counts that omit IPs and user IDs.

    ``table`` is the output folder of ``store-requests``. The ``counts`` table in ``archive`` is
    aggregated by five-second bucket, method and URL, which is enough to rebuild any page ranking.
    Requests without a timestamp are retained. Old requests ingested later are archived by the next
    run, which also completes an interrupted run. Returns the union of both tables, with ``tier``
    identifying the source of each row.
    """
    folder = _open_log_folder(spark, table)
    archive_table = _open_archive_table(spark, archive)
    expired = _read_log(folder).filter(F.col("event_date") < cutoff)
    expired_dates = expired.select(
        F.col("event_date").cast("string"), F.unix_date("event_date")
    )
    if days := dict(expired_dates.distinct().collect()):
        version = max(archive_table.merged_versions(), default=-1) + 1
        _expiry(folder).write({"archive": archive, "version": version, "days": days})
        _complete_expiry(folder)

    raw = _read_log(folder).withColumns(
        {"time_ms": event_ms(), "requests": F.lit(1).cast("bigint")}
    )
    return (
        raw.withColumn("tier", F.lit("raw"))
        .unionByName(
            archive_table.read().withColumn("tier", F.lit("archive")),
            allowMissingColumns=True,
        )
        .select("tier", *_ARCHIVE_KEYS, "ip", "user_id", "delivery", "requests")
    )


def _open_log_folder(spark: SparkSession, path: str) -> Location:
    """Claim and return the log folder, completing any pending expiry."""
    folder = claim_output_folder(spark, path, "request log")
    _complete_expiry(folder)
    return folder


def _read_log(folder: Location) -> DataFrame:
    path = (folder / "requests").path
    return read_stored(folder.spark, f"{SITE_REQUEST_SCHEMA}, event_date date", path)


def _open_archive_table(spark: SparkSession, path: str) -> PeriodTable:
    folder = claim_output_folder(spark, path, "request archive") / "counts"
    schema = "time_ms bigint, method string, url string, requests bigint"
    return PeriodTable(folder, schema, F.col("time_ms"), DAY)


def _expiry(folder: Location) -> Notebook:
    return Notebook(folder / "_expiry")


def _complete_expiry(folder: Location) -> None:
    """Archive counts for the pending dates (idempotent per version), then clear their partitions."""
    if not (pending := _expiry(folder).read()):
        return

    def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy(*_ARCHIVE_KEYS)
            .agg(F.sum("requests").alias("requests"))
        )

    expired = _read_log(folder).filter(
        F.unix_date("event_date").isin(*pending["days"].values())
    )
    time_bucket = floor_to(event_ms(), PAGE_WINDOW.slide_ms).alias("time_ms")
    anonymized = expired.select(
        time_bucket, "method", "url", F.lit(1).alias("requests")
    )
    periods = [day * DAY for day in pending["days"].values()]
    _open_archive_table(folder.spark, pending["archive"]).merge(
        anonymized, merge_counts, pending["version"], periods
    )

    empty_df = read_stored(folder.spark, SITE_REQUEST_SCHEMA)
    for day in pending["days"]:
        write_table(
            empty_df, (folder / "requests" / f"event_date={day}").path, ["delivery"]
        )
    _expiry(folder).write(None)
