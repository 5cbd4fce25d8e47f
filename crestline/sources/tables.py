"""Read and write Parquet tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crestline.functions.times import utc_date
from crestline.sources.folders import Location

LINE_SCHEMA = "line_id bigint, delivery int, line string"
SHOP_EVENT_SCHEMA = (
    "user_id bigint, item_id bigint, category_id int, behavior string, "
    "event_time timestamp, delivery int"
)
SITE_REQUEST_SCHEMA = "ip string, user_id string, event_time timestamp, method string, url string, delivery int"

# Schemas of the feed tables in a data directory, each stored as <name>.parquet.
SCHEMAS = {
    "behavior_lines": LINE_SCHEMA,
    "behavior_events": SHOP_EVENT_SCHEMA,
    "access_lines": LINE_SCHEMA,
    "access_events": SITE_REQUEST_SCHEMA,
}

_BATCH_BYTES_PER_CORE = 512 * 2**20

# By default Spark silently skips files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory, inferring the schema if it is not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a feed table directly from a data directory in size-limited micro-batches."""
    table_path = Location(spark, f"{data_dir}/{name}.parquet")
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    path = (
        table_path.path if table_path.is_folder() else f"{data_dir}/{{{name}.parquet}}"
    )
    max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(path)


def read_stored(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read the schema's columns from Parquet paths, treating missing paths as empty."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_paths = [path for path in paths if Location(spark, path).exists()]
    if existing_paths:
        return spark.read.schema(struct).parquet(*existing_paths).select(*struct.names)
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in struct
    ]
    return spark.range(1).select(*null_columns).limit(0)


def collect_delivery_ids(rows: DataFrame) -> list[int]:
    """Collect the distinct delivery IDs in ascending order."""
    return sorted(row.delivery for row in rows.select("delivery").distinct().collect())


def read_folder(
    spark: SparkSession, path: str, schema: str, delivery_id: int = 0
) -> DataFrame:
    """Read a Parquet feed from any path, using ``delivery_id`` if it has no delivery column."""
    df = spark.read.schema(schema).parquet(path)
    has_delivery_column = "delivery" in spark.read.parquet(path).columns
    return df if has_delivery_column else df.withColumn("delivery", F.lit(delivery_id))


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream a feed's Parquet files as they arrive in a folder or any of its subfolders.

    Null ``delivery`` values are derived from the file path, as they are for text input.
    """
    df = (
        spark.readStream.schema(schema)
        .options(**file_stream_options(max_files))
        .parquet(path)
    )
    if "delivery" not in df.columns:
        return df
    return df.withColumn("delivery", F.coalesce("delivery", delivery_from_path()))


def delivery_from_path(default: int = 0) -> Column:
    """Extract N from a ``delivery=N`` segment of the file path, falling back to ``default``."""
    path = F.col("_metadata.file_path")
    delivery_id = F.substring_index(F.substring_index(path, "/delivery=", -1), "/", 1)
    return F.when(path.contains("/delivery="), delivery_id.cast("int")).otherwise(
        default
    )


def file_stream_options(max_files: int | None) -> dict[str, str]:
    """Return file stream options that limit each micro-batch to ``max_files`` files, if set."""
    rate_limit = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    return {"recursiveFileLookup": "true", "maxFileAge": _MAX_FILE_AGE, **rate_limit}


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_stored(rows.sparkSession, rows.schema, path)


def write_date_partitioned_table(
    rows: DataFrame, path: str, time_ms: Column, date_col: str
) -> DataFrame:
    """Like ``write_table``, partitioned by ``date_col``, the UTC date of ``time_ms``."""
    return write_table(
        rows.withColumn(date_col, utc_date(time_ms)), path, [date_col]
    ).drop(date_col)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    superseded: Iterable[Location] = (),
) -> None:
    """Idempotently overwrite only the partitions present in ``rows``.

    Dynamic overwrite skips partitions that receive no rows, so any such partitions listed in
    ``superseded`` are emptied explicitly.
    """
    old_files = {partition: set(partition.names()) for partition in superseded}
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
    for partition, files in old_files.items():
        if files and files == set(partition.names()):
            write_table(rows.drop(*partition_by).limit(0), partition.path)
