"""Read folders of headerless text files as rows of ``line_id``, ``delivery`` and ``line``.

Files under a folder named ``delivery=N`` belong to delivery N. All other files belong to a
single fallback delivery, 0 by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crestline.operators.joins import LookupTable
from crestline.sources.scratch import materialize
from crestline.sources.tables import file_stream_options, delivery_from_path

# Keeps line IDs within bigint range for date-based delivery IDs such as 20240307.
LINE_IDS_PER_DELIVERY = 10**11


def read_lines(
    spark: SparkSession, path: str, numbered: bool = False, delivery: int = 0
) -> DataFrame:
    """Recursively read all text files under a folder.

    If ``numbered`` is set, which requires a checkpoint, ``line_id`` is ``delivery * 10**11`` plus
    the 1-based line number within the delivery, ordered by file path and position. IDs are thus
    unique across deliveries, regardless of which are read together. Otherwise ``line_id`` is null.
    """
    text = spark.read.text(path, recursiveFileLookup=True)
    return (_with_line_ids if numbered else _with_null_line_ids)(
        text, delivery_from_path(delivery)
    )


def stream_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream text files arriving under a folder, with a ``file`` column and a null ``line_id``."""
    text = spark.readStream.options(**file_stream_options(max_files)).text(path)
    return _with_null_line_ids(
        text, delivery_from_path(), F.col("_metadata.file_path").alias("file")
    )


def _with_null_line_ids(text: DataFrame, delivery: Column, *more: Column) -> DataFrame:
    line_id = F.lit(None).cast("bigint").alias("line_id")
    return text.select(
        line_id, delivery.alias("delivery"), F.col("value").alias("line"), *more
    )


def _with_line_ids(text: DataFrame, delivery: Column) -> DataFrame:
    """Assign line IDs without sorting the lines, since a task reads each file split in order."""
    split_keys = ["delivery", "file", "offset"]
    # Materialize because a second scan may split the files differently.
    lines = materialize(
        text.select(
            delivery.alias("delivery"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    # The only sort is over one row per split.
    running_total = F.sum("lines").over(
        Window.partitionBy("delivery").orderBy("file", "offset")
    )
    base_line_id = (
        F.col("delivery") * LINE_IDS_PER_DELIVERY + running_total - F.col("lines")
    )
    id_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .select(*split_keys, (base_line_id + 1 - F.col("first_serial")).alias("shift"))
    )
    line_id = (F.col("serial") + F.col("shift")).alias("line_id")
    return (
        LookupTable(id_offsets)
        .join(lines, split_keys)
        .select(line_id, "delivery", "line")
    )
