"""Document keys, and helpers for joining per-document results back to the input rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Like ``text_or_empty``, but also replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def doc_key(*extra_cols: str) -> Column:
    """Build a key from the id and a text hash, to identify documents with null or duplicate ids.

    Keys sort by id, nulls last. ``extra_cols`` names additional columns to include in the hash.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty(), *extra_cols).alias("tag"),
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_found"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    field_cols = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(field_cols).drop(temp_col)


def join_doc_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join results to documents and add the columns returned by ``build_columns``.

    ``results_df`` must have at most one row per ``doc_key``. ``build_columns`` receives the
    matching row as a struct column, which is null for unmatched documents.
    """
    keyed_df, key = _with_doc_key(docs_df)
    result_col = unused_column_name(keyed_df)
    packed_df = results_df.select(
        F.col("doc_key").alias(key), F.struct("*").alias(result_col)
    )
    return (
        keyed_df.join(packed_df, key, "left")
        .withColumns(dict(build_columns(F.col(result_col))))
        .drop(key, result_col)
    )


def keep_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_key`` is in ``keys_df``, deduplicated by that key."""
    keyed_df, key = _with_doc_key(docs_df)
    matched_df = keyed_df.join(
        keys_df.select(F.col("doc_key").alias(key)), key, "left_semi"
    )
    return matched_df.dropDuplicates([key]).drop(key)


def drop_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_key`` is not in ``keys_df``."""
    keyed_df, key = _with_doc_key(docs_df)
    return keyed_df.join(
        keys_df.select(F.col("doc_key").alias(key)), key, "left_anti"
    ).drop(key)


def _with_doc_key(docs_df: DataFrame) -> tuple[DataFrame, str]:
    """Add the document key as a column, to avoid shuffling text just to hash it again."""
    key = unused_column_name(docs_df)
    return docs_df.withColumn(key, doc_key()), key
