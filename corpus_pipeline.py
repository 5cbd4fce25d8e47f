"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage consumes the output of the previous stage. Quality labels and the benchmark are read
from the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestline.llm.benchmark_leaks import drop_leaks
from crestline.llm.near_copies import drop_near_duplicates
from crestline.llm.quality import drop_low_quality
from crestline.llm.queries import quality_model, standard_mix
from crestline.llm.repeated_lines import remove_repeated_lines
from crestline.llm.steps import releasing_shuffles
from crestline.sources.scratch import new_scratch_path
from crestline.sources.tables import read_table, write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Each row is scored only on its full text, with null treated as empty. Like every stage, this
    drops non-document columns, preserves nulls in the rest, and returns no rows for empty input.
    """
    return drop_low_quality(
        _select_document_columns(docs), quality_model(spark, sf_dir)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves with no words.

    Null and empty texts are kept unchanged. Rows with the same ID and text get the same result.
    """
    deduped_df = remove_repeated_lines(_select_document_columns(docs))
    is_changed = F.col("lines_removed") > 0
    is_emptied = is_changed & ~F.col("text").rlike(r"[\p{L}\p{M}\p{N}]")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return _select_document_columns(
        deduped_df.filter(~is_emptied).withColumn("n_chars", n_chars)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate cluster.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    return drop_leaks(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time a document is sampled, with its position in the schedule.

    A null source is treated like any other source. Texts without words are never sampled.
    """
    mixed_df = standard_mix(_select_document_columns(docs)).documents()
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_near_copies),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage writes Parquet to the cluster's shared scratch directory, and the next stage reads
    it from there. Intermediate outputs are retained for inspection.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = write_table(stage_df, f"{scratch_dir}/{name}")
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENT_COLUMNS)
