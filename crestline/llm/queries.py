"""Queries that run each operator with production settings on a data directory's corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crestline.llm.benchmark_leaks import flag_leaks
from crestline.llm.convnet import ByteNet
from crestline.llm.exact_copies import find_exact_duplicates
from crestline.llm.language import identify_languages, train_language_model
from crestline.llm.mixing import MixPlan, cycled_weights, mix_sources
from crestline.llm.near_copies import find_near_duplicates
from crestline.llm.pii import find_pii
from crestline.llm.quality import score_quality, train_quality_model
from crestline.llm.repeated_lines import remove_repeated_lines
from crestline.sources.tables import read_table

_CORE_PII_KINDS = ("email", "ip", "card", "phone")

# DuckDB SQL equivalent of ``exact_dedup``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def is_held_out() -> Column:
    """Flag the third of documents held out from all training, chosen deterministically by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> ByteNet:
    """Train the quality classifier on the labels in ``data_dir``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, cycling source weights 5, 2, 1, capped at two epochs."""
    return mix_sources(docs, cycled_weights(docs, (5, 2, 1)), share=1.5, max_epochs=2)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(fields, ",")

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _CORE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_CORE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("max_score"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "doc_key"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mix, along with its source's target."""
    return standard_mix(read_table(spark, data_dir, "documents")).usage()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "lines_removed")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    duplicates = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep_largest=True
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_leaks(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "overlap"
    )
