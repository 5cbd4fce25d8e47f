"""Exact deduplication by tree-merging sorted runs of digests, using only built-in functions.

Rows are hash-partitioned into ranks, and each rank sorts its digests into one run. At each level,
groups of ``fan_in`` ranks range-partition their runs on the same digest boundaries, and the slices
of each range are merged. Every digest range is therefore reduced by its own binomial tree, so no
root holds all digests and runs stay at about ``run_length`` entries on every level. Each merge
collapses equal digests, so even a text that makes up a third of the corpus takes one entry per run.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.llm.documents import doc_key, keep_documents, text_or_empty
from crestline.llm.expressions import let
from crestline.llm.steps import checkpoint_rows
from crestline.operators.joins import LookupTable

Normalizer = Callable[[Column], Column]

_FINGERPRINT = ("digest", "witness")
_RANGE_BITS = 48


def unchanged(text: Column) -> Column:
    """Return the text as is, so only identical texts match."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, then collapse and trim whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = unchanged,
    keep_largest: bool = False,
    fan_in: int = 8,
    run_length: int = 1024,
) -> DataFrame:
    """Group documents by normalized text and flag the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``doc_key`` for every
    input row. Each group keeps the row with the smallest id, or the largest if ``keep_largest`` is
    set. ``digest`` is the SHA-256 of the normalized text. Merges verify equal digests against a
    second, independent hash, and a final check compares each group's texts byte for byte, so a
    collision fails the job instead of dropping a document.

    Null text is treated as empty, and long text is hashed without truncation. Repeated rows are
    counted individually, and exactly one row per group is kept even when ids tie. A row with a null
    id is kept only if all ids in its group are null. Other columns are ignored, and empty input
    returns no rows.
    """
    if fan_in < 2 or run_length < 1:
        raise ValueError("fan_in must be at least 2, and run_length at least 1")
    text = normalize(text_or_empty())
    # Checkpoint so that a retried task sees the same serial numbers.
    rows = checkpoint_rows(
        docs.select(
            doc_key().alias("doc_key"),
            F.monotonically_increasing_id().alias("serial"),
            *_fingerprint(text),
        )
    )
    num_ranks = max(1, math.ceil(rows.count() / run_length))
    merged = _merge_runs(
        _build_entries(rows, keep_largest, num_ranks), num_ranks, fan_in
    )
    keep_id = F.bitwise_not("precedence") if keep_largest else F.col("precedence")
    duplicate_groups = LookupTable(
        merged.filter(F.col("copies") > 1).select(
            *_FINGERPRINT,
            F.when(~F.col("unnamed"), keep_id).alias("keep_id"),
            F.col("serial").alias("keep_serial"),
            "copies",
        )
    )
    texts = docs.select(*_fingerprint(text), text.alias("text"))
    _check_digest_collisions(duplicate_groups.join(texts, _FINGERPRINT, "left_semi"))

    doc_id = F.col("doc_key.doc_id")
    is_unique = F.col("copies").isNull()
    return duplicate_groups.join(rows, _FINGERPRINT, "left").select(
        doc_id.alias("doc_id"),
        F.when(is_unique, doc_id).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("serial") == F.col("keep_serial"))).alias("kept"),
        "digest",
        "doc_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = unchanged, keep_largest: bool = False
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return keep_documents(
        docs, find_exact_duplicates(docs, normalize, keep_largest).filter("kept")
    )


def _fingerprint(text: Column) -> tuple[Column, Column]:
    return F.unhex(F.sha2(text, 256)).alias("digest"), F.xxhash64(text).alias("witness")


def _build_entries(rows: DataFrame, keep_largest: bool, num_ranks: int) -> DataFrame:
    """Build one merge entry per row. Among duplicates, the entry to keep sorts first."""
    doc_id = F.col("doc_key.doc_id")
    entry = F.struct(
        *_FINGERPRINT,
        "doc_key.unnamed",
        (F.bitwise_not(doc_id) if keep_largest else doc_id).alias("precedence"),
        "doc_key.tag",
        "serial",
        F.lit(1).cast("bigint").alias("copies"),
    )
    rank = F.pmod(F.xxhash64("serial"), F.lit(num_ranks))
    return rows.select(rank.alias("rank"), entry.alias("entry"))


def _merge_runs(entries: DataFrame, num_ranks: int, fan_in: int) -> DataFrame:
    """Shuffle and merge sorted runs until each digest range is merged across all ranks."""
    digest_prefix = F.conv(
        F.hex(F.substring("entry.digest", 1, _RANGE_BITS // 8)), 16, 10
    )
    position = digest_prefix.cast("double") / 2**_RANGE_BITS
    merge_group, ranks_per_group = F.col("rank"), 1
    while True:
        # The slices are already sorted, so Spark's array merge sort only has to merge them.
        runs = entries.groupBy(
            merge_group.alias("rank"), F.floor(position * ranks_per_group)
        ).agg(F.sort_array(F.collect_list("entry")).alias("run"))
        entries = runs.select(
            "rank", F.explode(_collapse_duplicates(F.col("run"))).alias("entry")
        )
        if ranks_per_group >= num_ranks:
            return entries.select("entry.*")
        merge_group = F.floor(F.col("rank") / fan_in)
        ranks_per_group = ranks_per_group * fan_in


def _collapse_duplicates(run: Column) -> Column:
    """Keep the first entry per fingerprint in a sorted run, summing the group's ``copies``."""

    def collapse_groups(entries: Column, group_starts: Column) -> Column:
        def aggregate_group(start: Column, group_index: Column) -> Column:
            end = F.coalesce(F.get(group_starts, group_index + 1), F.size(entries))
            copies = F.aggregate(
                F.sequence(start, end - 1),
                F.lit(0).cast("bigint"),
                lambda total, i: total + entries[i]["copies"],
            )
            return entries[start].withField("copies", copies)

        return F.transform(group_starts, aggregate_group)

    def deduplicate_entries(entries: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            matches = (
                entries[i][name] == F.get(entries, i - 1)[name] for name in _FINGERPRINT
            )
            return (i == 0) | ~F.least(*matches)

        group_starts = F.filter(
            F.sequence(F.lit(0), F.size(entries) - 1), is_group_start
        )
        return let(group_starts, lambda starts: collapse_groups(entries, starts))

    return let(run, deduplicate_entries)


def _check_digest_collisions(copies: DataFrame) -> None:
    distinct_text_counts = copies.distinct().groupBy(*_FINGERPRINT).count()
    if not distinct_text_counts.filter(F.col("count") > 1).isEmpty():
        raise ValueError("two different texts share a digest")
