"""Corpus-wide removal of exact and near-duplicate lines."""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.llm.arrays import distinct_within, to_list_array
from crestline.llm.batches import map_texts
from crestline.llm.documents import doc_key, valid_utf8_text, join_doc_results
from crestline.llm.expressions import let
from crestline.llm.groups import SaltedGroups
from crestline.llm.prefix_filter import SKETCH, candidate_buckets, sketch_sets
from crestline.llm.set_join import (
    check_threshold,
    assign_home_buckets,
    link_sets,
    plan_tiles,
)
from crestline.llm.steps import (
    prepare_join_side,
    broadcast_model,
    checkpoint_rows,
    stored_table,
)
from crestline.llm.words import WordCounts, TokenizedTexts, count_words

_SKETCH_FIELDS = ("size", "prefix", "rare", "bitmap")


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, count_slots: int = 1 << 20
) -> DataFrame:
    """Remove lines from ``text`` that are similar to an earlier line, and add ``lines_removed``.

    Lines are split on line feeds and are similar if their word sets have a Jaccard similarity of at
    least ``threshold``. They are ordered by document id, then line number, and a line still counts
    as earlier if it is itself removed. The similarity join is exact. Corpus word frequencies are
    counted in a hash table with ``count_slots`` slots, whose size only affects performance.

    All rows are returned. Lines without words are kept, so null and empty texts are unchanged. Long
    lines are not truncated. Rows with the same id and text are treated as one document and get the
    same result. Other id ties are broken by text hash, and null ids sort last. An existing
    ``lines_removed`` column is overwritten. Empty input returns no rows.
    """
    check_threshold(threshold)
    texts = docs.select(doc_key().alias("doc_key"), valid_utf8_text().alias("text"))
    word_counts = broadcast_model(docs.sparkSession, count_words(texts, count_slots))

    with ExitStack() as stack:
        with stored_table(_line_sketches(texts, word_counts, threshold)) as sketches:
            groups = SaltedGroups(sketches, "digest", spread_by="place")
            distinct_lines = stack.enter_context(
                stored_table(_first_occurrences(groups))
            )
            exact_duplicates = checkpoint_rows(
                _find_exact_duplicate_lines(groups, distinct_lines)
            )
        near_duplicates = _find_near_duplicate_lines(
            texts, distinct_lines, word_counts, threshold
        )

    positions = exact_duplicates.union(near_duplicates).select("place.*")
    removals = positions.groupBy(
        F.struct("unnamed", "doc_id", "tag").alias("doc_key")
    ).agg(F.collect_set("line").alias("lines"))
    return join_doc_results(docs, prepare_join_side(removals), _without_lines)


def _split_lines() -> Column:
    return F.split(valid_utf8_text(), "\n")


def _word_sets(texts: pa.Array, counts: WordCounts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word hashes, sorted by ascending frequency, then by hash."""
    words = TokenizedTexts(texts)
    hashes = words.vocabulary_hashes
    order = np.lexsort((hashes, counts.of(hashes)))
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    ranks, offsets = distinct_within(rank[words.codes], words.bounds)
    return hashes[order][ranks], offsets


def _line_sketches(texts: DataFrame, counts: Broadcast, threshold: float) -> DataFrame:
    """Return the position (``place``) and sketch of every line with at least one word."""

    def sketch_lines(batch: pa.Array) -> pa.ListArray:
        lines = pc.split_pattern(batch, "\n")
        sketches = sketch_sets(
            *_word_sets(lines.flatten(), counts.value), counts.value, threshold
        )
        return to_list_array(sketches, lines.offsets.to_numpy())

    per_line = F.posexplode(
        map_texts(F.col("text"), sketch_lines, f"array<struct<{SKETCH}>>")
    )
    return (
        texts.select("doc_key", per_line.alias("line", "sketch"))
        .select(F.struct("doc_key.*", "line").alias("place"), "sketch.*")
        .filter(F.col("size") > 0)
    )


def _first_occurrences(groups: SaltedGroups) -> DataFrame:
    sketch_aggs = {name: F.first(name) for name in _SKETCH_FIELDS}
    return groups.totals(first=F.min("place"), copies=F.count("*"), **sketch_aggs)


def _find_exact_duplicate_lines(
    groups: SaltedGroups, distinct_lines: DataFrame
) -> DataFrame:
    """Return the ``place`` of each line with the same word set as an earlier line."""
    duplicated = distinct_lines.filter(F.col("copies") > 1).drop(*_SKETCH_FIELDS)
    return (
        groups.rows_with(duplicated)
        .filter(F.col("place") != F.col("first"))
        .select("place")
    )


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, counts: Broadcast, threshold: float
) -> DataFrame:
    """Return the ``place`` of each distinct line that is similar to an earlier line."""

    def tokenize_lines(lines: pa.Array) -> pa.ListArray:
        tokens, offsets = _word_sets(lines, counts.value)
        return to_list_array(tokens.view(np.int64), offsets)

    nodes = distinct_lines.withColumn("node", F.xxhash64("digest"))
    tiles = plan_tiles(assign_home_buckets(candidate_buckets(nodes, threshold)))
    request = F.struct(F.col("first").alias("member"), "block", "partners")
    requests_by_doc = (
        nodes.join(tiles.hint("merge"), "node")
        .groupBy(F.col("first").dropFields("line").alias("doc_key"))
        .agg(F.collect_list(request).alias("requests"))
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "requests", lambda x: x.withField("text", lines[x["member"]["line"]])
        )

    joined = texts.join(prepare_join_side(requests_by_doc), "doc_key").dropDuplicates(
        ["doc_key"]
    )
    candidates = joined.select(F.inline(let(_split_lines(), attach_line_text)))
    tokens = map_texts(F.col("text"), tokenize_lines, "array<bigint>")
    links = link_sets(
        candidates.withColumns({"tokens": tokens, "weight": F.lit(1)}), threshold
    )
    return links.filter("has_earlier").select(F.col("member").alias("place"))


def _without_lines(removal: Column) -> dict[str, Column]:
    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removal["lines"]
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    return {
        "text": F.when(removal.isNull(), F.col("text")).otherwise(
            let(_split_lines(), rebuild_text)
        ),
        "lines_removed": F.coalesce(F.array_size(removal["lines"]), F.lit(0)),
    }
