"""Exact Jaccard verification without materializing candidate pairs.

The input is buckets of potentially similar sets. Sets that share buckets are packed into blocks of
bounded size, and two blocks form a *tile* if any bucket has sets in both. Each task compares a
tile's sets in one matrix and emits one row per set. Most sets are shuffled once, to their own
block. A very large near-duplicate cluster spans many tiles, and each pair is compared in only one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    parent_indices,
    slice_by_cost,
    range_pairs,
    run_offsets,
    mix64,
    union_groups,
)
from crestline.llm.batches import rebatch_by_group
from crestline.llm.groups import SaltedGroups
from crestline.llm.steps import checkpoint_rows

BLOCK_SETS = 512
BLOCK_TOKENS = 1 << 19

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-6

_SPARSE_FREQUENCY_THRESHOLD = 12
_DENSE_COLUMNS = 2048


def check_threshold(threshold: float) -> None:
    """Raise ``ValueError`` if the similarity threshold is outside (0, 1]."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )


def set_digests(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an order-independent 16-byte digest for each set of 64-bit tokens."""
    sums = np.zeros((len(tokens) + 1, 2), np.uint64)
    sums[1:, 0], sums[1:, 1] = np.cumsum(tokens), np.cumsum(mix64(tokens))
    digests = pa.py_buffer(np.diff(sums[offsets], axis=0))
    return pa.Array.from_buffers(pa.binary(16), len(offsets) - 1, [None, digests]).cast(
        pa.binary()
    )


def assign_home_buckets(candidates: DataFrame) -> DataFrame:
    """Return each node's ``buckets``, ``load`` and a ``home`` that tends to colocate similar sets.

    ``candidates`` has one row per ``bucket`` and ``node``, with the ``size`` of the node's set and
    the bucket's minimum node as ``anchor``. Nodes are only routing keys, so they may be hashes.
    """
    return checkpoint_rows(
        candidates.groupBy("node").agg(
            F.min("anchor").alias("home"),
            F.greatest(F.max("size"), F.lit(BLOCK_TOKENS // BLOCK_SETS)).alias("load"),
            F.collect_set("bucket").alias("buckets"),
        )
    )


def find_oversized_home_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``home`` bucket whose sets exceed the capacity of one block."""
    loads = nodes.groupBy("home").agg(F.sum("load").alias("load"))
    return loads.filter(F.col("load") > BLOCK_TOKENS).select("home")


def plan_tiles(nodes: DataFrame, cliques: DataFrame | None = None) -> DataFrame:
    """Assign each ``node`` a ``block`` and the blocks to compare it against (``partners``).

    ``cliques`` maps nodes already known to be similar to a ``clique``. Each clique gets dedicated
    blocks, which are never compared with each other. Nodes without partners are omitted.
    """
    if cliques is None:
        nodes = nodes.withColumn("clique", F.lit(None).cast("bigint"))
    else:
        nodes = checkpoint_rows(
            nodes.join(cliques.select("node", "clique").hint("merge"), "node", "left")
        )
    reassigned = nodes.withColumn("home", F.coalesce("clique", "home"))
    home_groups = SaltedGroups(reassigned, "home", spread_by="node")
    assignments = home_groups.rows_with_totals(
        blocks=F.ceil(F.sum("load") / BLOCK_TOKENS)
    ).select(
        *("node", "clique", "blocks"),
        F.xxhash64("home", F.pmod("node", "blocks")).alias("block"),
        F.explode("buckets").alias("bucket"),
    )

    def union_across_buckets(name: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(name)))

    def get_block_ids(entry: Column) -> Column:
        indices = F.sequence(F.lit(0).cast("bigint"), entry["blocks"] - 1)
        return F.transform(indices, lambda i: F.xxhash64(entry["clique"], i))

    # Store one entry per clique in each bucket, to avoid sending every member its full block list.
    clique = F.col("clique")
    other_cliques = F.filter(
        "cliques", lambda entry: ~entry["clique"].eqNullSafe(clique)
    )
    partners = F.concat("loose", F.flatten(F.transform(other_cliques, get_block_ids)))
    return (
        SaltedGroups(assignments, "bucket", spread_by="node")
        .rows_with_totals(
            loose=F.collect_set(F.when(clique.isNull(), F.col("block"))),
            cliques=F.collect_set(
                F.when(clique.isNotNull(), F.struct("clique", "blocks"))
            ),
        )
        .groupBy("node", "block", "clique")
        .agg(*(union_across_buckets(name).alias(name) for name in ("loose", "cliques")))
        .select("node", "block", partners.alias("partners"))
        .filter(F.size("partners") > 0)
    )


def link_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Link the sets in each tile whose Jaccard similarity is at least ``threshold``.

    ``sets`` has the columns from ``plan_tiles``, a unique ``member`` of any sortable type, its
    distinct ``tokens`` and a ``weight``. The result has one row per tile and linked member, with
    the total weight of its neighbors in the tile (``links``), whether any of them sorts before it
    (``has_earlier``), and the minimum member of its connected component in the tile (``root``).
    """
    min_load = BLOCK_TOKENS // BLOCK_SETS
    batch_load = BLOCK_TOKENS // 4

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["low", "high"]):
            offsets = run_offsets(batch["low"].to_numpy(), batch["high"].to_numpy())
            loads = np.maximum(batch["tokens"].value_lengths().to_numpy(), min_load)
            # Batch small tiles into a single matrix.
            for chunk in slice_by_cost(
                np.diff(lengths_to_offsets(loads)[offsets]), batch_load
            ):
                yield _compute_links(
                    batch[offsets[chunk.start] : offsets[chunk.stop]], threshold
                )

    member_type = sets.schema["member"].dataType.simpleString()
    output_schema = (
        f"member {member_type}, links bigint, has_earlier boolean, root {member_type}"
    )
    return (
        sets.withColumn("partner", F.explode("partners"))
        .select(
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            *("member", "block", "weight", "tokens"),
        )
        .repartition("low", "high")
        .sortWithinPartitions("low", "high", "member")
        .mapInArrow(link_tiles, output_schema)
    )


def _compute_links(rows: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    low, high, block = (rows[name].to_numpy() for name in ("low", "high", "block"))
    tile = parent_indices(run_offsets(low, high))
    pair_mask = (tile[:, None] == tile) & ((block[:, None] != block) | (low == high))
    np.fill_diagonal(pair_mask, False)

    tokens, offsets = from_list_array(rows["tokens"])
    sizes = np.diff(offsets)
    overlap = _intersection_sizes(tokens, offsets)
    adjacency = pair_mask & (
        overlap >= threshold * (sizes[:, None] + sizes - overlap) - TOLERANCE
    )

    later, earlier = np.nonzero(np.tril(adjacency))
    roots = np.arange(len(rows))
    union_groups(roots, later, earlier)
    summary = {
        "member": rows["member"],
        "links": adjacency @ rows["weight"].to_numpy().astype(np.int64),
        "has_earlier": np.bincount(later, minlength=len(rows)) > 0,
        "root": rows["member"].take(roots),
    }
    return pa.record_batch(summary).filter(adjacency.any(axis=1))


def _intersection_sizes(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes.

    Rare tokens are counted by enumerating pairs, and frequent tokens by matrix multiplication.
    """
    num_sets = len(offsets) - 1
    order = np.argsort(tokens)
    set_ids = parent_indices(offsets)[order]
    posting_offsets = run_offsets(tokens[order])
    frequency = np.diff(posting_offsets)
    is_rare = np.repeat(frequency <= _SPARSE_FREQUENCY_THRESHOLD, frequency)

    overlap = np.zeros((num_sets, num_sets))
    next_indices = np.arange(1, len(tokens) + 1)
    remaining_postings = (
        np.repeat(posting_offsets[1:], frequency) - next_indices
    ) * is_rare
    for left, right in range_pairs(next_indices, remaining_postings):
        np.add.at(overlap.ravel(), set_ids[left] * num_sets + set_ids[right], 1.0)
    overlap = overlap + overlap.T

    column_offsets = lengths_to_offsets(
        frequency[frequency > _SPARSE_FREQUENCY_THRESHOLD]
    )
    set_ids = set_ids[~is_rare]
    for start in range(0, len(column_offsets) - 1, _DENSE_COLUMNS):
        chunk_offsets = column_offsets[start : start + _DENSE_COLUMNS + 1]
        incidence = np.zeros((num_sets, len(chunk_offsets) - 1), np.float32)
        incidence[
            set_ids[chunk_offsets[0] : chunk_offsets[-1]], parent_indices(chunk_offsets)
        ] = 1
        overlap += incidence @ incidence.T
    return overlap
