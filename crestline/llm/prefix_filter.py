"""Candidate generation for an exact set-similarity join. The filters have no false negatives.

With tokens in a global order, rarest first, similar sets share a token in their prefixes
(*prefix filter*), have enough tokens remaining from it (*positional filter*) and have similar sizes
(*length filter*): Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", 2008. A short parity bitmap then gives a lower bound on the size of the symmetric
difference (Sandes, Teodoro and Melo, "Bitmap Filter", 2017), so few sets are shuffled needlessly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    range_pairs,
    concat_ranges,
    to_list_array,
    union_groups,
)
from crestline.llm.batches import rebatch_by_group
from crestline.llm.set_join import TOLERANCE, set_digests
from crestline.llm.steps import prepare_join_side
from crestline.llm.words import WordCounts

SKETCH = "digest binary, size int, prefix array<int>, rare int, bitmap binary"

# To limit skew, posting lists longer than twice this are sharded and the shards compared pairwise.
PIECE_SETS = 2048

# Maximum set sizes for bitmaps of 1, 2, 4, ... 64-bit words. Up to these sizes, two unrelated
# sets almost never pass the filter at a threshold of 0.8.
_BITMAP_CAPACITIES = (64, 176, 416, 928, 1984, 4160)


def sketch_sets(
    tokens: np.ndarray, offsets: np.ndarray, counts: WordCounts, threshold: float
) -> pa.StructArray:
    """Build the filter sketch for each set, whose 64-bit tokens must be sorted by ``counts``.

    The first ``rare`` tokens of a prefix are too infrequent in the corpus to ever need sharding.
    """
    sizes = np.diff(offsets)
    set_ids = parent_indices(offsets)
    prefix_lengths = np.minimum(
        sizes - _ceil_with_tolerance(threshold * sizes) + 1, sizes
    )
    prefix_idx = concat_ranges(offsets[:-1], prefix_lengths)
    prefixes = to_list_array(
        tokens[prefix_idx].astype(np.int32), lengths_to_offsets(prefix_lengths)
    )
    num_rare = np.bincount(
        set_ids[prefix_idx], counts.of(tokens[prefix_idx]) <= 2 * PIECE_SETS, len(sizes)
    )

    widths = 1 << np.searchsorted(_BITMAP_CAPACITIES, sizes)
    starts = lengths_to_offsets(widths)
    bitmaps = np.zeros(starts[-1], np.int64)
    bit = (tokens >> np.uint64(32)).view(np.int64)
    np.bitwise_xor.at(
        bitmaps, starts[set_ids] + (bit >> 6 & widths[set_ids] - 1), 1 << (bit & 63)
    )
    buffers = [None, pa.py_buffer(8 * starts.astype(np.int32)), pa.py_buffer(bitmaps)]
    fields = {
        "digest": set_digests(tokens, offsets),
        "size": sizes.astype(np.int32),
        "prefix": prefixes,
        "rare": num_rare.astype(np.int32),
        "bitmap": pa.Array.from_buffers(pa.binary(), len(sizes), buffers),
    }
    return pa.record_batch(fields).to_struct_array()


def candidate_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Build buckets for ``assign_home_buckets`` such that every similar pair shares a bucket.

    ``sketches`` has the fields returned by ``sketch_sets`` plus a ``node`` id per set.
    """

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["cell"]):
            yield _assign_buckets(batch, threshold)

    postings = sketches.select("node", "size", "bitmap", F.posexplode("prefix"))
    hot_tokens = prepare_join_side(
        sketches.select(F.explode(F.slice("prefix", F.col("rare") + 1, F.col("size"))))
        .groupBy("col")
        .agg(F.ceil(F.count("*") / PIECE_SETS).alias("pieces"))
        .filter(F.col("pieces") > 2)
    )
    num_shards = F.coalesce("pieces", F.lit(2))
    shard = F.pmod("node", num_shards)
    other_shard = F.pmod(F.pmod("node", num_shards) + F.col("step"), num_shards)
    partition_key = F.hash(
        "col", F.least(shard, other_shard), F.greatest(shard, other_shard)
    )
    return (
        postings.join(hot_tokens, "col", "left")
        .withColumn("step", F.explode(F.sequence(F.lit(1), num_shards - 1)))
        .select(partition_key.alias("cell"), "size", "pos", "node", "bitmap")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(filter_partition, "node bigint, size bigint, bucket bigint")
        .withColumn("anchor", F.col("bucket"))
    )


def _ceil_with_tolerance(bound: np.ndarray) -> np.ndarray:
    return np.ceil(bound - TOLERANCE).astype(np.int64)


def _assign_buckets(postings: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Label each connected component of candidate pairs with its minimum node id."""
    cells, sizes = (
        postings[name].to_numpy().astype(np.int64) for name in ("cell", "size")
    )
    order = np.argsort(cells << 32 | sizes)
    postings = postings.take(order)
    roots = np.arange(len(postings))
    for larger, smaller in _candidate_pairs(postings, threshold):
        union_groups(roots, larger, smaller)

    nodes = postings["node"].to_numpy()
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    members = pa.record_batch(
        {"node": nodes, "size": sizes[order], "bucket": min_nodes[roots]}
    )
    return members.filter(np.bincount(roots)[roots] > 1)


def _candidate_pairs(
    postings: pa.RecordBatch, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each posting with earlier candidates in its cell. Input is sorted by cell and size."""
    cells, sizes = (
        postings[name].to_numpy().astype(np.int64) for name in ("cell", "size")
    )
    suffix_lengths = sizes - postings["pos"].to_numpy()
    widths = pc.binary_length(postings["bitmap"]).to_numpy() // 8
    starts = lengths_to_offsets(widths)
    bitmaps = np.frombuffer(postings["bitmap"].buffers()[2], np.int64, starts[-1])

    # Minimum overlap of two similar sets, as a fraction of the sum of their sizes.
    overlap_ratio = threshold / (1 + threshold)
    min_match_size = _ceil_with_tolerance(threshold * sizes)
    max_match_size = np.floor(
        suffix_lengths / overlap_ratio - sizes + TOLERANCE
    ).astype(np.int64)

    for width in np.unique(widths):
        indexed_rows = np.flatnonzero((widths == width) & (max_match_size >= sizes))
        probe_rows = np.flatnonzero(widths >= width)
        keys = (cells << 32 | sizes)[indexed_rows]
        base_keys = cells[probe_rows] << 32
        start = np.searchsorted(keys, base_keys + min_match_size[probe_rows])
        stop = np.searchsorted(keys, base_keys + max_match_size[probe_rows], "right")
        stop = np.minimum(stop, np.searchsorted(indexed_rows, probe_rows))
        folded = _fold_bitmaps(bitmaps, starts, probe_rows, width)
        indexed_to_probe = np.searchsorted(probe_rows, indexed_rows)

        for probe, hit in range_pairs(start, np.maximum(stop - start, 0)):
            larger = probe_rows[probe]
            smaller = indexed_rows[hit]
            hit_pos = indexed_to_probe[hit]
            hamming_budget = (1 - 2 * overlap_ratio) * (
                sizes[larger] + sizes[smaller]
            ) + TOLERANCE
            for word in folded:
                hamming_budget -= np.bitwise_count(word[probe] ^ word[hit_pos])
            passed = np.flatnonzero(
                (hamming_budget >= 0) & (sizes[larger] <= max_match_size[smaller])
            )
            yield larger[passed], smaller[passed]


def _fold_bitmaps(
    bitmaps: np.ndarray, starts: np.ndarray, rows: np.ndarray, width: int
) -> np.ndarray:
    """XOR-fold the bitmaps of ``rows`` to ``width`` words, returning one column per bitmap."""
    lengths = np.diff(starts)[rows]
    folded = np.zeros((width, len(rows)), np.int64)
    target_idx = concat_ranges(0, lengths) % width * len(rows) + parent_indices(
        lengths_to_offsets(lengths)
    )
    np.bitwise_xor.at(
        folded.ravel(), target_idx, bitmaps[concat_ranges(starts[rows], lengths)]
    )
    return folded.view(np.uint64)
