"""An exact pre-filter for sliding top-N queries that prunes keys that provably cannot rank.

Time is split into blocks of half a window, and keys are scored per block. A window overlaps at
most three blocks and fully contains at least one, which gives two bounds:

* The window's n-th highest score is at least the n-th highest score of the block it contains.
* A key that reaches this *threshold* in the window scores at least a third of it in one block.

Traffic is long-tailed, so only a few dozen keys per block pass, and sliding counts are computed
over their events alone. Where the bounds are inconclusive, as in a block full of ties, the block
is left unfiltered. Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed
Networks" (2004).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.times import event_ms, floor_to
from crestline.operators.joins import LookupTable
from crestline.operators.windows import SlidingWindow

# Candidate keys examined per block for each rank in the top N.
_CANDIDATES_PER_RANK = 20


def filter_top_n_candidates(
    events: DataFrame,
    key: str,
    window: SlidingWindow,
    n: int,
    by: Sequence[str] = (),
    score: Column | None = None,
) -> DataFrame:
    """Keep every event that falls in a window where its key is in the top ``n`` of its group.

    Some other events also pass, so totals for keys outside the top ``n`` may be incomplete.
    ``score`` is the aggregate to rank by and defaults to a count. It must be monotonic (never
    decreasing as events are added) and subadditive, as a distinct count is.
    """
    block_ms = window.size_ms // 2
    max_candidates = _CANDIDATES_PER_RANK * n
    if block_ms == 0:
        return events
    events_with_block = events.withColumn("block", floor_to(event_ms(), block_ms))
    block_top_keys = (
        events_with_block.groupBy("block", *by, key)
        .agg((F.count("*") if score is None else score).alias("score"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("block", *by).orderBy(F.desc("score"))
            ),
        )
        .filter(F.col("place") <= max_candidates)
        .withColumn("key_hash", F.xxhash64(key))
    )
    candidate_lookup = LookupTable(
        _candidate_keys_per_block(block_top_keys, by, block_ms, n, max_candidates)
    )
    is_candidate = F.col("shortlist").isNull() | F.array_contains(
        "shortlist", F.xxhash64(key)
    )
    return (
        candidate_lookup.join(events_with_block, ["block", *by], "left")
        .filter(is_candidate)
        .select(*events.columns)
    )


def _candidate_keys_per_block(
    block_top_keys: DataFrame,
    by: Sequence[str],
    block_ms: int,
    n: int,
    max_candidates: int,
) -> DataFrame:
    """Return the candidate key hashes for each block. A hash collision only keeps extra events."""
    # A window overlapping a block contains it or a neighbour, and extends up to two blocks each way.
    nth_score = F.when((F.abs("distance") <= 1) & (F.col("place") == n), F.col("score"))
    cutoff_score = F.when(F.col("place") == max_candidates, F.col("score")).otherwise(0)
    block_bounds = (
        block_top_keys.withColumn(
            "distance", F.explode(F.lit([-2, -1, 0, 1, 2]).cast("array<bigint>"))
        )
        .groupBy((F.col("block") + F.col("distance") * block_ms).alias("block"), *by)
        .agg(
            F.when(F.count(nth_score) == 3, F.min(nth_score)).alias("bar"),
            F.max(cutoff_score).alias("best_unseen"),
            F.collect_list(F.struct("score", "key_hash")).alias("leaders"),
        )
    )
    candidates = F.filter(
        "leaders", lambda candidate: 3 * candidate["score"] >= F.col("bar")
    )
    prunable_blocks = block_bounds.filter(3 * F.col("best_unseen") < F.col("bar"))
    return prunable_blocks.select(
        "block", *by, F.array_distinct(candidates["key_hash"]).alias("shortlist")
    )
