"""Near-duplicate detection: a Jaccard self-join on word n-grams using MinHash LSH.

Documents with identical n-gram sets are collapsed before the join. Only band hashes are shuffled
for every set; sets that share one are then verified on their full n-grams, so there are no false
positives. In a large group of near-duplicates, comparing each set with a common reference set
verifies most links without pairwise comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.llm.arrays import (
    lengths_to_offsets,
    gram_hashes,
    parent_indices,
    run_offsets,
    mix64,
    to_list_array,
)
from crestline.llm.batches import map_texts
from crestline.llm.cliques import clique_links, find_cliques
from crestline.llm.documents import doc_key, keep_documents, valid_utf8_text
from crestline.llm.groups import SaltedGroups
from crestline.llm.set_join import (
    check_threshold,
    find_oversized_home_buckets,
    assign_home_buckets,
    link_sets,
    plan_tiles,
    set_digests,
)
from crestline.llm.steps import prepare_join_side, checkpoint_rows, stored_table
from crestline.llm.words import TokenizedTexts, hash_words
from crestline.operators.graphs import connected_components
from crestline.operators.joins import LookupTable


@dataclass(frozen=True)
class Banding:
    """LSH parameters: sets are candidates if all ``rows`` MinHashes match in any of ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, hash_budget: int = 192
    ) -> Banding:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``.

        Uses at most ``hash_budget`` hash functions, unless the target recall requires more.
        """
        check_threshold(threshold)
        if not 0 < recall < 1:
            raise ValueError(f"the recall must lie between 0 and 1, not {recall}")
        if threshold == 1:
            return cls(1, hash_budget)

        def required_bands(rows: int) -> int:
            return math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))

        rows = 1
        while required_bands(rows + 1) * (rows + 1) <= hash_budget:
            rows += 1
        return cls(required_bands(rows), rows)

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of band hashes per non-empty set of well-mixed 64-bit tokens."""
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = (seeds.astype(np.uint32) | 1).reshape(self.rows, self.bands)
        tokens32 = tokens.astype(np.uint32)
        starts = offsets[:-1]
        hashes = seeds[: self.bands]
        permuted = np.empty_like(tokens32)
        for row in multipliers:
            minhashes = [
                np.minimum.reduceat(np.multiply(tokens32, x, permuted), starts)
                for x in row
            ]
            hashes = mix64(hashes + np.column_stack(minhashes))
        return hashes.view(np.int64)


def find_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """Assign each input row to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id``, ``n_links``, ``class_size``, ``kept`` and ``doc_key``.

    Two rows are linked if their word ``n``-gram sets have a Jaccard similarity of at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. A cluster (class) is a connected component of the links.
    It is labeled with its smallest id, and that document is kept.

    A text with fewer than ``n`` words is a single n-gram, and long texts are not truncated. A text
    without words links only to identical texts, and null is treated as empty. Duplicate rows link
    to each other and get the same result. Ties between equal ids are broken by a hash of the text,
    and ``class_id`` is null only if every member's id is null. Other columns are ignored, and
    empty input yields no rows.
    """
    banding = Banding.for_recall(threshold, recall)
    texts = docs.select(doc_key().alias("doc_key"), valid_utf8_text().alias("text"))
    sketch = map_texts(
        F.col("text"),
        lambda batch: _minhash_sketches(batch, n, banding),
        "digest binary, size bigint, bands array<bigint>",
    )
    sketches = checkpoint_rows(
        texts.select("doc_key", sketch.alias("sketch")).select("doc_key", "sketch.*")
    )
    sets = checkpoint_rows(
        sketches.groupBy("digest", "size", "bands").agg(
            F.min("doc_key").alias("doc_key"), F.count("*").alias("copies")
        )
    )
    clusters = LookupTable(
        _cluster_duplicates(sets, _verified_links(texts, sets, n, threshold))
    )

    key = F.col("doc_key")
    is_singleton = F.isnull("class_size")
    is_canonical = key["doc_id"].eqNullSafe(F.col("class_id")) & (
        key["tag"] == F.col("leader_tag")
    )
    return clusters.join(
        sketches.select("doc_key", "digest"), ["digest"], "left"
    ).select(
        "doc_key.doc_id",
        F.when(is_singleton, key["doc_id"])
        .otherwise(F.col("class_id"))
        .alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (is_singleton | is_canonical).alias("kept"),
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, preserving all columns."""
    return keep_documents(docs, find_near_duplicates(docs, n, threshold).filter("kept"))


def _shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts)
    shingles, offsets = gram_hashes(words.hashes(), words.bounds, n)
    empty_indices = np.flatnonzero(np.diff(words.bounds) == 0)
    shingles[offsets[empty_indices]] = hash_words(texts.take(empty_indices))
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    run_starts = run_offsets(parent_indices(offsets), shingles)
    return shingles[run_starts[:-1]], np.searchsorted(run_starts, offsets)


def _minhash_sketches(texts: pa.Array, n: int, banding: Banding) -> pa.StructArray:
    shingles, offsets = _shingle_sets(texts, n)
    hashes = banding.band_hashes(shingles, offsets)
    bands = to_list_array(
        hashes.ravel(), lengths_to_offsets(np.full(len(texts), banding.bands))
    )
    return pa.StructArray.from_arrays(
        [set_digests(shingles, offsets), np.diff(offsets), bands],
        ["digest", "size", "bands"],
    )


def _verified_links(
    texts: DataFrame, sets: DataFrame, n: int, threshold: float
) -> DataFrame:
    def build_shingle_lists(batch: pa.Array) -> pa.ListArray:
        shingles, offsets = _shingle_sets(batch, n)
        return to_list_array(shingles.view(np.int64), offsets)

    nodes = sets.withColumn("node", F.xxhash64("digest"))
    postings = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    buckets = SaltedGroups(postings, "bucket", spread_by="node")
    bucket_stats = buckets.totals(anchor=F.min("node"), members=F.count("*"))
    home_buckets = assign_home_buckets(
        buckets.rows_with(bucket_stats.filter(F.col("members") > 1))
    )
    candidate_keys = nodes.select(
        "node",
        "doc_key",
        F.col("digest").alias("member"),
        F.col("copies").alias("weight"),
    ).join(home_buckets.select("node", "home").hint("merge"), "node")
    candidate_texts = texts.join(
        prepare_join_side(candidate_keys), "doc_key"
    ).dropDuplicates(["doc_key"])
    tokens = map_texts(F.col("text"), build_shingle_lists, "array<bigint>")

    with stored_table(candidate_texts.drop("doc_key")) as candidates:
        oversized = LookupTable(find_oversized_home_buckets(home_buckets)).join(
            candidates, ["home"]
        )
        cliques = find_cliques(oversized, tokens, threshold)
        tiled = candidates.join(
            prepare_join_side(plan_tiles(home_buckets, cliques)), "node"
        )
        pairwise_links = link_sets(tiled.withColumn("tokens", tokens), threshold).drop(
            "has_earlier"
        )
        return checkpoint_rows(pairwise_links.unionByName(clique_links(cliques)))


def _cluster_duplicates(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return link count, cluster size and canonical key per duplicated or linked ``digest``."""
    edges = links.select(F.col("member").alias("source"), F.col("root").alias("target"))
    components = connected_components(edges).withColumnRenamed("node", "digest")
    degrees = links.groupBy(F.col("member").alias("digest")).agg(
        F.sum("links").alias("links")
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    members = (
        sets.join(
            degrees.join(components.hint("merge"), "digest").hint("merge"),
            "digest",
            "left",
        )
        .filter(n_links > 0)
        .select(
            *("digest", "doc_key", "copies"),
            n_links.alias("n_links"),
            F.coalesce("component", "digest").alias("component"),
        )
    )
    clusters = SaltedGroups(checkpoint_rows(members), "component", spread_by="digest")
    return clusters.rows_with_totals(
        leader=F.min("doc_key"), class_size=F.sum("copies")
    ).select(
        *("digest", "n_links", "class_size"),
        F.col("leader.doc_id").alias("class_id"),
        F.col("leader.tag").alias("leader_tag"),
    )
