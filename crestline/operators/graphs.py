"""Iterative graph algorithms on edge tables with the columns ``source`` and ``target``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.operators.joins import HotKeys, LookupTable
from crestline.sources.scratch import cached, materialize, temporary_folder
from crestline.sources.tables import write_table

_ENDPOINT_COLUMNS = ("source", "target")
_ITERATIONS_PER_QUERY = 5


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    With probability ``damping`` the random walk follows an edge, chosen in proportion to
    ``weight``. Otherwise, and always at a dangling node, it teleports to a random node.
    ``weight_in`` is the total weight of the node's incoming edges. Iteration stops when the total
    absolute change in scores is below ``tolerance``.
    """
    edges = materialize(edges)
    nodes = materialize(_node_weights(edges))
    score = F.col("score")
    has_out_edges = F.col("weight_out") > 0
    node_count, non_dangling_count = nodes.agg(
        F.count("*"), F.count_if(has_out_edges)
    ).first()
    uniform_score = 1 / max(node_count, 1)
    scores, non_dangling_mass = (
        nodes.withColumn("score", F.lit(uniform_score)),
        non_dangling_count * uniform_score,
    )
    hot_keys = HotKeys(edges, ["source"])
    join_keys = ["source", "shard"]

    def propagate_scores(
        salted_edges: DataFrame,
        start_scores: DataFrame,
        scores: DataFrame,
        teleport_score: float,
    ) -> DataFrame:
        rates = scores.filter(has_out_edges).select(
            F.col("node").alias("source"), (score / F.col("weight_out")).alias("rate")
        )
        contributions = salted_edges.join(
            hot_keys.replicate(rates).hint("merge"), join_keys
        ).select(
            F.col("target").alias("node"),
            (F.col("rate") * F.col("weight")).alias("inflow"),
        )
        return _update_scores(
            start_scores, contributions, teleport_score + damping * F.sum("inflow")
        )

    # Shuffle and sort the edges once. Each iteration shuffles only scores and their partial sums.
    with (
        cached(
            hot_keys.scatter(edges)
            .repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
        ) as salted_edges,
        temporary_folder(edges.sparkSession) as temp_dir,
    ):
        # Each batch of iterations runs as one query with a fixed teleport score. Normalizing the
        # scores to sum to 1 compensates for this and does not change the values they converge to.
        for batch in range(math.ceil(math.log(tolerance / 2, damping)) + 1):
            start_scores, teleport_score = (
                scores,
                (1 - damping * non_dangling_mass) * uniform_score,
            )
            for _ in range(_ITERATIONS_PER_QUERY):
                scores = propagate_scores(
                    salted_edges, start_scores, scores, teleport_score
                )
            scores = write_table(scores, (temp_dir / f"scores-{batch % 2}").path)
            metrics = (
                score,
                F.when(has_out_edges, score),
                F.abs(score - F.col("old_score")),
            )
            total, non_dangling_total, delta = scores.agg(
                *(F.zeroifnull(F.sum(x)) for x in metrics)
            ).first()
            scores = scores.withColumn("score", score / total).drop("old_score")
            if delta < tolerance:
                break
            non_dangling_mass = non_dangling_total / total
        return materialize(scores.select("node", "score", "weight_in"))


def _node_weights(edges: DataFrame) -> DataFrame:
    weight = F.col("weight")
    zero = F.lit(0).cast(edges.schema["weight"].dataType)
    endpoints = F.stack(F.lit(2), "source", weight, zero, "target", zero, weight)
    return (
        edges.select(endpoints.alias("node", "weight_out", "weight_in"))
        .groupBy("node")
        .agg(
            F.sum("weight_out").alias("weight_out"),
            F.sum("weight_in").alias("weight_in"),
        )
    )


def _update_scores(
    scores: DataFrame, contributions: DataFrame, new_score: Column
) -> DataFrame:
    """Update scores from incoming contributions, using a union and aggregation to avoid a join."""
    return (
        scores.withColumn("inflow", F.lit(0.0))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("weight_out").alias("weight_out"),
            F.max("weight_in").alias("weight_in"),
            F.max("score").alias("old_score"),
            new_score.alias("score"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with a representative of its ``component``.

    Uses randomized contraction: each iteration merges every node into whichever of itself and its
    neighbours has the smallest hash, with a new seed each time. The graph shrinks by a constant
    factor on average, so even a long chain takes a logarithmic number of iterations (Bögeholz,
    Brand and Todor, "In-database Connected Component Analysis", 2020). Every other iteration,
    starting with the first, compares node IDs instead, which collapses a star centred on its
    smallest node in one step.
    """
    mappings = _merge_nodes(edges)
    labels = mappings.pop() if mappings else edges.limit(0).toDF("node", "component")
    for mapping in reversed(mappings):
        label_lookup = LookupTable(labels.toDF("component", "final"))
        labels = label_lookup.join(mapping, ["component"], "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _merge_nodes(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain, and return each iteration's node mapping."""
    mappings: list[DataFrame] = []
    with temporary_folder(edges.sparkSession) as temp_dir:
        while True:
            # A checkpoint would inherit the size estimate of the joins, which grows with every
            # iteration until planning stalls. Writing a table resets it to the actual size.
            edges = write_table(
                _simple_graph(edges), (temp_dir / f"pass-{len(mappings)}").path
            )
            if edges.isEmpty():
                return mappings
            component_lookup = LookupTable(_merge_targets(edges, seed=len(mappings)))
            mappings.append(component_lookup.table)
            for endpoint in _ENDPOINT_COLUMNS:
                mapped_edges = component_lookup.join(
                    edges.withColumnRenamed(endpoint, "node"), ["node"]
                )
                edges = mapped_edges.drop("node").withColumnRenamed(
                    "component", endpoint
                )


def _simple_graph(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges without self-loops."""
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.least(*_ENDPOINT_COLUMNS).alias("source"),
            F.greatest(*_ENDPOINT_COLUMNS).alias("target"),
        )
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed % 2 else F.lit(0)
        for endpoint in _ENDPOINT_COLUMNS
    }
    sort_keys = (
        F.struct(priorities[endpoint].alias("draw"), F.col(endpoint).alias("owner"))
        for endpoint in _ENDPOINT_COLUMNS
    )
    return (
        edges.select(
            F.least(*sort_keys).alias("ticket"),
            F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("ticket")["owner"].alias("component"))
    )
