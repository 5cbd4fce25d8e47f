"""Find groups of mutually similar near-duplicates without pairwise comparisons.

Take any token set ``P`` as a reference pattern, and let a set have ``m`` missing and ``e`` extra
tokens relative to it. Two such sets have an intersection of at least ``|P| - m1 - m2`` tokens and
a union of at most ``|P| + e1 + e2``. Their Jaccard similarity is therefore at least ``t`` if each
satisfies ``m + t * e <= (1 - t) * |P| / 2``. The sets that pass this test form a *clique*, whose
edge count follows from its size. Pages generated from one template thus need only one comparison
each, regardless of how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.llm.groups import SaltedGroups
from crestline.llm.steps import checkpoint_rows
from crestline.operators.joins import LookupTable

# Sets sampled per group to build its consensus pattern. A poor pattern hurts runtime, not recall.
_CONSENSUS_SAMPLE_SIZE = 15


def find_cliques(
    candidates_df: DataFrame, tokens: Column, threshold: float
) -> DataFrame:
    """Return ``node``, ``member``, ``weight`` and ``clique`` for each set close to its pattern.

    Candidates are grouped by ``home``, and ``tokens`` gives each row's distinct tokens. The clique
    id is a hash of the group's consensus pattern, so groups with the same pattern share a clique.
    All other sets are omitted and left to the tiled pairwise comparison.
    """
    token_sets_df = candidates_df.select(
        "home", "node", "member", "weight", tokens.alias("tokens")
    )
    set_size = F.size("tokens")
    pattern_size = F.size("pattern")
    intersection_size = F.size(F.array_intersect("tokens", "pattern"))
    deviation = (
        pattern_size + threshold * set_size - (1 + threshold) * intersection_size
    )
    return checkpoint_rows(
        LookupTable(_consensus_tokens(candidates_df, tokens))
        .join(token_sets_df, ["home"])
        .filter(deviation <= (1 - threshold) * pattern_size / 2)
        .select("node", "member", "weight", "clique")
    )


def clique_links(cliques_df: DataFrame) -> DataFrame:
    """Return ``links`` and ``root`` for each ``member``.

    ``links`` is the total weight of the clique's other members; ``root`` is its smallest member.
    """
    groups = SaltedGroups(cliques_df, "clique", spread_by="node")
    totals_df = groups.rows_with_totals(total=F.sum("weight"), root=F.min("member"))
    return totals_df.select(
        "member", (F.col("total") - F.col("weight")).alias("links"), "root"
    )


def _consensus_tokens(candidates_df: DataFrame, tokens: Column) -> DataFrame:
    """Return the tokens that occur in a majority of the sampled sets for each ``home``."""
    return (
        candidates_df.withColumn(
            "seat", F.row_number().over(Window.partitionBy("home").orderBy("member"))
        )
        .filter(F.col("seat") <= _CONSENSUS_SAMPLE_SIZE)
        .select("home", F.explode(tokens).alias("token"))
        .groupBy("home", "token")
        .count()
        .filter(2 * F.col("count") > _CONSENSUS_SAMPLE_SIZE)
        .groupBy("home")
        .agg(F.sort_array(F.collect_list("token")).alias("pattern"))
        .withColumn("clique", F.xxhash64("pattern"))
    )
