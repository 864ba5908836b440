"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from signalsift.operators.joins import SizedTable, lookup, checkpoint_and_measure


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, leader``, where the leader is the lowest-hash node within two hops, including the node itself."""
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("near"))
        for src, dst in ("ab", "ba")
    ]
    neighbours = edges.select(inline(array(*directed_edges)))

    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("leader")
        )

    one_hop_min = neighbours.groupBy("near").agg(
        F.min(least(hash_priority("node"), hash_priority("near"))).alias("best")
    )
    two_hop_candidates = lookup(neighbours, one_hop_min, "near", col("node"), "inner")
    return two_hop_candidates.groupBy("node").agg(
        F.min("best")["leader"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: SizedTable) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint, other in ("ab", "ba"):
        edges = lookup(
            edges,
            leaders.renamed(endpoint, f"leader_{endpoint}"),
            endpoint,
            col(other),
            "inner",
        )
    leader_cols = ("leader_a", "leader_b")
    return (
        edges.select(least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b"))
        .filter("a != b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, leader`` for every node in the edge list ``a, b``. Connected nodes share a leader.

    Each iteration merges nodes into their leaders using a new hash seed. This shrinks every component, including
    long chains, by a constant factor on average, so the iteration count is logarithmic and each costs less.
    """
    edges = checkpoint_and_measure(edges.select("a", "b").distinct()).rows
    leader_mappings = []
    for seed in count():
        leader_mappings.append(checkpoint_and_measure(_select_leaders(edges, seed)))
        edges = checkpoint_and_measure(_contract_edges(edges, leader_mappings[-1])).rows
        if edges.isEmpty():
            break
    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined_df = lookup(
            mapping.rows, leaders.renamed("leader", "final"), "leader", col("node")
        )
        leaders = checkpoint_and_measure(
            joined_df.select("node", coalesce("final", "leader").alias("leader"))
        )
    return leaders.rows
