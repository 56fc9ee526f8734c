"""Operators for undirected graphs.

A graph is an edge list with columns `node` and `neighbour`. It has no self-loops, and each edge
is listed once, in either direction.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.joins import LookupTable
from pagetide.workspace import materialize, store


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges, one in each direction."""
    directed_edges = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node")
    return edges_df.select(directed_edges.alias("node", "neighbour"))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the component's smallest node) and `component_size`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash. Each iteration is expected to remove a fixed fraction of the
    nodes, so even a long chain takes a logarithmic number of iterations over a shrinking edge set.
    Each seed is used for three iterations, enough to collapse a star or similarly shallow component.
    """
    directed_edges_df = materialize(symmetrize_edges(edges_df))
    representatives = _select_representatives(directed_edges_df, seed=0)
    assignments_df = representatives.rows
    for iteration in count(1):
        directed_edges_df = store(_contract_edges(directed_edges_df, representatives))
        if directed_edges_df.isEmpty():
            break
        representatives = _select_representatives(
            directed_edges_df, seed=iteration // 3
        )
        assignments_df = _update_representatives(assignments_df, representatives)

    assignments_df = materialize(assignments_df)
    components_df = assignments_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return (
        LookupTable.of(components_df, ["leader"]).attach(assignments_df).drop("leader")
    )


def _select_representatives(edges_df: DataFrame, seed: int) -> LookupTable:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def hash_sort_key(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col_name).alias("hash"),
            F.col(col_name).alias("name"),
        )

    min_hash_key = F.min(F.least(hash_sort_key("node"), hash_sort_key("neighbour")))
    return LookupTable.of(
        edges_df.groupBy("node").agg(min_hash_key["name"].alias("leader")), ["node"]
    )


def _contract_edges(edges_df: DataFrame, representatives: LookupTable) -> DataFrame:
    """Replace edge endpoints with their representatives, dropping self-loops and duplicates."""
    neighbour_representatives = representatives.renamed(
        node="neighbour", leader="far_leader"
    )
    return (
        neighbour_representatives.attach(representatives.attach(edges_df))
        .filter(F.col("leader") != F.col("far_leader"))
        .select(F.col("leader").alias("node"), F.col("far_leader").alias("neighbour"))
        .distinct()
    )


def _update_representatives(
    assignments_df: DataFrame, representatives: LookupTable
) -> DataFrame:
    """Reassign each node to its current representative's new representative, if there is one."""
    joined_df = representatives.renamed(node="leader", leader="successor").attach(
        assignments_df, "left"
    )
    updated_df = joined_df.select(
        "node", F.coalesce("successor", "leader").alias("leader")
    )
    return updated_df if representatives.is_small else materialize(updated_df)
