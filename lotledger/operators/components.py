"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node is merged into its leader: the node with the lowest hash among itself and its neighbours.
This removes a constant fraction of the nodes on average, so even a long chain needs only a
logarithmic number of iterations, each on a smaller graph than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.lookup import LookupJoin
from lotledger.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) labels for a graph of undirected (node, neighbour) edges.

    The label is one of the component's nodes. Nodes with only self-loops are excluded.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        edges = _deduplicate_edges(_contract_edges(edges, leaders))

    coarser_leaders = labels = contractions.pop() if contractions else edges
    for leaders in reversed(contractions):
        # Plan the join from coarser_leaders: it has as many rows as labels, and its size is known.
        join_strategy = LookupJoin.choose(leaders, coarser_leaders, ["leader"])
        resolved = join_strategy.join(leaders, labels.toDF("leader", "final"))
        coarser_leaders = leaders
        labels = resolved.select("node", F.coalesce("final", "leader"))
    return labels.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    ordered = edges.filter("node != neighbour").select(
        F.least(*endpoints), F.greatest(*endpoints)
    )
    return materialize(ordered.toDF(*endpoints).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str):
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("name"),
        )

    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    min_key = F.min(F.least(build_sort_key("node"), build_sort_key("neighbour")))
    return materialize(
        symmetric_edges.groupBy("node").agg(min_key["name"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in edges.columns:
        leader_lookup = leaders.toDF(endpoint, f"{endpoint}_leader")
        joined = LookupJoin.choose(edges, leader_lookup, [endpoint]).join(
            joined, leader_lookup
        )
    return joined.select("node_leader", "neighbour_leader").toDF("node", "neighbour")
