"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Near-duplicate graphs are already close to star-shaped, so they converge in one or two iterations.
Any other graph takes O(log^2 n). Each component ends up as a star centred on its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.frames import stored
from lotledger.operators.lookup import join_lookup


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) pairs mapping each non-root node to the smallest node in its component.

    ``edges`` holds undirected edges in two columns, which may have any names.
    """
    edges = _orient_edges(edges)
    while True:
        symmetric_edges = edges.union(edges.select("root", "node"))
        node_stats = stored(
            symmetric_edges.groupBy("node").agg(
                F.min(F.least("node", "root")).alias("least"),
                F.count("*").alias("degree"),
            )
        )
        if node_stats.filter("least < node AND degree > 1").isEmpty():
            return edges

        # Link each node's larger neighbours to the minimum of its neighbourhood (large-star),
        # then do the same for its smaller neighbours (small-star).
        min_neighbours = node_stats.select(F.col("node").alias("root"), "least")
        edges = _orient_edges(
            join_lookup(edges, min_neighbours, ["root"]).select("node", "least")
        )
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
        edges = _orient_edges(
            join_lookup(edges, min_neighbours, ["node"])
            .select("root", "least")
            .union(min_neighbours)
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_columns = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    return stored(oriented.filter("node != root").distinct())
