"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.joins import skew_safe_join
from paystrata.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a symmetric edge list with its `component`, identified by one of the component's nodes.

    `edges` has two columns, a node and its neighbour. The output's node column takes the name of the first.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node merges into the node with the lowest
    hash among itself and its neighbours. This repeats on the contracted graph, with a new seed, until no edges remain.
    Each iteration shrinks the graph by a constant factor, so even a long path needs only O(log n) iterations.
    """
    node, neighbour = edges.columns
    mappings: list[DataFrame] = []
    edges = materialize(edges, "links")
    while not mappings or not edges.isEmpty():
        priorities = [
            F.struct(F.xxhash64(F.lit(len(mappings)), name), F.col(name).alias("id"))
            for name in edges.columns
        ]
        representatives = edges.groupBy(node).agg(
            F.min(F.least(*priorities))["id"].alias("component")
        )
        mappings.append(representatives)
        # Each pass relabels one endpoint and swaps the columns, so two passes relabel both endpoints.
        for _ in range(2):
            edges = (
                skew_safe_join(edges, representatives, node)
                .select(neighbour, "component")
                .toDF(node, neighbour)
            )
        edges = materialize(
            edges.where(F.col(node) != F.col(neighbour)).distinct(), "links"
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = skew_safe_join(mapping, final_labels, "component", "left").select(
            node, F.coalesce("final", "component").alias("component")
        )
    return labels
