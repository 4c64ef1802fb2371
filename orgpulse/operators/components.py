"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the neighbour with the smallest hash. The graph shrinks by a
constant factor regardless of topology, so even a chain needs only O(log n) iterations. High-degree
nodes are handled with aggregation and salted joins, without enumerating pairs of neighbours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from orgpulse.operators.skew import join_broadcast_or_salted
from orgpulse.sinks.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with its connected component.

    ``edges`` must have two non-null columns of the same type. Returns ``node`` and ``component``,
    where ``component`` is an arbitrary representative node.
    """
    with scratch_scope() as persist_result:
        edges = materialize(edges.toDF("a", "b"))
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(_choose_representatives(edges, seed=len(mappings)))
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
            )
            edges = materialize(
                contracted.filter(col("a") != col("b"))
                .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
                .distinct()
            )
        labels = mappings.pop()
        for step, mapping in enumerate(reversed(mappings)):
            labels = _relabel_nodes(
                mapping, "component", materialize(labels) if step else labels
            )
        return persist_result(labels)


def connected_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` and label each component with its smallest node."""
    labels = connected_components(edges)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    joined = join_broadcast_or_salted(labels, min_nodes, ["component"], by=["node"])
    return joined.select("node", col("smallest").alias("component"))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node in its neighbourhood, then pointer-jump once."""

    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("best"),
    )
    representatives = endpoints.groupBy("node").agg(
        F.min("best")["node"].alias("component")
    )
    return materialize(_relabel_nodes(representatives, "component", representatives))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        col("node").alias(column), col("component").alias("_leader")
    )
    joined = join_broadcast_or_salted(df, lookup, [column], by=df.columns, how="left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)
