"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is roughly logarithmic in the graph's diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import salted_join
from airledger.storage.scratch import checkpointed, materialize_to_parquet


def component_roots(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its connected component.

    Roots themselves and isolated nodes are omitted.
    """
    endpoints = F.greatest(src_column, dst_column).alias("high"), F.least(
        src_column, dst_column
    ).alias("low")
    edges = checkpointed(
        input_edges.select(*endpoints).filter("high <> low").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(
            _small_star(checkpointed(_large_star(edges))), "edges"
        )
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left", spread_left="high")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"], spread_left="low")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
