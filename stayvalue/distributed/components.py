"""Connected components using alternating large-star and small-star operations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list never
grows, and even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.sources.folders import materialize, replace_materialized


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    # Deriving the join key from an aggregate forces a new shuffle, which Spark needs to split a skewed join.
    min_neighbour_df = (
        edges_df.groupBy("node")
        .agg(F.min("node"), F.min("parent"))
        .drop("node")
        .toDF("parent", "lowest")
    )
    return edges_df.join(min_neighbour_df, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))
    return (
        edges_df.join(min_neighbour_df, "node")
        .selectExpr("IF(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(has_parent) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges_df`` must have two non-null columns of the same orderable type.
    """
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    parents_df = materialize(oriented_df.filter("node <> parent").distinct(), "links")
    while not _has_converged(parents_df):
        parents_df = replace_materialized(
            parents_df, _small_star(_large_star(parents_df)), "links"
        )
    return parents_df.withColumnRenamed("parent", "root")
