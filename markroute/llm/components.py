"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markroute.llm.documents import settle
from markroute.operators.joins import join_salted


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    The number of steps grows logarithmically with the node count. Each is materialized, and none increases
    the edge count.
    """
    endpoint_columns = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    ).filter("node != root")
    edges_df = settle(edges_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = settle(_small_star(settle(_large_star(edges_df), "links")), "links")
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: each node has at most one root, and no root has a parent."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, has_root, is_root)"
    )
    return (
        roles_df.groupBy("id")
        .agg((F.sum("has_root") + F.max("is_root")).alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_salted(
        edges_df, _min_neighbours(edges_df).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_salted(edges_df, _min_neighbours(edges_df), ["node"])
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
