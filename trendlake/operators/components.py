"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of steps grows with the
logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import skew_join
from trendlake.sources.scratch import stepwise


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each node's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return skew_join(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    edges_with_min_parent = skew_join(edges, _get_min_parents(edges), ["node"])
    return edges_with_min_parent.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select("node").union(edges.select("parent").distinct())
    return endpoints.groupBy("node").count().filter(F.col("count") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the undirected `src`, `dst` edges to its `root`, the minimum node in its component.

    Root nodes have no row of their own in the result.
    """
    directed_edges = edges.select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("parent")
    )
    with stepwise() as checkpoint:
        parent_edges = checkpoint(
            directed_edges.filter(F.col("node") != F.col("parent")).distinct()
        )
        while not _is_star_forest(parent_edges):
            parent_edges = checkpoint(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "root")
