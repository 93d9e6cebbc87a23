"""Weighted PageRank on an undirected graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import skew_join
from trendlake.sources.scratch import materialize_with_metrics, stepwise

# The edges of a high-degree node are hashed into shards of about this size to distribute them across tasks.
_EDGES_PER_SHARD = 5_000
_ITERATIONS_PER_CHECKPOINT = 5


def _shard_count() -> Column:
    return F.ceil(F.col("neighbours") / _EDGES_PER_SHARD)


def _degree_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("neighbours"), F.sum("weight").alias("strength")


def _build_edge_shards(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Build an adjacency list (`links`) per node and shard, pre-partitioned so that iterations only shuffle scores."""
    return (
        skew_join(edges, degrees.withColumnRenamed("node", "src"), ["src"])
        .withColumn("shard", F.pmod(F.xxhash64("dst"), _shard_count()))
        .repartition("src", "shard")
        .groupBy("src", "shard")
        .agg(
            F.collect_list(F.struct(F.col("dst").alias("node"), "weight")).alias(
                "links"
            )
        )
    )


def _propagate_scores(
    scores: DataFrame, shards: DataFrame, base: float, damping: float
) -> DataFrame:
    source_scores = scores.select(
        F.col("node").alias("src"),
        F.explode(F.sequence(F.lit(0), _shard_count() - 1)).alias("shard"),
        (F.col("score") / F.col("strength")).alias("per_weight"),
    )
    score = base + damping * F.sum(F.col("per_weight") * F.col("weight"))
    contributions = shards.join(source_scores, ["src", "shard"]).select(
        "per_weight", F.inline("links")
    )
    return contributions.groupBy("node").agg(
        *_degree_aggregates(), score.alias("score")
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its degree (`neighbours`) and PageRank `score`. The scores sum to 1.

    Args:
        nodes: One row per `node`, including isolated nodes.
        edges: `src`, `dst` and a positive `weight`, with every edge listed in both directions.
    """
    degrees, counts = materialize_with_metrics(
        nodes.join(
            edges.groupBy(F.col("src").alias("node")).agg(*_degree_aggregates()),
            "node",
            "left",
        ).fillna({"neighbours": 0}),
        nodes=F.count("*"),
        isolated=F.count_if(F.col("neighbours") == 0),
    )
    uniform_score = 1 / max(counts["nodes"], 1)
    shards = _build_edge_shards(edges, degrees).persist()
    try:
        # Isolated (dangling) nodes all have the same score and redistribute it uniformly, so one scalar tracks them.
        base = uniform_score
        scores = degrees.filter(F.col("neighbours") > 0).withColumn(
            "score", F.lit(uniform_score)
        )
        with stepwise() as checkpoint:
            for iteration in range(1, iterations + 1):
                base = (
                    1 - damping + damping * base * counts["isolated"]
                ) * uniform_score
                scores = _propagate_scores(scores, shards, base, damping)
                if (
                    iteration % _ITERATIONS_PER_CHECKPOINT == 0
                    or iteration == iterations
                ):
                    scores = checkpoint(scores)
    finally:
        shards.unpersist()
    isolated = degrees.filter(F.col("neighbours") == 0).withColumn("score", F.lit(base))
    return scores.unionByName(isolated).drop("strength")
