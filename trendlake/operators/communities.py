"""Community detection in weighted graphs using the Louvain method.

See Blondel et al., "Fast unfolding of communities in large networks", 2008. Nodes move to the neighbouring community
with the highest modularity gain; the communities then become the nodes of a smaller graph, and the process repeats.
Modularity discounts the edges expected from a node's degree alone, so hubs do not collapse the graph into one community.

Here all nodes move in parallel, which can overshoot. An iteration that lowers modularity is discarded and retried with
fewer nodes.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import skew_join
from trendlake.sources.scratch import materialize, materialize_with_metrics

_MIN_IMPROVEMENT = 0.005


class _AssignmentEvaluation(NamedTuple):
    """An assignment's `members` with each node's `best` community, its modularity, and how many nodes would move."""

    members: DataFrame
    modularity: float
    movers: int


def _relabel(df: DataFrame, node_col: str, members: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its community."""
    labelled_df = skew_join(
        df,
        members.select(F.col("node").alias(node_col), F.col("community").alias("_to")),
        [node_col],
    )
    return labelled_df.withColumn(node_col, F.col("_to")).drop("_to")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    """Assign each node to its own community, with its weighted degree (`strength`) and self-loop weight (`loop`)."""
    self_loop_weight = F.sum(
        F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
    )
    nodes = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength"), self_loop_weight.alias("loop")
    )
    return nodes.withColumn("community", F.col("node"))


def _evaluate_assignment(
    edges: DataFrame, members: DataFrame, total_weight: float
) -> _AssignmentEvaluation:
    """Compare each node's modularity gain in its current community with that in each neighbouring community."""
    current_candidates = members.select(
        F.col("node").alias("src"),
        F.col("community").alias("dst"),
        F.lit(0).alias("weight"),
    )
    candidates = _sum_edge_weights(
        _relabel(edges, "dst", members).unionByName(current_candidates)
    ).toDF("node", "option", "weight")
    volumes = members.groupBy(F.col("community").alias("option")).agg(
        F.sum("strength").alias("volume")
    )

    is_current = F.col("option") == F.col("community")
    strength_share = F.col("strength") / total_weight
    excess_weight = F.col("weight") - F.col("volume") * strength_share
    gain = F.when(
        is_current, excess_weight - F.col("loop") + F.col("strength") * strength_share
    ).otherwise(excess_weight)
    # Require the target's volume to exceed the node's strength (ties broken by ID) so two nodes cannot swap forever.
    is_heavier = F.struct("volume", "option") > F.struct("strength", "community")
    evaluated_members, metrics = materialize_with_metrics(
        skew_join(skew_join(candidates, volumes, ["option"]), members, ["node"])
        .filter(is_current | is_heavier)
        .groupBy(*members.columns)
        .agg(
            F.max(F.struct(gain, is_current, "option"))["option"].alias("best"),
            F.max(F.when(is_current, excess_weight)).alias("excess"),
        ),
        modularity=F.sum("excess") / total_weight,
        movers=F.count_if(F.col("best") != F.col("community")),
    )
    return _AssignmentEvaluation(evaluated_members.drop("excess"), **metrics)


def _move_nodes(
    edges: DataFrame, members: DataFrame, total_weight: float
) -> tuple[DataFrame, float]:
    """Move nodes between communities until modularity converges. Return the final members and the modularity gain.

    Termination is guaranteed: modularity cannot exceed 1, and every decrease halves the fraction of nodes that move.
    """
    initial = current = _evaluate_assignment(edges, members, total_weight)
    sample_modulus = 1
    for iteration in count():
        if not current.movers:
            break
        is_sampled = F.pmod(F.xxhash64("node", F.lit(iteration)), sample_modulus) == 0
        updated_members = current.members.withColumn(
            "community", F.when(is_sampled, F.col("best")).otherwise(F.col("community"))
        )
        proposed = _evaluate_assignment(
            edges, updated_members.drop("best"), total_weight
        )
        modularity_delta = proposed.modularity - current.modularity
        if modularity_delta > 0:
            current = proposed
        else:
            sample_modulus *= 2
        if abs(modularity_delta) < _MIN_IMPROVEMENT:
            break
    return current.members.drop("best"), current.modularity - initial.modularity


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` to a `community`, which is labelled with an arbitrary node's ID.

    Args:
        edges: `src`, `dst` and a positive `weight`, with every edge in both directions.
    """
    edges, metrics = materialize_with_metrics(
        edges.select("src", "dst", "weight"), weight=F.sum("weight")
    )
    members = _init_singleton_communities(edges)
    if not metrics["weight"]:
        return members.select("node", "community")
    level_edges = edges
    while True:
        level_members, modularity_gain = _move_nodes(
            level_edges, _init_singleton_communities(level_edges), metrics["weight"]
        )
        if modularity_gain < _MIN_IMPROVEMENT:
            break
        members = _relabel(members, "community", level_members)
        level_edges = materialize(
            _sum_edge_weights(
                _relabel(
                    _relabel(level_edges, "src", level_members), "dst", level_members
                )
            )
        )
    # Refine on the original graph: individual nodes that moved as part of a merged community may fit better elsewhere.
    refined_members, _ = _move_nodes(edges, materialize(members), metrics["weight"])
    return refined_members.select("node", "community")
