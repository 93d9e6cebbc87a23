"""Compute exact connected components of sets whose Jaccard similarity meets a threshold.

Three filters prune candidate pairs with no false negatives. See Theobald et al., "SpotSigs: Robust and Efficient Near
Duplicate Detection in Large Web Collections", SIGIR 2008.

- Length filter: the size ratio of similar sets is at least `threshold`, so sets are partitioned by size and compared
  only with those in the same or the next partition.
- Prefix filter: with elements sorted by ascending frequency, similar sets share an element in their prefixes, so only
  prefixes are indexed.
- Positional filter: elements before the first shared one cannot be in the intersection, which bounds the overlap.

A large cluster of near-duplicates would still produce a quadratic number of pairs. To avoid this, the first pass
compares each member of a posting list only with that list's representative. The second pass then skips pairs that are
already in the same component.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import bind_once
from trendlake.operators.components import connected_components
from trendlake.operators.joins import skew_join, broadcast_if_small
from trendlake.sources.scratch import materialize

# Prevents floating-point rounding from pruning a pair that lies exactly on a bound.
_EPSILON = 1e-9
_ROWS_PER_SALT = 256
_POSTING_LIST_KEYS = ["element", "partition"]


def jaccard(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two arrays of distinct elements, or 1 if both are empty."""
    return bind_once(
        F.size(F.array_intersect(first, second)),
        lambda overlap: F.coalesce(
            F.try_divide(overlap, F.size(first) + F.size(second) - overlap), F.lit(1.0)
        ),
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index with one row per set, prefix `element` and length `partition`.

    `left` is the number of elements remaining from that position onwards. Elements unique to one set cannot produce a
    match. They count towards the prefix but are not indexed, so a set of mostly unique elements produces no rows.
    """
    elements_df = sets.select(
        "node", F.size("elements").alias("size"), F.explode("elements").alias("element")
    )
    shared_elements_df = materialize(
        elements_df.groupBy("element").count().filter(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "element")))["element"]
    ordered_df = (
        elements_df.join(shared_elements_df, "element")
        .groupBy("node", "size")
        .agg(rarest_first.alias("shared"))
    )

    lower_bound = threshold - _EPSILON
    prefix_length = (
        F.size("shared") - F.ceil(F.col("size") * lower_bound).cast("int") + 1
    )
    prefixes_df = ordered_df.filter(prefix_length > 0).select(
        "node",
        "size",
        F.size("shared").alias("n_shared"),
        F.posexplode(F.slice("shared", 1, prefix_length)).alias("position", "element"),
    )
    partition = F.floor(F.log("size") / -math.log(lower_bound))
    return prefixes_df.select(
        "node",
        "size",
        (F.col("n_shared") - F.col("position")).alias("left"),
        "element",
        F.explode(F.array(partition, partition + 1)).alias("partition"),
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges for pairs of index rows that meet the threshold. The `other` struct holds the second row."""
    min_overlap = (F.col("size") + F.col("other.size")) * (
        threshold / (1 + threshold) - _EPSILON
    )
    filtered_df = pairs.filter(
        (F.col("node") != F.col("other.node"))
        & (F.least("left", "other.left") >= min_overlap)
    )
    candidates_df = filtered_df.select(
        F.greatest("node", "other.node"), F.least("node", "other.node")
    ).toDF("src", "dst")
    edges_df = candidates_df.distinct()
    for endpoint in ("src", "dst"):
        edges_df = skew_join(
            edges_df, sets.toDF(endpoint, f"{endpoint}_elements"), [endpoint]
        )
    return edges_df.filter(
        jaccard(F.col("src_elements"), F.col("dst_elements")) >= threshold
    ).select("src", "dst")


def _find_cross_component_pairs(
    index_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return cross-component pairs within each posting list. At least one side is outside its largest component."""
    postings_df = materialize(
        index_df.join(components_df, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    multi_component_lists_df = (
        postings_df.groupBy(*_POSTING_LIST_KEYS, "root")
        .count()
        .groupBy(*_POSTING_LIST_KEYS)
        .agg(
            F.max(F.struct("count", "root")).alias("largest"),
            F.sum("count").alias("members"),
        )
        .filter(F.col("largest.count") < F.col("members"))
    )
    members_df = materialize(
        skew_join(postings_df, multi_component_lists_df, _POSTING_LIST_KEYS)
    )
    is_outside_largest = F.col("root") != F.col("largest.root")
    n_salts = F.ceil(F.col("members") / _ROWS_PER_SALT)
    replicated_df = members_df.filter(is_outside_largest).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_df = members_df.select(
        *_POSTING_LIST_KEYS,
        F.pmod(F.xxhash64("node"), n_salts).alias("salt"),
        F.struct(
            "left", "node", "size", "root", is_outside_largest.alias("is_stray")
        ).alias("other"),
    )
    return replicated_df.join(salted_df, [*_POSTING_LIST_KEYS, "salt"]).filter(
        ~F.col("other.is_stray") | (F.col("root") < F.col("other.root"))
    )


def find_jaccard_components(sets: DataFrame, threshold: float) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component. Roots themselves are omitted.

    Args:
        sets: Materialized DataFrame with a unique `node` and `elements`, a non-empty array of distinct values.
    """
    if not _EPSILON < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    index_df = materialize(_build_prefix_index(sets, threshold))
    indexed_nodes_df = broadcast_if_small(
        materialize(index_df.select("node").distinct())
    )
    sets = materialize(
        sets.select("node", "elements").join(indexed_nodes_df, "node", "left_semi")
    )

    # Use the member with the largest fraction of elements remaining, since it has the fewest rare elements.
    representative = F.max(
        F.struct((F.col("left") / F.col("size")).alias("share"), "left", "node", "size")
    )
    representative_pairs_df = skew_join(
        index_df,
        index_df.groupBy(*_POSTING_LIST_KEYS).agg(representative.alias("other")),
        _POSTING_LIST_KEYS,
    )
    components_df = connected_components(
        _verify_candidate_pairs(representative_pairs_df, sets, threshold)
    )
    remaining_edges_df = _verify_candidate_pairs(
        _find_cross_component_pairs(index_df, components_df), sets, threshold
    )
    return connected_components(
        remaining_edges_df.union(components_df.select("node", "root"))
    )
