"""Approximate aggregations that use mergeable, bounded-size sketches to avoid shuffling raw rows.

Sketches are merged in two stages, so that no single task has to merge the sketches of every scan task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.analytics.observations import get_observations

_MERGE_TASKS = 256

# Sketch sizes and their error bounds.
_HLL_LOG_BUCKETS = 14  # 0.8% relative standard error
_KLL_SIZE = 8192  # 0.04% rank error at 99% confidence
_TRACKED_CHANNELS = 10_000  # Frequency error of 0.03% of the total row count


def _merge_task_id() -> Column:
    return (F.spark_partition_id() % _MERGE_TASKS).alias("merge_task")


def daily_video_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the observation count and a HyperLogLog `sketch` of video ids per day."""
    return (
        get_observations(bronze)
        .groupBy("obs_date", _merge_task_id())
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("video_id"), _HLL_LOG_BUCKETS).alias("sketch"),
        )
        .groupBy("obs_date")
        .agg(
            F.sum("rows").alias("observations"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def distinct_video_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct video counts using only the output of `daily_video_sketches`."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("obs_date", "days_later").alias("obs_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("observations"))).alias("observations"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "videos_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("videos_7d"),
        )
        .filter(F.col("observations").isNotNull())
    )


def approx_view_quantiles(
    bronze: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate daily view count percentiles with a KLL sketch. Results are observed values, never interpolated."""
    daily_sketches = (
        get_observations(bronze)
        .groupBy("obs_date", _merge_task_id())
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint("viewcount", _KLL_SIZE).alias("sketch"),
        )
        .groupBy("obs_date")
        .agg(
            F.sum("rows").alias("observations"),
            F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in percentiles])
    )
    per_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    ).alias("percentile", "views")
    return daily_sketches.select("*", per_percentile).select(
        "obs_date", "percentile", "observations", "views"
    )


def approx_dominant_channels(bronze: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Find channels estimated to hold at least `min_share` of all chart slots, using a frequent-items sketch."""
    max_items_tracked = F.lit(_TRACKED_CHANNELS)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("channel"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(1 / min_share) + 1)
    )
    return (
        bronze.filter(F.col("channel").isNotNull())
        .groupBy(_merge_task_id())
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        # Group by a constant so that empty input produces no sketch. Spark cannot deserialise an empty one.
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            F.inline(frequent_items).alias("channel", "estimated_rows"), "total_rows"
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )
