"""Reconciliation checks across the topic, Bronze and Silver."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.analytics.observations import get_latest_observations, get_observations
from trendlake.sources.messages import decode_messages


def silver_staleness(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Measure how far each video's Silver view count, fixed at its first observation, lags its latest observation."""
    stored_views = (
        silver.groupBy("video_id")
        .agg(F.max("viewcount").alias("stored_views"))
        .dropna()
    )
    latest_views = get_latest_observations(get_observations(bronze)).toDF(
        "video_id", "last_seen", "latest_views"
    )
    return stored_views.join(latest_views, "video_id").withColumns(
        {
            "views_behind": F.col("latest_views") - F.col("stored_views"),
            "stored_share": F.when(
                F.col("latest_views") > 0, F.col("stored_views") / F.col("latest_views")
            ),
        }
    )


def reconcile_layers(
    messages: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Count each video's rows in every layer and add a `status` for its progress through the pipeline."""
    layers = {
        "topic_rows": decode_messages(messages, "video_id STRING"),
        "bronze_rows": bronze,
        "silver_rows": silver,
    }
    tagged_dfs = (
        df.select("video_id", F.lit(layer).alias("layer"))
        for layer, df in layers.items()
    )
    status = (
        F.when(F.col("video_id").isNull(), "no_id")
        .when(F.col("silver_rows") > 1, "doubled")
        .when(F.col("silver_rows") == 1, "refined")
        .when(F.col("bronze_rows") > 0, "awaiting_silver")
        .otherwise("awaiting_bronze")
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("video_id")
        .agg(*(F.count_if(F.col("layer") == layer).alias(layer) for layer in layers))
        .withColumn("status", status)
    )
