"""Fit, compare and cluster video view growth curves."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.analytics.observations import (
    get_observations,
    get_view_snapshots,
    join_daily_view_snapshots,
)
from trendlake.functions.times import (
    HOUR,
    add_seconds,
    parse_published_at,
    seconds_between,
    utc_date,
)
from trendlake.models.clustering import with_cluster
from trendlake.operators.neighbours import nearest_neighbours
from trendlake.sources.scratch import materialize

_CURVE_HOURS = 12
_SHARES = {"share_3h": 3, "share_6h": 6, "share_9h": 9}


def _get_time_bounds_by_day(observations: DataFrame, time_col: Column) -> DataFrame:
    """Return each video's overall `earliest` and `latest` value of `time_col`, with one row per observation date.

    Joining on both video and date spreads a popular video's snapshots across tasks, which reduces skew.
    """
    video_window = Window.partitionBy("video_id")
    daily_bounds = observations.groupBy("video_id", "obs_date").agg(
        F.min(time_col).alias("earliest"), F.max(time_col).alias("latest")
    )
    return daily_bounds.withColumns(
        {
            "earliest": F.min("earliest").over(video_window),
            "latest": F.max("latest").over(video_window),
        }
    )


def fit_growth_curves(bronze: DataFrame, min_points: int = 5) -> DataFrame:
    """Fit `ln(views) = intercept + slope * ln(age in hours)` to each video's view snapshots by least squares."""
    observations = get_observations(bronze)
    age_hours = seconds_between("earliest", "observed_at") / HOUR
    points = (
        get_view_snapshots(observations.filter(F.col("viewcount") > 0))
        .join(
            materialize(
                _get_time_bounds_by_day(
                    observations, parse_published_at("published_at")
                )
            ),
            ["video_id", "obs_date"],
        )
        .filter(age_hours > 0)
        .select("video_id", F.log(age_hours).alias("x"), F.log("views").alias("y"))
    )
    has_variance = F.min("y") < F.max("y")
    fits = points.groupBy("video_id").agg(
        F.count("*").alias("points"),
        F.when(has_variance, F.regr_slope("y", "x")).otherwise(0.0).alias("slope"),
        F.when(has_variance, F.regr_intercept("y", "x"))
        .otherwise(F.min("y"))
        .alias("intercept"),
        F.when(has_variance, F.regr_r2("y", "x")).alias("r_squared"),
    )
    return fits.filter(F.col("points") >= min_points)


def early_curves(bronze: DataFrame) -> DataFrame:
    """Compute the share of each video's view gain in its first 12 trending hours reached after 3, 6 and 9 hours.

    Videos tracked for less than 12 hours, or with no view gain in that period, are excluded.
    """
    observations = get_observations(bronze)
    curve_end = add_seconds("earliest", _CURVE_HOURS * HOUR)
    first_days = _get_time_bounds_by_day(observations, F.col("observed_at")).filter(
        (F.col("latest") >= curve_end) & (F.col("obs_date") <= utc_date(curve_end))
    )

    def get_view_gain(hours: int) -> Column:
        age_seconds = seconds_between("earliest", "observed_at")
        return F.max(F.when(age_seconds <= hours * HOUR, F.col("views"))) - F.max(
            F.when(age_seconds == 0, F.col("views"))
        )

    return (
        join_daily_view_snapshots(observations, first_days.drop("latest"))
        .groupBy("video_id")
        .agg(
            *(
                F.try_divide(get_view_gain(hours), get_view_gain(_CURVE_HOURS)).alias(
                    name
                )
                for name, hours in _SHARES.items()
            )
        )
        .dropna()
    )


def similar_growth_videos(bronze: DataFrame, k: int = 5) -> DataFrame:
    """Find each video's exact `k` nearest neighbours by early growth curve (see `early_curves`)."""
    return nearest_neighbours(
        materialize(early_curves(bronze)), "video_id", list(_SHARES), k
    )


def cluster_growth_curves(
    bronze: DataFrame, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster the early growth curves with k-means. Cluster IDs run from slowest (0) to fastest initial growth."""
    curves = materialize(early_curves(bronze))
    features_df = VectorAssembler(
        inputCols=list(_SHARES), outputCol="features"
    ).transform(curves)
    return with_cluster(features_df, "cluster_id", clusters, seed).drop("features")
