"""Forecast a video's view count several hours ahead.

The baseline extrapolates the current view rate. A linear model learns a multiplicative correction to it from changes
in the view rate, video age and time of day. Using ratios lets videos with very different view counts train the same
model.
"""

import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.analytics.lifecycle import earliest_published_at
from trendlake.analytics.observations import (
    get_observations,
    observed_hour,
    video_hour_window,
    video_hour_range_window,
)
from trendlake.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    timestamp_or_now,
    second_of_day,
    seconds_between,
)
from trendlake.sources.scratch import materialize_with_metrics

_VIEW_RATE_HOURS = 2


def _views_per_hour(hours: int) -> Column:
    """Compute views per hour over the last `hours` clock hours from actual observation times, floored at 0."""
    lookback_window = video_hour_range_window(-hours, -1)
    view_gain = F.col("views").cast("double") - F.first("views").over(lookback_window)
    elapsed_seconds = seconds_between(
        F.first("read_at").over(lookback_window), "read_at"
    )
    return F.greatest(F.try_divide(view_gain * HOUR, elapsed_seconds), F.lit(0))


def _clipped_log_ratio(value: Column, baseline: Column) -> Column:
    """Compute the smoothed log ratio, clipped so that a view count audit or an outlier cannot dominate the fit."""
    return F.least(
        F.greatest(
            F.log1p(F.greatest(value, F.lit(0))) - F.log1p(baseline), F.lit(-1.5)
        ),
        F.lit(1.0),
    )


def _build_features() -> dict[str, Column]:
    """Build the feature expressions from the current and earlier hours only, to avoid data leakage."""
    start_time = F.coalesce(
        F.min("published_at").over(video_hour_window()),
        F.min("hour").over(video_hour_window()),
    )
    age_hours = F.greatest(seconds_between(start_time, "read_at") / HOUR, F.lit(1))
    day_angle = second_of_day("hour") * (2 * math.pi / DAY)
    log_rate_ratio_6h = _clipped_log_ratio(
        _views_per_hour(6), _views_per_hour(_VIEW_RATE_HOURS)
    )
    return {
        "last_hour_pace": _clipped_log_ratio(
            _views_per_hour(1), _views_per_hour(_VIEW_RATE_HOURS)
        ),
        "slowing": F.greatest(log_rate_ratio_6h, F.lit(0)),
        "surging": F.least(log_rate_ratio_6h, F.lit(0)),
        "youth": 1 / F.sqrt(age_hours),
        "log_age": F.log(age_hours),
        "day_sine": F.sin(day_angle),
        "day_cosine": F.cos(day_angle),
    }


def forecast_views(
    bronze: DataFrame, train_until: datetime, horizon_hours: int = 6
) -> DataFrame:
    """Forecast views `horizon_hours` ahead for every hour from `train_until` on whose previous hour was observed.

    The model is trained only on data observed before `train_until`. `actual_views` is the ground truth, if available.
    """
    features = _build_features()
    is_training_row = F.col("actual_views").isNotNull() & (
        add_seconds("hour", (horizon_hours + 1) * HOUR) <= timestamp_or_now(train_until)
    )
    hourly_df, metrics = materialize_with_metrics(
        get_observations(bronze)
        .groupBy("video_id", observed_hour())
        .agg(
            F.max("viewcount").alias("views"),
            F.max("observed_at").alias("read_at"),
            earliest_published_at(),
        )
        .withColumns(
            {
                "follows": F.count("*").over(video_hour_range_window(-1, -1)) > 0,
                "actual_views": F.max("views").over(
                    video_hour_range_window(horizon_hours, horizon_hours)
                ),
                "steady_gain": _views_per_hour(_VIEW_RATE_HOURS) * horizon_hours,
                **features,
            }
        )
        .filter("follows"),
        examples=F.count_if(is_training_row),
    )
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(hourly_df)
    forecast_df = features_df.filter(F.col("hour") >= timestamp_or_now(train_until))
    if metrics["examples"] > len(features):
        label = _clipped_log_ratio(
            F.col("actual_views").cast("double") - F.col("views"), F.col("steady_gain")
        )
        model = LinearRegression(solver="normal", regParam=1e-3).fit(
            features_df.filter(is_training_row).withColumn("label", label)
        )
        forecast_df = model.transform(forecast_df)
    else:
        forecast_df = forecast_df.withColumn("prediction", F.lit(0.0))
    predicted_views = F.greatest(
        F.col("views") + F.col("steady_gain") * F.exp("prediction"), F.lit(0.0)
    )
    return forecast_df.select(
        "video_id",
        "hour",
        "views",
        "actual_views",
        predicted_views.alias("predicted_views"),
    )
