"""Predict at the end of each day which videos will still be on a chart the next day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.analytics.observations import get_observations
from trendlake.functions.times import DAY, HOUR, second_of_day
from trendlake.sources.scratch import materialize_with_metrics


def _aggregate_video_days(bronze: DataFrame) -> DataFrame:
    observed_second = second_of_day("observed_at")
    by_video_day = get_observations(bronze).groupBy("video_id", "obs_date")
    video_window = Window.partitionBy("video_id").orderBy("obs_date")
    return by_video_day.agg(
        F.count("*").alias("sightings"),
        F.count_if(observed_second >= DAY - 2 * HOUR).alias("closing_sightings"),
        F.min(observed_second).alias("first_second"),
        F.max(observed_second).alias("last_second"),
        F.max("viewcount").alias("views"),
    ).withColumns(
        {
            "days_seen": F.row_number().over(video_window),
            "stayed": F.lead("obs_date")
            .over(video_window)
            .eqNullSafe(F.date_add("obs_date", 1)),
        }
    )


def _build_features() -> dict[str, Column]:
    hours_since_last_seen = (DAY - F.col("last_second")) / HOUR
    return {
        "hours_unseen": hours_since_last_seen,
        "log_hours_unseen": F.log1p(hours_since_last_seen),
        "hours_listed": (F.col("last_second") - F.col("first_second")) / HOUR,
        "log_sightings": F.log("sightings"),
        "log_closing_sightings": F.log1p("closing_sightings"),
        "log_days_seen": F.log("days_seen"),
        "log_views": F.log1p(F.greatest("views", F.lit(0))),
    }


def _fit_log_odds(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its log odds as a column expression, so scoring needs no feature vectors."""
    features = _build_features()
    labelled_df = training_df.withColumns(
        {**features, "label": F.col("stayed").cast("double")}
    )
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(features_df)
    terms = (
        feature * weight
        for feature, weight in zip(
            features.values(), model.coefficients.toArray().tolist()
        )
    )
    return sum(terms, F.lit(model.intercept))


def predict_still_trending(
    bronze: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Predict the next-day retention `probability` for each video and day from `first_day` to `last_day`.

    The model is trained on days whose outcome was known before `first_day`. `stayed` is the ground-truth label.
    """
    is_training_row = F.date_add("obs_date", 1) < F.lit(first_day)
    video_days, class_counts = materialize_with_metrics(
        _aggregate_video_days(bronze),
        stayed=F.count_if(is_training_row & F.col("stayed")),
        left=F.count_if(is_training_row & ~F.col("stayed")),
    )
    if class_counts["stayed"] and class_counts["left"]:
        probability = 1 / (
            1 + F.exp(-_fit_log_odds(video_days.filter(is_training_row)))
        )
    else:
        # Fitting a classifier needs examples of both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit(
            (class_counts["stayed"] + 1)
            / (class_counts["stayed"] + class_counts["left"] + 2)
        )
    scoring_df = video_days.filter(F.col("obs_date").between(first_day, last_day))
    return scoring_df.select(
        "video_id", "obs_date", "stayed", probability.alias("probability")
    )
