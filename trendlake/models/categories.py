"""Category classification for Bronze videos. Messages have no category, but the poll archive has labeled titles."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.analytics.charts import explode_chart_items
from trendlake.functions.text import title_terms
from trendlake.functions.times import timestamp_or_now
from trendlake.operators.joins import skew_join
from trendlake.sources.scratch import materialize, materialize_with_metrics

_SMOOTHING = 0.5


def _get_archived_titles(polls: DataFrame) -> DataFrame:
    items_by_title = explode_chart_items(polls, "title", "category").groupBy(
        "video_id", "title"
    )
    return items_by_title.agg(
        F.min("category").alias("category"), F.min("fetched_at").alias("first_listed")
    )


def _predict_categories(training: DataFrame, videos: DataFrame) -> DataFrame:
    """Add `predicted_category` using a naive Bayes model over title terms.

    Complement naive Bayes (Rennie et al., 2003) is not biased toward large categories, and is far more accurate than
    the standard variant when a category has few titles. The model is a table of counts joined to the titles, so the
    vocabulary can be of any size.
    """
    # Append an empty term to every title so that all categories are scored even if every word is out of vocabulary.
    term = F.explode(F.array_append(title_terms("title"), "")).alias("term")
    term_counts, metrics = materialize_with_metrics(
        training.select(F.col("training_category").alias("category"), term)
        .groupBy("category", "term")
        .count(),
        mass=F.sum("count") + _SMOOTHING * F.count_distinct("term"),
    )
    # A term's weight for a category is the log ratio of its total count to its count outside that category.
    term_totals = term_counts.groupBy("term").agg(
        (F.sum("count") + _SMOOTHING).alias("everywhere")
    )
    weights = skew_join(term_counts, term_totals, ["term"]).select(
        "term",
        "category",
        F.log(F.col("everywhere") / (F.col("everywhere") - F.col("count"))).alias(
            "evidence"
        ),
    )
    complements = term_counts.groupBy("category").agg(
        F.log(F.lit(metrics["mass"]) - F.sum("count")).alias("log_other_terms")
    )

    known_terms = skew_join(
        videos.select("video_id", term), term_totals, ["term"], "left_semi"
    )
    video_terms = known_terms.withColumn(
        "known_terms", F.count("*").over(Window.partitionBy("video_id"))
    )
    # Sum as decimals so that ties do not depend on row order.
    grouped = skew_join(video_terms, weights, ["term"]).groupBy(
        "video_id", "known_terms", "category"
    )
    scores = skew_join(
        grouped.agg(F.sum(F.col("evidence").cast("decimal(18,12)")).alias("sum")),
        complements,
        ["category"],
    )
    score = F.col("sum") + F.col("known_terms") * F.col("log_other_terms")
    predictions = scores.groupBy("video_id").agg(
        F.min(F.struct(-score, "category"))["category"].alias("predicted_category")
    )
    return videos.join(predictions, "video_id", "left")


def classify_video_category(
    polls: DataFrame, bronze: DataFrame, train_until: datetime
) -> DataFrame:
    """Predict a category from the title of every Bronze video that is not in the training set.

    The model is trained on videos listed in the archive before `train_until`. Videos first listed later have a
    `known_category`, which can be used to measure accuracy.
    """
    titles = materialize(_get_archived_titles(polls))
    labels = titles.groupBy("video_id").agg(
        F.min("category").alias("known_category"),
        (
            F.min("category").isNotNull()
            & (F.min("first_listed") < timestamp_or_now(train_until))
        ).alias("trains"),
    )
    training = skew_join(titles, labels.filter("trains"), ["video_id"]).select(
        F.coalesce("title", F.lit("")).alias("title"),
        F.col("known_category").alias("training_category"),
    )
    videos = (
        bronze.select("video_id", "title")
        .dropna()
        .distinct()
        .groupBy("video_id")
        .agg(F.min("title").alias("title"))
        .join(labels, "video_id", "left")
        .filter(~F.col("trains").eqNullSafe(True))
    )
    return _predict_categories(training, materialize(videos)).select(
        "video_id", "title", "known_category", "predicted_category"
    )
