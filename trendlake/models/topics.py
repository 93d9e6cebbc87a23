"""Topic modelling for trending video titles.

Titles are too short to identify a topic on their own, and boilerplate phrases appear across all topics. Channels,
however, tend to cover consistent subjects. Term embeddings are therefore initialized randomly and averaged alternately
over channels and terms, until terms used by the same channels have similar vectors. This is a randomized power
iteration; see Halko et al., "Finding Structure with Randomness", 2011. Titles are then clustered by their term vectors.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, Normalizer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.analytics.observations import get_observations
from trendlake.functions.text import title_terms
from trendlake.models.clustering import with_cluster
from trendlake.operators.joins import skew_join
from trendlake.operators.ranking import top_k_per_group
from trendlake.sources.scratch import materialize, materialize_with_metrics

# Topic ID for titles with no terms.
NO_TOPIC = -1

_AVERAGING_STEPS = 3
_LABEL_TERMS = 5
# Exponent applied to a term's inverse document frequency (IDF) when computing its weight.
_RARITY_POWER = 4


def _compute_term_weights(titles: DataFrame) -> DataFrame:
    """Return one row per `title`, `source` and `term`, with an IDF-based `weight` that is near 0 for boilerplate."""
    terms = titles.withColumn("term", F.explode(title_terms("title")))
    idf = F.log((titles.select(F.count("*")).scalar() + 1) / F.col("count"))
    # Down-weight terms seen only once or twice: they carry little topic signal despite their high IDF.
    weight = F.pow(idf, _RARITY_POWER) * F.pow(
        F.col("count") / (F.col("count") + 1), _RARITY_POWER
    )
    return skew_join(
        terms,
        terms.groupBy("term").count().select("term", weight.alias("weight")),
        ["term"],
    )


def _build_title_vectors(term_weights: DataFrame, vector_cols: list[str]) -> DataFrame:
    def average_vectors(
        weights: DataFrame, vectors: DataFrame, join_key: str, group_key: str
    ) -> DataFrame:
        weighted_means = (
            (F.sum(F.col(name) * F.col("weight")) / F.sum("weight")).alias(name)
            for name in vector_cols
        )
        return (
            skew_join(weights, vectors, [join_key])
            .groupBy(group_key)
            .agg(*weighted_means)
        )

    source_terms = materialize(
        term_weights.groupBy("source", "term").agg(F.sum("weight").alias("weight"))
    )
    random_components = (
        (F.xxhash64("term", F.lit(name)) / 2.0**63).alias(name) for name in vector_cols
    )
    term_vectors = (
        source_terms.select("term").distinct().select("term", *random_components)
    )
    for _ in range(_AVERAGING_STEPS):
        term_vectors = average_vectors(
            source_terms,
            average_vectors(source_terms, term_vectors, "term", "source"),
            "source",
            "term",
        )
    return average_vectors(term_weights, term_vectors, "term", "title")


def _cluster_titles(term_weights: DataFrame, topics: int, seed: int) -> DataFrame:
    """Assign a `topic_id` to every `title` in `term_weights`."""
    vector_cols = [f"axis_{i}" for i in range(2 * topics)]
    vectors, metrics = materialize_with_metrics(
        _build_title_vectors(term_weights, vector_cols),
        spread=F.stddev_pop(vector_cols[0]),
    )
    if not metrics["spread"] or metrics["spread"] < 1e-12:
        return vectors.select("title", F.lit(0).alias("topic_id"))
    stages = [
        VectorAssembler(inputCols=vector_cols, outputCol="vector"),
        PCA(k=topics - 1, inputCol="vector", outputCol="main_axes"),
        StandardScaler(withMean=True, inputCol="main_axes", outputCol="whitened"),
        Normalizer(inputCol="whitened", outputCol="features"),
    ]
    features_df = materialize(
        Pipeline(stages=stages)
        .fit(vectors)
        .transform(vectors)
        .select("title", "features")
    )
    return with_cluster(features_df, "topic_id", topics, seed).drop("features")


def _get_top_terms(term_weights: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each topic's `top_terms`: the terms that are frequent within the topic and rare outside it."""
    term_counts = (
        skew_join(term_weights, assignments, ["title"])
        .groupBy("topic_id", "term", "weight")
        .count()
    )
    topic_share = F.col("count") / F.sum("count").over(Window.partitionBy("term"))
    scored_terms = term_counts.withColumn(
        "score", F.col("count") * F.sqrt("weight") * topic_share
    )
    top_terms = top_k_per_group(
        scored_terms, ["topic_id"], [F.desc("score"), "term"], _LABEL_TERMS
    )
    terms_by_rank = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy("topic_id").agg(
        F.array_join(terms_by_rank, ", ").alias("top_terms")
    )


def title_topics(bronze: DataFrame, topics: int = 10, seed: int = 0) -> DataFrame:
    """Compute the video count, chart slot count, slot share and day-over-day share change per day and topic."""
    slot_counts = materialize(
        get_observations(bronze)
        .groupBy("obs_date", "video_id", "title", "channel")
        .count()
    )
    titles = slot_counts.select(
        "title", F.coalesce("channel", "video_id").alias("source")
    ).distinct()
    term_weights = materialize(_compute_term_weights(titles))
    assignments = _cluster_titles(term_weights, topics, seed)
    previous_day_window = (
        Window.partitionBy("topic_id")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-1, -1)
    )
    return (
        skew_join(slot_counts, assignments, ["title"], "left")
        .fillna({"topic_id": NO_TOPIC})
        .groupBy("obs_date", "topic_id")
        .agg(
            F.count_distinct("video_id").alias("videos"), F.sum("count").alias("slots")
        )
        .withColumn(
            "slot_share",
            F.col("slots") / F.sum("slots").over(Window.partitionBy("obs_date")),
        )
        .withColumn(
            "share_change",
            F.col("slot_share") - F.max("slot_share").over(previous_day_window),
        )
        .join(_get_top_terms(term_weights, assignments), "topic_id", "left")
        .select(
            "obs_date",
            "topic_id",
            "top_terms",
            "videos",
            "slots",
            "slot_share",
            "share_change",
        )
    )
