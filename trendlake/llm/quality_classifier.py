"""Train a text quality classifier on labelled documents and score a corpus with it.

The model is a regularised quadratic discriminant over `document_statistics`. All features are derived from the text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.discriminant import Discriminant, Moments
from trendlake.llm.document_statistics import FEATURES, document_statistics
from trendlake.llm.frames import select_id_and_text
from trendlake.llm.workers import Batches, map_batches, split_batches
from trendlake.operators.joins import broadcast_if_small
from trendlake.sources.scratch import materialize

_BATCH_BYTES = 2**22
# With a leading 1 in every feature row, one Gram matrix per class holds its count, sums and cross products.
_MOMENTS_SHAPE = (2, len(FEATURES) + 1, len(FEATURES) + 1)


def _extract_features(batch: pa.RecordBatch) -> np.ndarray:
    return document_statistics(batch["text"].cast(pa.large_binary()).to_pylist())


def _compute_partial_moments(batches: Batches) -> Batches:
    totals = np.zeros(_MOMENTS_SHAPE)
    for batch in split_batches(batches, _BATCH_BYTES):
        design_matrix = np.column_stack([np.ones(len(batch)), _extract_features(batch)])
        for label in (0, 1):
            class_rows = design_matrix[batch["quality"].to_numpy() == label]
            totals[label] += class_rows.T @ class_rows
    yield pa.record_batch({"entry": np.arange(totals.size), "total": totals.ravel()})


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, sphering: float = 0.01
) -> Discriminant:
    """Fit the classifier on all labelled documents. Tasks emit only partial sums, so no sampling is needed.

    Labels that are null, are not 0 or 1, or have no matching document are ignored, and labels are deduplicated. A
    document with both labels counts towards both classes. Duplicate documents count separately. If a class is missing,
    as with empty input, the model scores every text with the smoothed fraction of positive labels.

    Args:
        labels: DataFrame of `doc_id` and `quality`, where 1 marks high-quality text.
        pooling, sphering: Shrinkage parameters passed to `Discriminant.fit`.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("quality")
    )
    labelled = select_id_and_text(docs).join(
        broadcast_if_small(materialize(valid_labels.distinct())), "doc_id"
    )
    partial_moments = map_batches(
        labelled.select("text", "quality"),
        _compute_partial_moments,
        "entry long, total double",
    )
    totals = np.zeros(_MOMENTS_SHAPE)
    for flat_index, total in partial_moments.groupBy("entry").sum("total").collect():
        totals.flat[flat_index] = total
    negative, positive = (
        Moments(matrix[0, 0], matrix[0, 1:], matrix[1:, 1:]) for matrix in totals
    )
    return Discriminant.fit(negative, positive, pooling, sphering)


def _predict_log_odds(model: Discriminant, batches: Batches) -> Batches:
    for batch in split_batches(batches, _BATCH_BYTES):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "log_odds": model.log_odds(_extract_features(batch)),
            }
        )


def score_quality(docs: DataFrame, model: Discriminant) -> DataFrame:
    """Return each row's `doc_id`, the `log_odds` that its text is high quality, and the probability as `score`.

    Null text is scored as empty text, and identical texts get identical scores. Other columns are ignored.
    """
    scored = map_batches(
        select_id_and_text(docs),
        partial(_predict_log_odds, model),
        "doc_id long, log_odds double",
    )
    return scored.withColumn("score", 1 / (1 + F.exp(-F.col("log_odds"))))
