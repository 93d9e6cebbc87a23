"""Tests for the quadratic discriminant quality classifier. Low-quality texts are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_rows, collect_records, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from trendlake.llm.discriminant import Discriminant, Moments
from trendlake.llm.document_statistics import document_statistics
from trendlake.llm.quality_classifier import fit_quality_model, score_quality
from trendlake.llm.runs import quality_scores, read_table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def moments(rows):
    return Moments(len(rows), rows.sum(axis=0), rows.T @ rows)


def test_log_odds_match_reference_formula():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(count, 3)) @ rng.normal(size=(3, 3)) + count / 50
        for count in (40, 90)
    ]
    points = rng.normal(size=(20, 3))
    covariances = [np.cov(rows.T, bias=True) for rows in class_samples]
    pooled = np.average(covariances, axis=0, weights=[40, 90])

    def log_density(rows, covariance):
        regularized = 0.9 * (0.7 * covariance + 0.3 * pooled) + 0.1 * np.diag(
            np.vstack(class_samples).var(axis=0)
        )
        centered = points - rows.mean(axis=0)
        return (
            -(
                np.linalg.slogdet(regularized)[1]
                + np.einsum(
                    "ij,jk,ik->i", centered, np.linalg.inv(regularized), centered
                )
            )
            / 2
        )

    negative_log_density, positive_log_density = map(
        log_density, class_samples, covariances
    )
    model = Discriminant.fit(*map(moments, class_samples), pooling=0.3, sphering=0.1)
    assert model.log_odds(points) == pytest.approx(
        positive_log_density - negative_log_density + math.log(91 / 41)
    )


def test_distributed_fit_matches_local_fit_and_skips_invalid_labels(spark):
    texts = [
        generate_text(seed, 30 + seed).replace(" ", " $$ " if seed % 3 == 0 else " ")
        for seed in range(62)
    ]
    labels = [
        *((seed, int(seed % 3 > 0)) for seed in range(60)),
        (1, 1),
        (60, None),
        (61, 7),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        make_documents_df(spark, texts).repartition(3),
        make_df(spark, labels, LABELS_SCHEMA),
    )
    features = document_statistics([text.encode() for text in texts[:60]])
    is_high_quality = np.arange(60) % 3 > 0
    expected = Discriminant.fit(
        moments(features[~is_high_quality]),
        moments(features[is_high_quality]),
        0.1,
        0.01,
    )
    assert model.log_odds(features) == pytest.approx(expected.log_odds(features))
    assert ((model.log_odds(features) > 0) == is_high_quality).all()


@pytest.mark.parametrize(
    "labels", [[], [(3, 1)], [(0, 0), (1, 1)], [(3, 0), (3, 1), (5, 1), (-7, 1)]]
)
def test_edge_case_rows_get_valid_scores_for_any_labels(spark, labels):
    model = fit_quality_model(
        make_edge_case_documents_df(spark), make_df(spark, labels, LABELS_SCHEMA)
    )
    scores = collect_records(score_quality(make_edge_case_documents_df(spark), model))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in scores
    )
    null_text_score, empty_text_score = (
        row["score"] for row in scores if row["doc_id"] in (0, 1)
    )
    assert null_text_score == pytest.approx(empty_text_score)


def test_empty_training_set_predicts_equal_probabilities(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert collect_rows(score_quality(make_documents_df(spark, []), model)) == []
    assert_rows(
        score_quality(make_documents_df(spark, ["any"]), model), [(0, 0.0, 0.5)]
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_corpus, tmp_path):
    scores_df = quality_scores(spark, sample_corpus)
    labels_df = read_table(spark, sample_corpus, "labels")
    held_out = collect_records(scores_df.filter("held_out").join(labels_df, "doc_id"))
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            >= 0.9
        )

    flipped_labels_df = labels_df.join(scores_df, "doc_id").select(
        "doc_id", F.expr("if(held_out, 1 - quality, quality) AS quality")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_corpus).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    refit_log_odds = dict(
        collect_rows(quality_scores(spark, str(tmp_path)).select("doc_id", "log_odds"))
    )
    assert refit_log_odds == pytest.approx(
        dict(collect_rows(scores_df.select("doc_id", "log_odds")))
    )
