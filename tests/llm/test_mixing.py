"""Tests for mixing sources to exact word budgets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_rows, collect_records, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from trendlake.llm.mixing import cyclic_weights, mix_sources, plan_source_mixture
from trendlake.llm.runs import source_mixture
from trendlake.operators import running

# The sources contain 1,000, 100, 10 and 20 words, respectively.
SOURCES = ["big"] * 100 + ["mid"] * 10 + [None, "x", "x"]
ROWS = [
    (doc_id, generate_text(doc_id, 10, 4), source)
    for doc_id, source in enumerate(SOURCES)
]
WEIGHTS = {"big": 1, "mid": 1, None: 6, "absent": 5}


def count_words_by_source(df):
    totals = Counter()
    for text, source in collect_rows(df.select("text", "source")):
        totals[source] += len(text.encode().split())
    return totals


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (32, {"big": 4, "mid": 4, None: 24}),
        (536, {"big": 253, "mid": 253, None: 30}),
        (None, {"big": 800, "mid": 300, None: 30}),
        (10**6, {"big": 3000, "mid": 300, None: 30}),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, expected):
    mixed_df = mix_sources(make_df(spark, ROWS, DOCUMENTS_SCHEMA), WEIGHTS, budget)
    assert count_words_by_source(mixed_df) == expected
    truncated = [
        (ROWS[doc_id][1], text, source)
        for doc_id, text, source in collect_rows(mixed_df)
        if text != ROWS[doc_id][1]
    ]
    assert all(
        original.startswith(text) and original[len(text)].isspace()
        for original, text, _ in truncated
    )
    assert len(truncated) == len({source for *_, source in truncated})


def test_plan_follows_key_order_across_blocks_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(running, "_ROWS_PER_BLOCK", 7)
    docs = make_df(spark, ROWS, DOCUMENTS_SCHEMA)
    plan_df = plan_source_mixture(docs, WEIGHTS, 536)
    sampled_word_counts = [
        count
        for (count,) in collect_rows(
            plan_df.filter("source = 'big'").orderBy("key").select("taken")
        )
    ]
    assert sampled_word_counts == [10] * 25 + [3] + [0] * 74
    assert_rows(
        plan_source_mixture(docs.repartition(5), WEIGHTS, 536), collect_rows(plan_df)
    )
    reseeded_plan_df = plan_source_mixture(docs, WEIGHTS, 536, seed=1)
    assert set(collect_rows(reseeded_plan_df.select("doc_id", "taken"))) != set(
        collect_rows(plan_df.select("doc_id", "taken"))
    )


def test_assigns_cyclic_weights_in_code_point_order(spark):
    docs = make_df(
        spark,
        [(1, "", source) for source in ("🎉", None, "b", "～", "B", "", "b")],
        DOCUMENTS_SCHEMA,
    )
    assert_rows(
        cyclic_weights(docs, (1, 2, 3)),
        zip(["", "B", "b", "～", "🎉", None], [1.0, 2.0, 3.0] * 2),
    )


def test_budget_cutoff_can_fall_within_duplicate_rows(spark):
    docs = make_df(spark, [(1, "a b c d", "web")] * 5, DOCUMENTS_SCHEMA)
    assert_rows(
        mix_sources(docs, {"web": 1}, 10).select("text"),
        [("a b c d",), ("a b c d",), ("a b",)],
    )


def test_edge_case_mixture_matches_plan(spark):
    docs = make_edge_case_documents_df(spark)
    plan_df = plan_source_mixture(docs, cyclic_weights(docs, (1, 2, 3)))
    plan_records = collect_records(plan_df)
    assert len(plan_records) == len(EDGE_CASE_ROWS) and all(
        0 <= row["taken"] <= 3 * row["size"] for row in plan_records
    )
    mixed_df = mix_sources(docs, cyclic_weights(docs, (1, 2, 3)))
    assert count_words_by_source(mixed_df) == dict(
        collect_rows(plan_df.groupBy("source").sum("taken"))
    )
    assert {row[3:] for row in collect_rows(mixed_df)} == {CONFLICTING_COLUMNS}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mixture(spark, texts):
    docs = make_documents_df(spark, texts)
    assert collect_rows(mix_sources(docs, cyclic_weights(docs, (1, 2)))) == []


def test_sample_mixture_matches_reference_sql(
    spark, sample_corpus, assert_matches_statement
):
    mixture_df = source_mixture(spark, sample_corpus)
    assert_matches_statement(mixture_df, "mixture_targets")
    totals_df = mixture_df.groupBy("source", "target").agg(
        F.sum("taken").alias("taken")
    )
    assert all(
        abs(row["taken"] - row["target"]) <= 0.5 for row in collect_records(totals_df)
    )
