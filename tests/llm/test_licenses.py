"""Tests for license scanning and the underlying containment join."""

from random import Random

import pytest

from tests.building import make_df
from tests.comparing import assert_rows, collect_records, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from trendlake.llm.containment import containment_join
from trendlake.llm.license_notices import LicenseNotice
from trendlake.llm.licenses import scan_licenses
from trendlake.llm.runs import license_findings


@pytest.mark.parametrize("tenths", [3, 7, 10])
def test_containment_join_matches_brute_force(spark, tenths):
    rng = Random(tenths)
    vocabulary = [f"t{i}" for i in range(24)]
    token_sets = [
        list(set(rng.choices(vocabulary, range(1, 25), k=rng.randrange(40))))
        for _ in range(300)
    ]
    templates = [
        set(rng.sample([*vocabulary, "unseen"], size))
        for size in (1, 2, 3, 5, 10, 10, 20)
    ]
    expected = [
        (key, template_id, len(template & set(tokens)) / len(template))
        for key, tokens in enumerate(token_sets)
        for template_id, template in enumerate(templates)
        if 10 * len(template & set(tokens)) >= tenths * len(template)
    ]
    joined_df = containment_join(
        make_df(spark, enumerate(token_sets), "key INT, tokens ARRAY<STRING>"),
        templates,
        tenths / 10,
    )
    assert_rows(joined_df.drop("shared"), expected)


def test_detects_reworded_notice_at_any_offset(spark):
    notice = "# Permission is hereby GRANTED, free of charge, to anyone\n# obtaining a copy of this software and its"
    texts = [
        f"{generate_text(1, offset)} {notice} documentation files {generate_text(2, 90)}"
        for offset in range(0, 140, 7)
    ]
    for result in collect_records(scan_licenses(make_documents_df(spark, texts))):
        assert (result["labels"], result["mentions"]) == (["mit"], [])
        assert result["score"] == 16 / 19


def test_matches_every_license_name_occurrence_on_word_boundaries(spark):
    texts = [
        "CC-BY cc_by; MIT\nLicense, (GNU general public license)",
        "submit license, mit licenses, cc byé, MİT license, apache 2 license",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        "Released under the Apache License, mit freundlichen Grüßen",
    ]
    assert_rows(
        scan_licenses(make_documents_df(spark, texts)).select(
            "doc_id", "mentions.start", "labels", "score"
        ),
        [
            (0, [0, 2, 4, 6], ["cc-by", "gpl", "mit"], 1.0),
            (1, [], [], 0.0),
            (2, [2], ["cc-by", "cc-by-nc", "rights-reserved"], 1.0),
            (3, [3], ["apache"], 1.0),
        ],
    )


def test_returns_result_for_every_edge_case_row(spark):
    docs = make_edge_case_documents_df(spark).replace(
        EDGE_CASE_ROWS[5][1], f"{EDGE_CASE_ROWS[5][1]} MIT license"
    )
    results = collect_records(scan_licenses(docs))
    assert sorted(repr(row["doc_id"]) for row in results) == sorted(
        repr(row[0]) for row in EDGE_CASE_ROWS
    )
    assert [row["mentions"] for row in results if row["labels"]] == [
        [{"start": 60_000, "label": "mit"}]
    ]
    assert {
        (row["n_words"], row["score"]) for row in results if row["doc_id"] in (0, 1, 2)
    } == {(0, 0.0)}
    assert collect_rows(scan_licenses(make_documents_df(spark, []))) == []


def test_scans_with_only_notices_or_only_phrases(spark):
    docs = make_documents_df(spark, ["Free for all, but not for resale. MIT license"])
    assert_rows(
        scan_licenses(
            docs, [LicenseNotice("own", "resale", "not for resale")], {}
        ).select("labels"),
        [(["own"],)],
    )
    assert_rows(scan_licenses(docs, []).select("labels"), [(["mit"],)])


def test_rejects_notice_longer_than_block_size(spark):
    with pytest.raises(ValueError, match="1 to 32 words"):
        scan_licenses(
            make_documents_df(spark, []),
            [LicenseNotice("long", "", generate_text(1, 33))],
        )


def test_sample_mentions_match_reference_sql(
    spark, sample_corpus, assert_matches_statement
):
    assert_matches_statement(license_findings(spark, sample_corpus), "license_mentions")
