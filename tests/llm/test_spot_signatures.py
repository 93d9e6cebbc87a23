"""Tests for spot signatures and the pruned Jaccard matching that assigns near-duplicate classes."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.building import make_df
from tests.comparing import assert_rows, collect_records, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    reference_connected_components,
    make_edge_case_documents_df,
    generate_text,
)
from trendlake.llm import jaccard
from trendlake.llm.spot_signatures import (
    ANCHORS,
    fingerprint_documents,
    signatures_to_hex,
    spot_signatures,
)
from trendlake.llm.words import STOP_WORDS


def reference_signatures(text):
    words = re.findall(r"\w+", text.lower())
    signatures = set()
    for index, word in enumerate(words):
        if word in ANCHORS:
            signature = 42
            for chain_word in [
                word,
                *[
                    candidate
                    for candidate in words[index:]
                    if candidate not in STOP_WORDS | ANCHORS
                ][:4],
            ]:
                signature = xxh64_intdigest(chain_word.encode(), signature)
            signatures.add(f"{signature:016x}")
    return signatures


def test_signatures_are_chains_of_content_words_after_anchors(spark):
    texts = [
        "The cat, of course, IS on a mat in the",
        "Der Hund ist über 3 Jahre alt",
        generate_text(1, 400, 30),
    ]
    fingerprints_df = make_documents_df(spark, texts).select(
        "text", signatures_to_hex(spot_signatures(F.col("text")))
    )
    for text, fingerprint in collect_rows(fingerprints_df):
        assert sorted(re.findall(".{16}", fingerprint)) == sorted(
            reference_signatures(text)
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruned_jaccard_components_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(jaccard, "_ROWS_PER_SALT", 4)
    rng = Random(1)
    sets = [set(rng.sample(range(90), size)) for size in (1, 2, 4, 5, 9, 20, 30, 45)]
    while len(sets) < 250:
        sets.append(
            rng.choice(sets) ^ set(rng.sample(range(100), rng.randrange(7))) or {0}
        )
    roots = reference_connected_components(
        len(sets),
        lambda i, j: len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= threshold,
    )
    sets_df = make_df(
        spark, enumerate(map(sorted, sets)), "node BIGINT, elements ARRAY<BIGINT>"
    )
    assert_rows(
        jaccard.find_jaccard_components(sets_df, threshold),
        [pair for pair in enumerate(roots) if pair[0] != pair[1]],
    )


def test_near_duplicates_share_class_despite_boilerplate(spark):
    base_text = generate_text(1, 400)
    texts = [
        *(replace_random_words(base_text, seed, 3) for seed in range(60)),
        f"Home | News | Contact\n{base_text.upper()}\nImprint",
        f"{generate_text(1, 250)} {generate_text(2, 150)}",
        generate_text(3, 400),
    ]
    classes_df = fingerprint_documents(make_documents_df(spark, texts)).select(
        "doc_id", "class_id"
    )
    assert_rows(
        classes_df, [*((doc_id, 0) for doc_id in range(61)), (61, 61), (62, 62)]
    )


def test_texts_with_few_signatures_fall_back_to_all_words(spark):
    def make_numbered_words(prefix, word_count):
        return " ".join(f"{prefix}{index}" for index in range(word_count))

    # Synthetic boilerplate for this test.
    boilerplate = "the terms apply without exception"
    texts = [
        f"{make_numbered_words(prefix, word_count)} {boilerplate}"
        for prefix, word_count in (("a", 500), ("b", 250), ("c", 8), ("d", 8))
    ]
    texts += [
        replace_random_words(texts[0], 1, 2),
        make_numbered_words("e", 300),
        replace_random_words(make_numbered_words("e", 300), 1, 2),
    ]
    classes_df = fingerprint_documents(make_documents_df(spark, texts)).select(
        "doc_id", "class_id"
    )
    assert_rows(classes_df, list(enumerate([0, 1, 2, 3, 0, 5, 5])))


def test_every_edge_case_row_gets_fingerprint(spark):
    actual = collect_records(fingerprint_documents(make_edge_case_documents_df(spark)))
    expected = [
        (doc_id, doc_id if (text or "").strip() else 0)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(
        ((row["doc_id"], row["class_id"]) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert all(row["signatures"] for row in actual)
    assert collect_rows(fingerprint_documents(make_documents_df(spark, []))) == []
