"""Tests for fuzzy line deduplication. The misspelled lines are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    reference_connected_components,
    make_edge_case_documents_df,
    generate_text,
)
from tests.measuring import recorded_stages
from trendlake.llm import line_dedup
from trendlake.llm.edit_distance import are_similar, edit_distance
from trendlake.llm.line_dedup import (
    LineMatchConfig,
    drop_repeated_lines,
    line_dedup_report,
)
from trendlake.llm.line_prints import line_fingerprints, normalise_lines


def reference_edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        previous_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (first_char != second_char),
                )
            )
    return row[-1]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(first=st.text("abé", max_size=80), second=st.text("abé", max_size=80))
def test_edit_distance_matches_reference(first, second):
    assert edit_distance(first, second) == reference_edit_distance(first, second)


def test_similarity_is_exact_at_threshold_boundary():
    line = generate_text(1, 60)
    for num_edits in range(1, 25):
        edited_line = replace_random_words(line, num_edits, num_edits)
        similarity = 1 - reference_edit_distance(line, edited_line) / max(
            len(line), len(edited_line)
        )
        assert are_similar(line, edited_line, similarity) and not are_similar(
            line, edited_line, similarity + 0.001
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    parts=st.lists(
        st.tuples(st.text("ab", max_size=30), *[st.text("abé", max_size=6)] * 2),
        max_size=5,
    ),
    allowed=st.integers(0, 12),
)
def test_similarity_is_exact_for_texts_that_share_repetitive_passages(parts, allowed):
    first, second = ("".join(part[0] + part[side] for part in parts) for side in (1, 2))
    similarity = 1 - allowed / max(len(first), len(second), 1)
    assert are_similar(first, second, similarity) == (
        reference_edit_distance(first, second) <= allowed
    )


def test_skips_full_edit_distance_for_very_long_line_with_moved_passage(monkeypatch):
    monkeypatch.setattr(
        "trendlake.llm.edit_distance.edit_distance",
        lambda *texts: pytest.fail("compared in full"),
    )
    line = generate_text(1, 100_000)
    offset = len(line) // 20
    assert are_similar(
        line, replace_random_words(line[offset:] + line[:offset], 1, 500), 0.85
    )


def test_similarity_is_exact_for_long_line_with_moved_passage():
    line = generate_text(1, 400)
    rotated_line = line[300:] + line[:300]
    similarity = 1 - edit_distance(line, rotated_line) / len(line)
    assert are_similar(line, rotated_line, similarity) and not are_similar(
        line, rotated_line, similarity + 0.001
    )


def test_normalises_lines():
    text = "  © 2023,  ACME\tInc.!\r\n“Straße” — ﬁne\n12:30\n---\n"
    assert normalise_lines(text) == [b"0000 acme inc", b"strasse fine", b"", b"", b""]
    assert normalise_lines("") == [b""]
    assert normalise_lines("a  ", "", " \vB\f c\n d") == [b"a", b"", b"b c", b"d"]


def test_fingerprint_is_independent_of_adjacent_lines():
    lines = [
        b"a",
        *(generate_text(seed, seed * 7).encode() for seed in range(1, 90)),
        generate_text(0, 30_000).encode(),
    ]
    lines += [b"b"] * 70_000
    expected_by_line = {line: line_fingerprints([line])[0] for line in set(lines)}
    assert line_fingerprints(lines).tolist() == [
        expected_by_line[line] for line in lines
    ]


@pytest.mark.parametrize(
    ("words", "least_recall"), [(8, 0.75), (15, 0.93), (35, 0.98), (70, 0.99)]
)
def test_candidate_recall_for_lines_with_one_typo(words, least_recall):
    lines = [generate_text(seed, words) for seed in range(400)]
    fingerprints, typo_fingerprints = (
        line_fingerprints([(line[:40] + typo + line[41:]).encode() for line in lines])
        for typo in "xy"
    )
    assert (
        np.mean(LineMatchConfig().meeting_table(fingerprints ^ typo_fingerprints) >= 0)
        >= least_recall
    )


@pytest.mark.parametrize(
    ("words", "count"), [(3, 300), (15, 300), (200, 300), (20_000, 20)]
)
def test_candidate_false_positive_rate_is_low_for_any_line_length(words, count):
    fingerprints = line_fingerprints(
        sorted({generate_text(seed, words).encode() for seed in range(count)})
    )
    left, right = np.triu_indices(len(fingerprints), 1)
    assert (
        np.mean(
            LineMatchConfig().meeting_table(fingerprints[left] ^ fingerprints[right])
            >= 0
        )
        < 1e-4
    )


def test_single_ngram_fingerprints_are_unique_with_balanced_bits():
    fingerprints = line_fingerprints([f"{i:x}".encode() for i in range(4000)])
    assert len(set(fingerprints)) == 4000
    assert all(0.45 < np.mean(fingerprints >> bit & 1) < 0.55 for bit in range(64))


@pytest.mark.parametrize("tile_rows", [4, 2048])
def test_duplicate_clusters_match_all_pairs_comparison(spark, tile_rows):
    rng = Random(2)
    config = LineMatchConfig(similarity=0.96, tile_rows=tile_rows)
    lines = [generate_text(seed, 50) for seed in range(12)]
    while len(lines) < 180:
        lines.append(
            replace_random_words(
                rng.choice([lines[0], rng.choice(lines)]), len(lines), rng.randrange(4)
            )
        )
    rng.shuffle(lines)
    fingerprints_by_seed = [
        line_fingerprints([line.encode() for line in lines], seed).tolist()
        for seed in range(config.seeds)
    ]

    def is_candidate(diff_bits):
        return diff_bits.bit_count() <= config.max_bits and any(
            not diff_bits & int(mask) for mask in config.masks
        )

    def is_near_duplicate(i, j):
        is_candidate_pair = any(
            is_candidate(fingerprints[i] ^ fingerprints[j])
            for fingerprints in fingerprints_by_seed
        )
        return is_candidate_pair and 25 * edit_distance(lines[i], lines[j]) <= max(
            len(lines[i]), len(lines[j])
        )

    cluster_ids = reference_connected_components(len(lines), is_near_duplicate)
    assert 12 < len(set(cluster_ids)) < len(set(lines)) - 40
    docs = make_documents_df(
        spark,
        ("\n".join(lines[start : start + 3]) for start in range(0, len(lines), 3)),
    )
    expected = [
        (
            doc_id,
            [
                line
                for line in range(3)
                if cluster_ids[3 * doc_id + line] != 3 * doc_id + line
            ],
        )
        for doc_id in range(60)
    ]
    assert_rows(
        line_dedup_report(docs, config).select("doc_id", "removed_lines"), expected
    )


def test_deduplicates_most_pairs_missed_by_single_fingerprint(spark):
    pairs = [
        (
            generate_text(seed, 60),
            replace_random_words(generate_text(seed, 60), seed, 4),
        )
        for seed in range(400)
    ]
    fingerprints, edited_fingerprints = (
        line_fingerprints([line.encode() for line in lines]) for lines in zip(*pairs)
    )
    missed_pairs = [
        pair
        for pair, table in zip(
            pairs, LineMatchConfig().meeting_table(fingerprints ^ edited_fingerprints)
        )
        if table < 0
    ]
    assert len(missed_pairs) > 40 and all(
        are_similar(*pair, 0.85) for pair in missed_pairs
    )
    report_df = line_dedup_report(
        make_documents_df(spark, map("\n".join, missed_pairs))
    )
    assert report_df.filter("removed_lines = array(1)").count() > len(missed_pairs) / 2


def test_lines_without_candidates_are_not_shuffled_once_per_hash_table(spark):
    docs = make_documents_df(
        spark,
        (
            "\n".join(generate_text(100 * doc_id + line, 12) for line in range(100))
            for doc_id in range(30)
        ),
    )
    with recorded_stages(spark) as stages:
        assert line_dedup_report(docs).filter("size(removed_lines) = 0").count() == 30
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 3 * 3000


def test_pair_matched_by_both_fingerprints_is_verified_once(spark, monkeypatch):
    edges = []
    original_connected_components = line_dedup.connected_components

    def spy_connected_components(edges_df):
        edges.extend(collect_rows(edges_df))
        return original_connected_components(edges_df)

    monkeypatch.setattr(line_dedup, "connected_components", spy_connected_components)
    docs = make_documents_df(
        spark,
        (
            f"{generate_text(seed, 200)}\n{generate_text(seed, 200)}x"
            for seed in range(40)
        ),
    )
    assert_rows(line_dedup_report(docs).select("removed_lines"), [([1],)] * 40)
    assert len(edges) == 40


def test_keeps_first_occurrence_verbatim_and_preserves_blank_lines(spark):
    long_line = generate_text(1, 12_000)
    texts = [
        f"Copyright 2023 ACME.\n\nAlpha\nalpha\n{long_line}",
        f"Beta\n\n---\ncopyright 2024  Acme\n{replace_random_words(long_line, 1, 20)}\n---",
    ]
    assert_rows(
        line_dedup_report(make_documents_df(spark, texts)),
        [
            (0, f"Copyright 2023 ACME.\n\nAlpha\n{long_line}", 5, [3]),
            (1, "Beta\n\n---\n---", 6, [3, 4]),
        ],
    )


def test_keeps_all_edge_case_rows_and_empties_duplicate_text(spark):
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in [*dict.fromkeys(EDGE_CASE_ROWS), (-7, "", "books")]
    ]
    assert_rows(drop_repeated_lines(make_edge_case_documents_df(spark)), expected)
    assert collect_rows(drop_repeated_lines(make_documents_df(spark, []))) == []


def test_corpus_without_words_is_unchanged(spark):
    report_df = line_dedup_report(
        make_documents_df(spark, [None, "", "12\n--\n", "12"])
    )
    assert_rows(
        report_df,
        [(0, None, 0, []), (1, "", 0, []), (2, "12\n--\n", 3, []), (3, "12", 1, [])],
    )
