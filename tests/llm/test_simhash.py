"""Tests for SimHash near-duplicate grouping and bit-sliced Hamming distance comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    reference_connected_components,
    make_edge_case_documents_df,
    generate_text,
)
from trendlake.llm.bit_slices import find_pairs_within_radius
from trendlake.llm.pigeonhole import (
    choose_block_count,
    assign_comparison_cells,
    build_table_masks,
)
from trendlake.llm.runs import near_duplicate_groups
from trendlake.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_simhash_groups,
)
from trendlake.llm.workers import rebatch_by_key


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(seed, count):
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    while len(set(fingerprints)) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 8)))
        )
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 30, 64])
def test_bit_sliced_comparison_matches_popcount(radius):
    fingerprints = Random(radius).choices(
        generate_clustered_fingerprints(radius, 200), k=400
    )
    group_ends = np.repeat([1, 64, 65, 128, 400], [1, 63, 1, 63, 272])
    actual = [
        pair
        for chunk in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), group_ends, radius
        )
        for pair in zip(*chunk)
    ]
    candidate_pairs = ((i, j) for i in range(400) for j in range(i + 1, group_ends[i]))
    assert actual == [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [1, 10**7, 10**11])
def test_fingerprints_within_radius_share_bucket_key_at_any_corpus_size(count):
    masks = build_table_masks(choose_block_count(count, 4, 512), 4).tolist()
    rng = Random(0)
    assert count / 2 ** min(mask.bit_count() for mask in masks) <= 1024
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing_bits & mask for mask in masks)


def test_rebatching_keeps_each_key_in_one_batch():
    keys_per_batch = ([1, 2], [], [2], [2, 3], [4], [4], [5])
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in keys_per_batch
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
        [4, 4],
        [5],
    ]


def test_skewed_bucket_is_split_into_bounded_cells_covering_all_pairs(spark):
    cells_df = assign_comparison_cells(
        spark.range(300).selectExpr("id AS node", "0L AS fingerprint"),
        build_table_masks(1, 0),
        30,
    )
    nodes_per_cell = [
        nodes
        for _, nodes in collect_rows(
            cells_df.groupBy("cell").agg({"node": "collect_list"})
        )
    ]
    assert max(map(len, nodes_per_cell)) < 100
    assert (
        len(
            {
                (left, right)
                for nodes in nodes_per_cell
                for left in nodes
                for right in nodes
            }
        )
        == 300 * 300
    )


@pytest.mark.parametrize("tile_rows", [3, 8192])
def test_connected_components_match_brute_force(spark, tile_rows):
    fingerprints = sorted(
        np.array(generate_clustered_fingerprints(1, 400), np.uint64)
        .view(np.int64)
        .tolist()
    )
    roots = reference_connected_components(
        len(fingerprints),
        lambda i, j: ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= 4,
    )
    components_df = find_fingerprint_components(
        make_df(spark, zip(fingerprints), "fingerprint BIGINT"), 4, tile_rows
    )
    assert_rows(
        components_df,
        [
            (fingerprints[index], fingerprints[root])
            for index, root in enumerate(roots)
            if index != root
        ],
    )


def test_near_duplicate_groups_match_reference_implementation(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "A b", "a\tB", "a b c d e", "É é"]
    texts += [
        replace_random_words(generate_text(seed % 3, 900), seed, seed % 5)
        for seed in range(40)
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = list(map(plain_fingerprint, texts))
    roots = reference_connected_components(
        len(texts), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    assert len(set(roots)) < len(set(fingerprints)) - 10
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in range(len(texts))
    ]
    assert_rows(near_duplicate_groups(spark, str(tmp_path)), expected)


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in dict.fromkeys(EDGE_CASE_ROWS)
        if row[0] == 0 or (row[1] or "").strip()
    ]
    assert_rows(drop_near_duplicates(make_edge_case_documents_df(spark)), expected)
    assert find_simhash_groups(make_edge_case_documents_df(spark)).count() == len(
        EDGE_CASE_ROWS
    )
    assert collect_rows(drop_near_duplicates(make_documents_df(spark, []))) == []
