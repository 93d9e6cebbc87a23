"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated, so any number of copies costs one row.
`pigeonhole` assigns the distinct fingerprints to comparison cells, and `bit_slices` compares them within each cell. A
cell emits a spanning forest instead of all matching pairs, and connected components merges the forests.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trendlake.llm.bit_slices import find_pairs_within_radius, majority_bits
from trendlake.llm.frames import with_row_ids
from trendlake.llm.pigeonhole import (
    choose_block_count,
    find_cell_ends,
    assign_comparison_cells,
    build_table_masks,
)
from trendlake.llm.workers import Batches, map_batches, split_batches, rebatch_by_key
from trendlake.operators.components import connected_components
from trendlake.operators.joins import skew_join, broadcast_if_small
from trendlake.sources.scratch import materialize

HASH_SEED = 42

_BATCH_BYTES = 2**19
_BUCKET_ROWS = 512
_TILE_ROWS = 8192


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    # On bytes, `lower` and `split` only handle A-Z and ASCII whitespace.
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, _BATCH_BYTES):
        hashes = [
            _hash_shingles(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        fingerprints = majority_bits(
            np.concatenate(hashes), np.array([len(doc_hashes) for doc_hashes in hashes])
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find trees. On input and output, every index points directly to its tree's minimum."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_spanning_edges(max_distance: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(batch))
        for left, right in find_pairs_within_radius(
            fingerprints.view(np.uint64),
            find_cell_ends(batch["cell"].to_numpy()),
            max_distance,
        ):
            roots = _union_pairs(roots, left, right)
        has_parent = roots != np.arange(len(batch))
        yield pa.record_batch(
            {"src": fingerprints[has_parent], "dst": fingerprints[roots[has_parent]]}
        )


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Map distinct `fingerprint` values to their `root`, the minimum fingerprint in their connected component.

    Fingerprints within Hamming distance `max_distance` are connected. Roots are omitted from the output. The hash table
    keys get wider as the number of fingerprints grows, which affects only performance.
    """
    masks = build_table_masks(
        choose_block_count(fingerprints.count(), max_distance, _BUCKET_ROWS),
        max_distance,
    )
    cells = assign_comparison_cells(
        fingerprints.select(F.col("fingerprint").alias("node"), "fingerprint"),
        masks,
        tile_rows,
    )
    edges = map_batches(
        cells.drop("table", "node"),
        partial(_find_spanning_edges, max_distance),
        "src long, dst long",
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_components(
    rows: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each `row` with its `doc_id` and `fingerprint`, plus its component's minimum id and `first_row`."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    texts = rows.select(
        "row", F.col("document.doc_id").cast("long").alias("doc_id"), "text"
    )
    hashed = materialize(
        map_batches(
            texts,
            partial(_compute_fingerprints, shingle_words),
            "row long, doc_id long, fingerprint long",
        )
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            *(F.min(name).alias(name) for name in ("doc_id", "row"))
        )
    )
    with_roots = distinct.join(
        find_fingerprint_components(distinct, max_distance), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    min_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.min("row").alias("first_row")
    )
    components = skew_join(
        with_roots.select("fingerprint", "root"), min_ids, ["root"]
    ).drop("root")
    return skew_join(hashed, components, ["fingerprint"])


def find_simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance `max_distance`.

    Each text is lowercased (A-Z only) and split on ASCII whitespace. Every shingle of `shingle_words` words, or all
    words if there are fewer, is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more
    than half of the hashes, so a tie gives 0. Null texts and texts with no words get fingerprint 0, which is matched
    like any other.

    The output has one row per input row, and duplicate rows share a group. Other columns are ignored.

    Returns:
        `doc_id`, `fingerprint` as a signed long, and `component_id`: the group's minimum id, or null if it has no ids.
    """
    return _assign_components(with_row_ids(docs), shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the first full row of each `find_simhash_groups` group, ordered by id (nulls last) and then by text."""
    rows = with_row_ids(docs)
    groups = _assign_components(rows, shingle_words, max_distance)
    duplicates = materialize(
        groups.filter(F.col("row") != F.col("first_row")).select("row")
    )
    return rows.join(broadcast_if_small(duplicates), "row", "left_anti").select(
        "document.*"
    )
