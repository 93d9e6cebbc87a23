"""Remove exact and near-duplicate lines across a corpus.

1. Normalise each line and compute its digest and SimHashes. Exact duplicates are aggregated, so even a line that occurs
   in a third of all documents is a single row in later stages.
2. Filter the distinct lines to those with a nearby fingerprint. Assign them to `pigeonhole` comparison cells, where
   candidates are selected using fingerprints alone.
3. Fetch the text of the candidates only and verify pairs by edit similarity. Already connected lines are not compared,
   so a large cluster of near-duplicates costs about one comparison per member.
4. Keep the first occurrence in each connected component.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trendlake.functions.columns import bind_once
from trendlake.llm.edit_distance import are_similar
from trendlake.llm.frames import with_row_ids
from trendlake.llm.line_prints import normalise_lines, seeded_fingerprints
from trendlake.llm.pigeonhole import (
    find_cell_ends,
    assign_comparison_cells,
    find_candidate_fingerprints,
    build_table_masks,
)
from trendlake.llm.words import index_range
from trendlake.llm.workers import Batches, map_batches, split_batches, rebatch_by_key
from trendlake.operators.components import connected_components
from trendlake.operators.joins import skew_join, broadcast_if_small, is_broadcastable
from trendlake.sources.scratch import materialize

_BATCH_BYTES = 2**21
_OCCURRENCES_SCHEMA = "row long, line int, digest long"
# 128-bit composite key that identifies a normalised line.
_LINE_KEYS = ["digest", "fingerprint"]


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for matching normalised lines as near-duplicates.

    Each line gets `seeds` fingerprints, one per seed. Two lines are candidates if, for any seed, their fingerprints
    differ in at most `radius` of `blocks` blocks and in at most `max_bits` bits. This covers every pair within Hamming
    distance `radius` and many beyond it, and each additional seed improves recall. Candidates match if their edit
    similarity is at least `similarity`. The defaults produce 21-bit keys, suitable for up to roughly a billion distinct
    lines. Increasing `blocks` gives longer keys but more tables.
    """

    similarity: float = 0.85
    radius: int = 4
    blocks: int = 6
    max_bits: int = 11
    tile_rows: int = 2048
    seeds: int = 2

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or not 0 <= self.radius <= min(
            self.max_bits, self.blocks - 1
        ):
            raise ValueError(
                "similarity must be above 0 and at most 1, and radius at most max_bits and below blocks"
            )
        if self.seeds < 1:
            raise ValueError("seeds must be positive")

    @cached_property
    def print_columns(self) -> list[str]:
        """The fingerprint column name for each seed."""
        return [
            "fingerprint",
            *(f"fingerprint_{seed}" for seed in range(1, self.seeds)),
        ]

    @cached_property
    def masks(self) -> np.ndarray:
        """The key bitmask for each hash table."""
        return build_table_masks(self.blocks, self.radius)

    def meeting_table(self, xor_diffs: np.ndarray) -> np.ndarray:
        """Given XORed fingerprint pairs, return the first table in which each pair is a candidate, or -1 if none."""
        tables = np.full(len(xor_diffs), -1)
        near_indices = np.flatnonzero(np.bitwise_count(xor_diffs) <= self.max_bits)
        keys_match = (xor_diffs[near_indices, None] & self.masks) == 0
        tables[near_indices] = np.where(
            keys_match.any(axis=1), keys_match.argmax(axis=1), -1
        )
        return tables


def _extract_line_occurrences(matching: LineMatchConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches, _BATCH_BYTES):
        texts = batch["text"].to_pylist()
        line_counts = np.array([text.count("\n") + 1 for text in texts])
        normalised = normalise_lines(*texts)
        nonempty_indices = np.flatnonzero(np.fromiter(map(len, normalised), np.int64))
        doc_indices = np.repeat(np.arange(len(texts)), line_counts)[nonempty_indices]
        lines = list(filter(None, normalised))
        fingerprints = seeded_fingerprints(lines, range(matching.seeds)).view(np.int64)
        yield pa.record_batch(
            {
                "row": batch["row"].take(doc_indices),
                "line": (
                    nonempty_indices
                    - (np.cumsum(line_counts) - line_counts)[doc_indices]
                ).astype(np.int32),
                "digest": np.fromiter(map(xxh3_64_intdigest, lines), np.uint64).view(
                    np.int64
                ),
                **dict(zip(matching.print_columns, fingerprints)),
            }
        )


def _filter_candidate_rows(
    matching: LineMatchConfig, seed: int, batches: Batches
) -> Batches:
    """Yield the rows that have a candidate match in their cell.

    Each pair counts only for its first matching seed and table, to avoid verifying it more than once.
    """
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        tables = batch["table"].to_numpy()
        prior_fingerprints = [
            batch[f"earlier_{prior_seed}"].to_numpy().view(np.uint64)
            for prior_seed in range(seed)
        ]
        cell_ends = find_cell_ends(batch["cell"].to_numpy())
        is_candidate = np.zeros(len(batch), bool)
        left, offset = np.arange(len(batch)), 1
        while len(left := left[left + offset < cell_ends[left]]):
            matched = left[
                matching.meeting_table(fingerprints[left] ^ fingerprints[left + offset])
                == tables[left]
            ]
            for prior in prior_fingerprints:
                matched = matched[
                    matching.meeting_table(prior[matched] ^ prior[matched + offset]) < 0
                ]
            is_candidate[matched] = is_candidate[matched + offset] = True
            offset += 1
        yield batch.select(["cell", "node"]).filter(is_candidate)


def _cluster_bucket_lines(
    matching: LineMatchConfig, fingerprints: np.ndarray, lines: Sequence[str]
) -> np.ndarray:
    """Cluster one cell's lines by verified matches and return, for each line, the smallest index in its cluster."""
    if len(lines) == 2:
        # Fast path for the most common case: the only two lines in a cell must be a candidate pair.
        return np.array(
            [0, 0 if are_similar(lines[1], lines[0], matching.similarity) else 1]
        )
    roots = np.arange(len(lines))
    for i in range(1, len(lines)):
        xor_diffs = fingerprints[:i] ^ fingerprints[i]
        candidates = np.flatnonzero(matching.meeting_table(xor_diffs) >= 0)
        candidates = candidates[
            np.argsort(np.bitwise_count(xor_diffs[candidates]), kind="stable")
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if are_similar(lines[i], lines[candidate], matching.similarity):
                min_root, max_root = sorted((roots[i], roots[candidate]))
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != roots[i]]
    return roots


def _find_verified_edges(matching: LineMatchConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_key(split_batches(batches, _BATCH_BYTES), "cell"):
        nodes, fingerprints = batch["node"].to_numpy(), batch[
            "fingerprint"
        ].to_numpy().view(np.uint64)
        lines = [line.decode() for line in normalise_lines(*batch["text"].to_pylist())]
        cell_ranges = pairwise(
            [0, *np.unique(find_cell_ends(batch["cell"].to_numpy()))]
        )
        roots = np.concatenate(
            [
                start
                + _cluster_bucket_lines(
                    matching, fingerprints[start:end], lines[start:end]
                )
                for start, end in cell_ranges
            ]
        )
        yield pa.record_batch({"src": nodes, "dst": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _with_annotations(
    rows: DataFrame, annotations_df: DataFrame, annotation: Column, how: str
) -> DataFrame:
    """Join each document's sorted annotations as `notes`, broadcasting them when small to avoid shuffling the text."""
    grouped_df = annotations_df.groupBy("row").agg(
        F.sort_array(F.collect_list(annotation)).alias("notes")
    )
    return rows.join(
        F.broadcast(grouped_df) if is_broadcastable(annotations_df) else grouped_df,
        "row",
        how,
    )


def _find_candidates_for_seed(
    seed: int, distinct_lines_df: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return the candidate lines for one seed's fingerprint, with their `cell` and first occurrence."""
    prior_columns = (
        F.col(name).alias(f"earlier_{prior_seed}")
        for prior_seed, name in enumerate(matching.print_columns[:seed])
    )
    all_lines_df = distinct_lines_df.select(
        "node",
        F.col(matching.print_columns[seed]).alias("fingerprint"),
        *prior_columns,
        "first",
    )
    candidate_fingerprints_df = materialize(
        find_candidate_fingerprints(
            all_lines_df, matching.masks, matching.max_bits, matching.tile_rows
        )
    )
    lines_df = materialize(
        skew_join(
            all_lines_df,
            broadcast_if_small(candidate_fingerprints_df),
            ["fingerprint"],
            "left_semi",
        )
    )
    cells_df = assign_comparison_cells(
        lines_df.drop("first"), matching.masks, matching.tile_rows
    )
    candidates_df = map_batches(
        cells_df,
        partial(_filter_candidate_rows, matching, seed),
        "cell long, node long",
    )
    cell = F.xxhash64(F.lit(seed), "cell").alias("cell")
    return materialize(
        skew_join(candidates_df, lines_df, ["node"]).select(
            cell, "node", "fingerprint", "first.*"
        )
    )


def _cluster_similar_lines(
    rows: DataFrame, distinct_lines_df: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Cluster near-duplicate lines, mapping each non-root `node` to its `root`, the smallest node in its cluster."""
    candidates_df = reduce(
        DataFrame.union,
        (
            _find_candidates_for_seed(seed, distinct_lines_df, matching)
            for seed in range(matching.seeds)
        ),
    )

    candidate_docs_df = _with_annotations(
        rows, candidates_df, F.struct("cell", "node", "fingerprint", "line"), "inner"
    )
    candidates_with_text = bind_once(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "notes",
            lambda candidate: candidate.withField("text", lines[candidate["line"]]),
        ),
    )
    candidate_lines_df = candidate_docs_df.select(F.inline(candidates_with_text))
    partitioned_df = candidate_lines_df.repartition("cell").sortWithinPartitions(
        "cell", "node"
    )
    return connected_components(
        map_batches(
            partitioned_df,
            partial(_find_verified_edges, matching),
            "src long, dst long",
        )
    )


def _find_lines_to_remove(rows: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the `row` and `line` of every duplicate occurrence to remove."""
    schema = ", ".join(
        [_OCCURRENCES_SCHEMA, *(f"{name} long" for name in matching.print_columns)]
    )
    occurrences_df = materialize(
        map_batches(
            rows.select("row", "text"),
            partial(_extract_line_occurrences, matching),
            schema,
        )
    )
    position = F.struct("row", "line")
    grouped_lines = occurrences_df.groupBy("digest", *matching.print_columns)
    line_stats_df = grouped_lines.agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    distinct_lines_df = materialize(
        line_stats_df.withColumn("node", F.monotonically_increasing_id())
    )

    components_df = _cluster_similar_lines(rows, distinct_lines_df, matching)
    members_df = components_df.union(components_df.select("root", "root").distinct())
    repeated_lines_df = distinct_lines_df.join(members_df, "node", "left").filter(
        F.col("root").isNotNull() | (F.col("copies") > 1)
    )
    clusters_df = materialize(
        repeated_lines_df.select(
            *_LINE_KEYS, "first", F.coalesce("root", "node").alias("root")
        )
    )
    canonical_df = skew_join(
        clusters_df,
        clusters_df.groupBy("root").agg(F.min("first").alias("keeper")),
        ["root"],
    )
    with_canonical_df = skew_join(
        occurrences_df, canonical_df.select(*_LINE_KEYS, "keeper"), _LINE_KEYS
    )
    duplicates_df = with_canonical_df.filter(position != F.col("keeper"))
    return materialize(duplicates_df.select("row", "line"))


def _remove_duplicate_lines(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each `document` with deduplicated text, its original `n_lines`, and the `removed` line indices."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), F.col("removed"))
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    rows = with_row_ids(docs)
    original_text = F.col("document.text")
    deduped_text = F.when(F.col("removed").isNull(), original_text).otherwise(
        bind_once(F.split(original_text, "\n"), join_remaining_lines)
    )
    annotated_df = _with_annotations(
        rows, _find_lines_to_remove(rows, matching), F.col("line"), "left"
    ).withColumnRenamed("notes", "removed")
    return annotated_df.select(
        F.col("document").withField("text", deduped_text).alias("document"),
        F.when(original_text != "", F.size(F.split(original_text, "\n")))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove exact and near-duplicate lines from `text`, preserving all rows and columns.

    The first line in each cluster, ordered by `doc_id` (nulls last, ties broken by text) and line number, is kept
    verbatim. Lines without letters are always kept. Null or empty text is unchanged. A text whose lines are all
    removed, such as the second of two duplicate rows, becomes empty. Lines are compared in full regardless of length.
    """
    return _remove_duplicate_lines(docs, matching).select("document.*")


def line_dedup_report(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, original `n_lines` and `removed_lines` per row of `drop_repeated_lines`."""
    return _remove_duplicate_lines(docs, matching).select(
        "document.doc_id",
        "document.text",
        "n_lines",
        F.col("removed").alias("removed_lines"),
    )
