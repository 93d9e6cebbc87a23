"""Bucket similar 64-bit fingerprints to avoid an all-pairs comparison.

Fingerprints are split into `n_blocks` blocks. Two within Hamming distance `radius` match on at least
`n_blocks - radius` blocks, so they share a bucket in at least one of the tables keyed by such a combination of blocks.
See Manku et al., "Detecting Near-Duplicates for Web Crawling", WWW 2007.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.workers import (
    Batches,
    coalesce_batches,
    map_batches,
    split_batches,
    rebatch_by_key,
)
from trendlake.operators.joins import broadcast_if_small
from trendlake.sources.scratch import materialize

# Rows sampled per tile to estimate bucket sizes. The estimate affects load balancing, never which pairs are compared.
_PROBES_PER_TILE = 32
# Approximate number of fingerprints sorted at a time.
_SHARD_ROWS = 2**18
# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_table_masks(n_blocks: int, radius: int) -> np.ndarray:
    """Return one bitmask per table, selecting the fingerprint bits that form its bucket key."""
    if not 0 <= radius < n_blocks <= 64:
        raise ValueError(
            "There must be more blocks than differing bits, and at most 64"
        )
    block_masks = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    return np.array(
        [sum(subset) for subset in combinations(block_masks, n_blocks - radius)],
        np.uint64,
    )


def choose_block_count(count: int, radius: int, bucket_rows: int) -> int:
    """Return the smallest block count that gives about `bucket_rows` per bucket for `count` random fingerprints."""
    candidates = (
        n
        for n in range(radius + 1, 64)
        if count <= bucket_rows * 2 ** (64 - 64 * radius / n)
    )
    return next(candidates, 64)


def assign_comparison_cells(
    df: DataFrame, masks: np.ndarray, tile_rows: int
) -> DataFrame:
    """Assign rows with `node` and `fingerprint` to cells, so that any two rows in the same bucket share a cell.

    A bucket normally maps to one cell. A skewed bucket is split into tiles of about `tile_rows` rows, and each pair of
    tiles forms a cell. This limits cells to roughly two tiles without missing any pair.

    Returns:
        `cell`, `table` and the columns of `df`, partitioned by cell and sorted by cell within each partition.
    """
    bucket = F.xxhash64(
        "table",
        F.col("fingerprint").bitwiseAND(F.lit(masks.view(np.int64))[F.col("table")]),
    )
    tables = F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))).alias("table")

    step = max(tile_rows // _PROBES_PER_TILE, 1)
    sample = df.filter(F.pmod(F.hash("node"), F.lit(step)) == 0).select(
        "fingerprint", tables
    )
    tile_counts = sample.groupBy(bucket.alias("bucket")).agg(
        F.ceil(F.count("*") * step / tile_rows).alias("tiles")
    )
    skewed_buckets = broadcast_if_small(
        materialize(tile_counts.filter(F.col("tiles") > 2))
    )

    entries = (
        df.select("*", tables)
        .withColumn("bucket", bucket)
        .join(skewed_buckets, "bucket", "left")
    )
    n_tiles = F.col("tiles")
    tile_id = F.pmod(F.xxhash64("node"), n_tiles)
    other_tiles = F.array_remove(F.sequence(F.lit(0), n_tiles - 1), tile_id)
    paired = entries.withColumn("other", F.explode_outer(other_tiles)).select(
        "table",
        *df.columns,
        (F.least(tile_id, "other") * n_tiles + F.greatest(tile_id, "other")).alias(
            "tile_pair"
        ),
    )
    # Recomputing the cell after the shuffle is cheaper than shuffling an extra column.
    cell = F.xxhash64(bucket, "tile_pair")
    partitioned = paired.repartition(cell).select(
        cell.alias("cell"), "table", *df.columns
    )
    return partitioned.sortWithinPartitions("cell")


def find_cell_ends(cells: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's cell. `cells` must be sorted."""
    return np.searchsorted(cells, cells, side="right")


def _shard_fingerprints(
    masks: np.ndarray, shards: int, crowd: int, batches: Batches
) -> Batches:
    """Shard the fingerprints by bucket for each table, yielding one packed list per shard.

    Only `crowd` fingerprints from a bucket go to its shard, which is enough to detect the skew there. The overflow is
    spread across negative shard ids, which are not filtered.
    """
    for batch in coalesce_batches(batches, _SHARD_ROWS):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for table, mask in enumerate(masks):
            ordered = fingerprints[np.argsort((fingerprints & mask) * _HASH_MULTIPLIER)]
            keys = ordered & mask
            overflow = np.flatnonzero(keys[crowd:] == keys[:-crowd]) + crowd
            keys[overflow] = ordered[overflow] + overflow.astype(np.uint64)
            shard_ids = (
                (keys * _HASH_MULTIPLIER >> 32) * np.uint64(shards) >> 32
            ).astype(np.int64) + table * shards
            shard_ids[overflow] = ~shard_ids[overflow]
            distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
            offsets = np.append(0, 8 * np.cumsum(sizes)).astype(np.int32)
            packed = ordered[np.argsort(shard_ids, kind="stable")].astype("<u8")
            lists = pa.Array.from_buffers(
                pa.binary(),
                len(sizes),
                [None, pa.py_buffer(offsets), pa.py_buffer(packed)],
            )
            yield pa.record_batch({"shard": distinct_shards, "fingerprints": lists})


def _filter_shard_candidates(
    masks: np.ndarray, shards: int, crowd: int, max_bits: int, batches: Batches
) -> Batches:
    for batch in rebatch_by_key(
        split_batches(batches, 8 * _SHARD_ROWS, "fingerprints"), "shard"
    ):
        for shard, start, size in zip(
            *np.unique(batch["shard"].to_numpy(), return_index=True, return_counts=True)
        ):
            fingerprints = np.frombuffer(
                b"".join(batch["fingerprints"].slice(start, size).to_pylist()), "<u8"
            )
            if shard >= 0:
                fingerprints = _find_bucket_candidates(
                    fingerprints, masks[shard // shards], crowd, max_bits
                )
            yield pa.record_batch(
                {"fingerprint": np.unique(fingerprints).astype(np.int64)}
            )


def _find_bucket_candidates(
    fingerprints: np.ndarray, mask: np.uint64, crowd: int, max_bits: int
) -> np.ndarray:
    """Return fingerprints whose bucket has at least `crowd` rows or another row within Hamming distance `max_bits`."""
    ordered = fingerprints[np.argsort(fingerprints & mask)]
    _, sizes = np.unique(ordered & mask, return_counts=True)
    is_candidate = np.repeat(sizes >= crowd, sizes)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    left, offset = np.flatnonzero(~is_candidate), 1
    while len(left := left[left + offset < bucket_ends[left]]):
        matches = left[
            np.bitwise_count(ordered[left] ^ ordered[left + offset]) <= max_bits
        ]
        is_candidate[matches] = is_candidate[matches + offset] = True
        offset += 1
    return ordered[is_candidate]


def find_candidate_fingerprints(
    df: DataFrame, masks: np.ndarray, max_bits: int, tile_rows: int
) -> DataFrame:
    """Return the distinct candidate `fingerprint` values, as a prefilter for `assign_comparison_cells`.

    The result includes every fingerprint within Hamming distance `max_bits` of another row in its bucket. Buckets with
    at least `tile_rows` rows are included in full without comparison. Fingerprints are shuffled as packed lists, which
    is much cheaper than shuffling one row per fingerprint and table.
    """
    shards = df.count() // _SHARD_ROWS + 1
    shard_fn = partial(_shard_fingerprints, masks, shards, tile_rows)
    sharded = map_batches(
        df.select("fingerprint"), shard_fn, "shard long, fingerprints binary"
    )
    filter_fn = partial(_filter_shard_candidates, masks, shards, tile_rows, max_bits)
    return map_batches(
        sharded.repartition("shard").sortWithinPartitions("shard"),
        filter_fn,
        "fingerprint long",
    ).distinct()
