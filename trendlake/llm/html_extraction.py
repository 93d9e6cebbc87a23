"""Extract the main text of web pages by removing each host's boilerplate.

Pages are parsed map-side, so scripts, styles and markup are dropped before the shuffle by host. The `boilerplate`
module then builds a suffix array over each host's pages and removes repeated template text.

A host that is too large for one task is split into page groups (the `panel` column), each with its own suffix array.
Host-level counts remain exact. Most substrings occur on only one page, and the groups rule out nearly all of those by
first comparing short prefixes of all their hashes. The remaining candidates are sent as full hashes, their counts are
summed by hash, and each repeat is sent back to the groups that contain it. See Sanders et al., "Communication
Efficient Algorithms for Fundamental Big Data Problems", 2013.
All passes belong to one query plan, so they reuse the same shuffle of the texts.
"""

import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from trendlake.llm.boilerplate import REPEAT_PAGES, SLOT_COUNTS, PageGroup, main_texts
from trendlake.llm.frames import create_literal_df
from trendlake.llm.html_blocks import Block, parse_page_blocks
from trendlake.llm.page_stream import SubstringPageCounts
from trendlake.llm.varints import decode_lists, encode_lists
from trendlake.llm.workers import Batches, map_batches, split_batches, rebatch_by_key
from trendlake.operators.joins import broadcast_if_small
from trendlake.sources.scratch import materialize

_BATCH_BYTES = 2**21
_PAGE_GROUP_HTML_BYTES = 2**25
# Hash prefixes per shard, far more than a page group has substrings. A host has as many shards as page groups.
_SHARD_PREFIXES = 2**25

_HOST_KEYS = ["host", "panels"]
_PAGE_GROUP_KEYS = [*_HOST_KEYS, "panel"]
_SHARD_KEYS = [*_HOST_KEYS, "shard"]
_KEY_SCHEMA = "host long, panels long, panel long"
_PARSED_SCHEMA = "page_id long, url string, host long, panels long, blocks binary"
_ROUTE_SCHEMA = f"{_KEY_SCHEMA}, shard long"
_SLOT_STATS_SCHEMA = ", ".join(
    [_KEY_SCHEMA, *(f"{name} long" for name in ("slot", *SLOT_COUNTS))]
)
_EXTRACTED_SCHEMA = "page_id long, url string, text string, n_repeated_words long"


def _parse_pages(batches: Batches) -> Batches:
    for batch in split_batches(batches, _BATCH_BYTES, "html"):
        blocks_json = [
            json.dumps(parse_page_blocks(html), ensure_ascii=False)
            for html in batch["html"].to_pylist()
        ]
        compressed = [zlib.compress(page_json.encode()) for page_json in blocks_json]
        yield batch.drop_columns("html").append_column(
            "blocks", pa.array(compressed, pa.binary())
        )


def _parse_and_deal(batches: Batches) -> Batches:
    """Parse pages and assign each to a group by the hash of its visible text, so duplicates are counted once.

    Only the first copy in each task is routed this way. Later copies are salted and have `counted` set to false, so a
    heavily duplicated page cannot skew one group.
    """
    digest_counts = Counter()
    partition_id = TaskContext.get().partitionId()
    for batch in _parse_pages(batches):
        group_ids, is_counted = [], []
        for host, n_groups, blocks in zip(
            *(batch[name].to_pylist() for name in (*_HOST_KEYS, "blocks"))
        ):
            digest = xxh3_128_intdigest(f"{host} ".encode() + zlib.decompress(blocks))
            n_seen = digest_counts[digest]
            digest_counts[digest] += 1
            group_ids.append(
                (
                    xxh3_128_intdigest(f"{digest} {partition_id} {n_seen}".encode())
                    if n_seen
                    else digest
                )
                % n_groups
            )
            is_counted.append(not n_seen)
        yield batch.append_column(
            "panel", pa.array(group_ids, pa.int64())
        ).append_column("counted", pa.array(is_counted))


def _deserialise_blocks(pages: pa.Table | pa.RecordBatch) -> Iterator[list[Block]]:
    return (
        list(map(Block._make, json.loads(zlib.decompress(blocks))))
        for blocks in pages["blocks"].to_pylist()
    )


def _build_extracted_columns(
    pages: pa.Table | pa.RecordBatch, results: Sequence[tuple[str, int]]
) -> dict:
    return {
        "page_id": pages["page_id"],
        "url": pages["url"],
        "text": pa.array([text for text, _ in results], pa.string()),
        "n_repeated_words": pa.array([n_words for _, n_words in results], pa.int64()),
    }


def _extract_by_host(min_repeat: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(split_batches(batches, _BATCH_BYTES, "blocks"), "host"):
        results = []
        for n_pages in Counter(batch["host"].to_pylist()).values():
            results += main_texts(
                _deserialise_blocks(batch.slice(len(results), n_pages)), min_repeat
            )
        yield pa.record_batch(_build_extracted_columns(batch, results))


def _build_page_group(pages: pa.Table, min_repeat: int) -> PageGroup:
    return PageGroup(
        _deserialise_blocks(pages), pages["counted"].to_pylist(), min_repeat
    )


def _build_counts_table(key: Sequence[pa.Scalar], **counts: Sequence[int]) -> pa.Table:
    """Build a table with the page group's key columns followed by the given count columns."""
    columns = {name: pa.array(values, pa.int64()) for name, values in counts.items()}
    (n_rows,) = set(map(len, columns.values()))
    return pa.table(
        {name: pa.repeat(value, n_rows) for name, value in zip(_PAGE_GROUP_KEYS, key)}
        | columns
    )


def _hashes_to_prefixes(hashes: np.ndarray, n_groups: pa.Scalar) -> np.ndarray:
    """Scale hashes down to the prefix range covered by a host's shards, preserving their order."""
    return hashes // np.uint64(2**64 // (_SHARD_PREFIXES * n_groups.as_py()) + 1)


def _pack_lists_by_target(
    key: dict[str, pa.Scalar],
    target_col: str,
    targets: np.ndarray,
    **columns: np.ndarray,
) -> pa.Table:
    """Group values into encoded lists, returning one row per distinct target with its id in `target_col`."""
    order = np.argsort(targets, kind="stable")
    target_ids, sizes = np.unique(targets, return_counts=True)
    encoded = {
        name: encode_lists(values[order], sizes, ascending=name != "pages")
        for name, values in columns.items()
    }
    key_columns = {
        name: pa.repeat(value, len(target_ids)) for name, value in key.items()
    } | {target_col: target_ids.astype(np.int64)}
    return pa.table(
        {name: key_columns[name] for name in (*_PAGE_GROUP_KEYS, "shard")} | encoded
    )


def _decode_list_column(table: pa.Table, name: str) -> np.ndarray:
    return decode_lists(table[name], ascending=name != "pages")[0]


def _decode_repeats(group: PageGroup, repeats: pa.Table) -> SubstringPageCounts:
    """Decode a page group's repeats and their page counts. The `places` column indexes into the group's own hashes."""
    return SubstringPageCounts(
        group.hashes()[_decode_list_column(repeats, "places")],
        _decode_list_column(repeats, "pages").astype(np.int64),
    )


def _extract_by_page_group(pages_df: DataFrame, min_repeat: int) -> DataFrame:
    parsed_df = map_batches(
        pages_df, _parse_and_deal, f"{_PARSED_SCHEMA}, panel long, counted boolean"
    )

    def apply_per_group(
        func: Callable, side_input_df: DataFrame, schema: str
    ) -> DataFrame:
        return (
            parsed_df.groupBy(*_PAGE_GROUP_KEYS)
            .cogroup(side_input_df.groupBy(*_PAGE_GROUP_KEYS))
            .applyInArrow(func, schema)
        )

    def build_prefix_sketches(key, pages, _side_input):
        key = dict(zip(_PAGE_GROUP_KEYS, key))
        prefixes = _hashes_to_prefixes(
            _build_page_group(pages, min_repeat).hashes(), key["panels"]
        )
        shards = prefixes // _SHARD_PREFIXES
        shard_starts = pa.array(np.unique(shards, return_index=True)[1])
        return _pack_lists_by_target(
            key, "shard", shards, prefixes=prefixes
        ).append_column("first_place", shard_starts)

    def find_shared_prefixes(key, sketches):
        prefixes, sizes = decode_lists(sketches["prefixes"], ascending=True)
        offsets = sketches["first_place"].to_numpy() - (np.cumsum(sizes) - sizes)
        _, inverse, counts = np.unique(
            prefixes, return_inverse=True, return_counts=True
        )
        shared_indices = np.flatnonzero(counts[inverse] > 1)
        row_indices = np.repeat(np.arange(len(sizes)), sizes)[shared_indices]
        group_ids = sketches["panel"].to_numpy()[row_indices]
        return _pack_lists_by_target(
            dict(zip(_SHARD_KEYS, key)),
            "panel",
            group_ids,
            places=shared_indices + offsets[row_indices],
        )

    def select_candidates(key, pages, shared_prefixes):
        substrings = _build_page_group(pages, min_repeat).substrings()
        key = dict(zip(_PAGE_GROUP_KEYS, key))
        is_candidate = substrings.pages >= REPEAT_PAGES
        is_candidate[0] = is_candidate[
            _decode_list_column(shared_prefixes, "places")
        ] = True
        hashes = substrings.hashes[is_candidate]
        shards = _hashes_to_prefixes(hashes, key["panels"]) // _SHARD_PREFIXES
        return _pack_lists_by_target(
            key,
            "shard",
            shards,
            places=np.flatnonzero(is_candidate),
            hashes=hashes,
            pages=substrings.pages[is_candidate],
        )

    def sum_page_counts(key, candidates):
        hashes, sizes = decode_lists(candidates["hashes"], ascending=True)
        group_ids = np.repeat(candidates["panel"].to_numpy(), sizes)
        hash_indices = _decode_list_column(candidates, "places")
        _, inverse = np.unique(hashes, return_inverse=True)
        totals = np.bincount(inverse, _decode_list_column(candidates, "pages")).astype(
            np.int64
        )[inverse]
        # Keep the empty substring: its count gives every group the host's total page count.
        keep_mask = (totals >= REPEAT_PAGES) | (hashes == 0)
        return _pack_lists_by_target(
            dict(zip(_SHARD_KEYS, key)),
            "panel",
            group_ids[keep_mask],
            places=hash_indices[keep_mask],
            pages=totals[keep_mask],
        )

    def compute_slot_stats(key, pages, repeats):
        group = _build_page_group(pages, min_repeat)
        slot_stats = group.slot_totals(_decode_repeats(group, repeats))
        return _build_counts_table(
            key,
            slot=list(slot_stats),
            **{
                name: [stats[name] for stats in slot_stats.values()]
                for name in SLOT_COUNTS
            },
        )

    def extract_texts(pages, host_stats):
        slot_stats = {
            row["slot"]: row
            for row in host_stats.select(["slot", *SLOT_COUNTS]).to_pylist()
        }
        group = _build_page_group(pages, min_repeat)
        return pa.table(
            _build_extracted_columns(
                pages, group.main_texts(_decode_repeats(group, host_stats), slot_stats)
            )
        )

    empty_df = create_literal_df(pages_df.sparkSession, [], _KEY_SCHEMA)
    sketches_df = apply_per_group(
        build_prefix_sketches,
        empty_df,
        f"{_ROUTE_SCHEMA}, prefixes binary, first_place long",
    )
    shared_prefixes_df = sketches_df.groupBy(*_SHARD_KEYS).applyInArrow(
        find_shared_prefixes, f"{_ROUTE_SCHEMA}, places binary"
    )
    candidates_df = apply_per_group(
        select_candidates,
        shared_prefixes_df,
        f"{_ROUTE_SCHEMA}, places binary, hashes binary, pages binary",
    )
    page_counts_df = candidates_df.groupBy(*_SHARD_KEYS).applyInArrow(
        sum_page_counts, f"{_ROUTE_SCHEMA}, places binary, pages binary"
    )
    repeats_df = page_counts_df.repartition(*_PAGE_GROUP_KEYS)
    # Each window partition has only one row per page group.
    host_totals = {
        name: F.sum(name).over(Window.partitionBy("host", "slot"))
        for name in SLOT_COUNTS
    }
    slot_stats_df = apply_per_group(
        compute_slot_stats, repeats_df, _SLOT_STATS_SCHEMA
    ).withColumns(host_totals)
    return apply_per_group(
        extract_texts,
        repeats_df.unionByName(slot_stats_df, allowMissingColumns=True),
        _EXTRACTED_SCHEMA,
    )


def extract_main_text(
    pages: DataFrame, min_repeat: int = 4, panel_pages: int = 1024
) -> DataFrame:
    """Extract each page's article text, removing menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace is collapsed to single spaces, and blocks are joined in order with a
    space. A repeat is a passage that occurs on two or more distinct pages of a host, regardless of the host's size.

    Produces one row per input row. The text is empty if the HTML is null or empty, or if the page has no article. Pages
    whose URL is null or has no host are treated as one host. Pages with identical visible text, including duplicate
    rows, are counted once so their content is not mistaken for boilerplate. Pages are never truncated, and other
    columns are ignored.

    Args:
        pages: DataFrame with `page_id`, `url` and `html` columns.
        min_repeat: Minimum length of a repeat in tokens. Tokens are words plus the start and end of each block.
        panel_pages: Approximate number of pages a task holds at once, fewer for long pages. Does not affect the result.

    Returns:
        DataFrame with `page_id`, `url`, `text` and `n_repeated_words`, the number of visible words found in repeats.
    """
    if min_repeat < 1 or panel_pages < 1:
        raise ValueError("min_repeat and panel_pages must be positive")
    host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    keyed_df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.xxhash64(F.coalesce(host, F.lit(""))).alias("host"),
        F.coalesce(F.make_valid_utf8("html"), F.lit("")).alias("html"),
    )
    n_groups = F.ceil(
        F.greatest(
            F.count("*") / panel_pages,
            F.sum(F.octet_length("html")) / _PAGE_GROUP_HTML_BYTES,
        )
    )
    large_hosts_df = materialize(
        keyed_df.groupBy("host")
        .agg(n_groups.alias("panels"))
        .filter(F.col("panels") > 1)
    )
    with_group_count_df = keyed_df.join(
        broadcast_if_small(large_hosts_df), "host", "left"
    ).select("page_id", "url", *_HOST_KEYS, "html")

    parsed_df = map_batches(
        with_group_count_df.filter(F.col("panels").isNull()),
        _parse_pages,
        _PARSED_SCHEMA,
    )
    partitioned_df = parsed_df.repartition("host").sortWithinPartitions("host")
    extracted_df = map_batches(
        partitioned_df, partial(_extract_by_host, min_repeat), _EXTRACTED_SCHEMA
    )
    if large_hosts_df.isEmpty():
        return extracted_df
    return extracted_df.union(
        _extract_by_page_group(
            with_group_count_df.filter(F.col("panels").isNotNull()), min_repeat
        )
    )
