"""Concatenate pages from one host into a token stream, and hash and count its substrings."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from trendlake.llm.html_blocks import Block
from trendlake.llm.suffix_array import compute_covering_max, count_pages_per_substring

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Marker tokens start with a newline, which cannot appear in a word.
_MARKER = "\n"


class SubstringPageCounts(NamedTuple):
    """Page counts by ascending 64-bit substring hash. The empty substring (hash 0) is first and occurs on all pages."""

    hashes: np.ndarray
    pages: np.ndarray


class PageStream:
    """Token stream that encodes each block as slot, words, slot. A substring is `length` tokens within one page."""

    def __init__(self, pages: Sequence[Sequence[Block]], length: int):
        streams = [
            " ".join(
                [
                    *(
                        f"{_MARKER}{block.slot} {block.text} {_MARKER}{block.slot}"
                        for block in page
                    ),
                    _MARKER,
                ]
            )
            for page in pages
        ]
        page_tokens = pc.split_pattern(pa.array(streams, pa.large_binary()), " ")
        encoded = page_tokens.values.dictionary_encode()
        self._length = length
        self._tokens = encoded.indices.to_numpy()
        self._page_starts = page_tokens.offsets.to_numpy()
        self._pages = pc.list_parent_indices(page_tokens).to_numpy()
        self._is_word = ~pc.starts_with(encoded.dictionary, _MARKER).to_numpy(
            zero_copy_only=False
        )[self._tokens]

        token_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        padded = np.pad(token_hashes[self._tokens], (0, length))
        hashes = np.zeros(len(self._tokens), np.uint64)
        for offset in range(length):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + padded[
                offset : offset + len(hashes)
            ]
        self._hashes = hashes
        self._within_page = (
            np.arange(len(hashes)) + length < self._page_starts[self._pages + 1]
        )

    def hashes(self) -> np.ndarray:
        """Return the distinct substring hashes of all pages, preceded by the hash of the empty substring."""
        hashes = np.sort(self._hashes[self._within_page])
        return np.concatenate(
            [np.zeros(1, np.uint64), hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
        )

    def substrings(self, n_pages: int, min_pages: int) -> SubstringPageCounts:
        """Return the substrings that occur on at least `min_pages` of the first `n_pages` pages.

        If `min_pages` is 0, substrings from the remaining pages are also included.
        """
        end = self._page_starts[n_pages]
        page_counts = np.zeros(len(self._tokens), np.int64)
        page_counts[:end] = count_pages_per_substring(
            self._tokens[:end], self._pages[:end], self._length
        )
        mask = (page_counts >= min_pages) & self._within_page
        hashes, indices = np.unique(self._hashes[mask], return_index=True)
        return SubstringPageCounts(
            np.append(np.uint64(0), hashes),
            np.append(n_pages, page_counts[mask][indices]),
        )

    def word_spread(self, repeats: SubstringPageCounts) -> np.ndarray:
        """For each word, return the highest page count among the `repeats` that cover it, or 0 if none do."""
        match_indices = pc.index_in(self._hashes, pa.array(repeats.hashes))
        page_counts_by_start = (
            pa.array(repeats.pages).take(match_indices).fill_null(0).to_numpy()
        )
        return compute_covering_max(page_counts_by_start, self._length)[self._is_word]
