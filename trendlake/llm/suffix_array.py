"""Find substrings shared by multiple pages, using a suffix array over their concatenated tokens."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of non-negative tokens by their first `depth` tokens, using prefix doubling (Manber and Myers).

    Returns the start positions of the sorted suffixes and the interval id of each. An interval is a run of adjacent
    suffixes that share the same prefix of `depth` tokens.
    """
    keys, prefix_length = tokens.astype(np.int64), 1
    while True:
        suffix_array = np.argsort(keys)
        intervals = np.cumsum(np.diff(keys[suffix_array], prepend=-1) != 0) - 1
        if prefix_length >= depth:
            return suffix_array, intervals
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[suffix_array] = intervals + 1
        keys = ranks[:-step] * (len(tokens) + 1) + ranks[step:]
        prefix_length += step


def count_pages_per_substring(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each position, count the distinct pages containing the substring of `length` tokens that starts there.

    A longer repeat is covered by its substrings of that length, which occur on at least as many pages, so suffixes only
    need to be sorted to that depth.

    Args:
        page_ids: The page index of each token.
    """
    suffix_array, intervals = build_suffix_array(tokens, length)
    is_repeated = np.bincount(intervals)[intervals] > 1
    page_count = page_ids.max(initial=0) + 1
    occurrences = np.sort(
        intervals[is_repeated] * page_count + page_ids[suffix_array[is_repeated]]
    )
    distinct_pages = np.bincount(
        occurrences[np.diff(occurrences, prepend=-1) != 0] // page_count,
        minlength=len(tokens),
    )
    counts_by_start = np.empty(len(tokens), np.int64)
    counts_by_start[suffix_array] = np.maximum(distinct_pages[intervals], 1)
    return counts_by_start


def compute_covering_max(values_by_start: np.ndarray, length: int) -> np.ndarray:
    """For each token, return the maximum value among the substrings of `length` tokens that cover it."""
    covering_max = values_by_start.copy()
    for shift in range(1, length):
        np.maximum(
            covering_max[shift:], values_by_start[:-shift], out=covering_max[shift:]
        )
    return covering_max
