"""Levenshtein distance, optimised for lines with thousands of characters."""

from bisect import bisect_left
from itertools import product, starmap

# Lengths of the common substrings used as alignment anchors. In long texts, short anchors often match by chance.
_ANCHOR, _LONG_ANCHOR = 12, 48
_LONG_TEXT_CHARS = 1024


def edit_distance(first: str, second: str) -> int:
    """Return the minimum number of insertions, deletions and substitutions that turn one string into the other.

    Each column of the DP matrix is encoded as two bit vectors of positive and negative vertical deltas. See Myers,
    "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming", JACM 1999.
    """
    char_masks: dict[str, int] = {}
    for i, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << i
    mask = (1 << len(first)) - 1
    vert_pos, vert_neg = mask, 0
    for character in second:
        matches = char_masks.get(character, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = (vert_neg | (mask ^ (diag_zero | vert_pos))) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | (mask ^ (diag_zero | horiz_pos))) & mask
        vert_neg = horiz_pos & diag_zero & mask
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Strip the common prefix and suffix from both strings, which preserves their edit distance."""
    min_len = min(len(first), len(second))
    prefix_len = bisect_left(
        range(1, min_len + 1),
        True,
        key=lambda length: first[:length] != second[:length],
    )
    suffix_len = bisect_left(
        range(1, min_len - prefix_len + 1),
        True,
        key=lambda length: first[-length:] != second[-length:],
    )
    return (
        first[prefix_len : len(first) - suffix_len],
        second[prefix_len : len(second) - suffix_len],
    )


def _find_unaligned_segments(first: str, second: str) -> list[tuple[str, str]]:
    """Recursively split both strings at common anchors and return the segment pairs that remain unaligned."""
    local_shift = abs(len(first) - len(second)) + 2 * _ANCHOR + len(first) // 256
    searches = (
        [(_LONG_ANCHOR, local_shift), (_LONG_ANCHOR, len(second))]
        if len(first) >= _LONG_TEXT_CHARS
        else []
    )
    searches += [(_ANCHOR, local_shift)] if len(first) >= 2 * _ANCHOR else []
    for (anchor_len, max_shift), eighth in product(searches, (4, 3, 5, 2, 6, 1)):
        start = (len(first) - anchor_len) * eighth // 8
        match_start = second.find(
            first[start : start + anchor_len],
            max(start - max_shift, 0),
            start + max_shift + anchor_len,
        )
        if match_start >= 0:
            left_pair = _strip_common_affixes(first[:start], second[:match_start])
            return _find_unaligned_segments(*left_pair) + _find_unaligned_segments(
                *_strip_common_affixes(first[start:], second[match_start:])
            )
    return [(first, second)]


def are_similar(first: str, second: str, min_similarity: float) -> bool:
    """Return whether `1 - edit distance / longer length` is at least `min_similarity`. The result is exact.

    Any alignment gives an upper bound on the distance, so progressively tighter bounds are tried before computing
    the full distance. Only that last step takes time proportional to the product of the lengths.
    """
    max_distance = (1 - min_similarity) * max(len(first), len(second)) + 1e-9
    if abs(len(first) - len(second)) > max_distance:
        return False
    first, second = _strip_common_affixes(first, second)
    if max(len(first), len(second)) <= max_distance:
        return True
    segments = _find_unaligned_segments(first, second)
    return (
        sum(max(map(len, pair)) for pair in segments) <= max_distance
        or (len(segments) > 1 and sum(starmap(edit_distance, segments)) <= max_distance)
        or edit_distance(first, second) <= max_distance
    )
