"""Line normalisation and SimHash fingerprinting.

With equal weights, a typo flips every bit whose vote sum is near zero, and short lines have many such bits. Random,
heavy-tailed weights leave few sums near zero, so the number of flipped bits is proportional to the changed n-grams.
See Li, "Sign Stable Random Projections for Large-Scale Learning", 2015.
"""

import re
import string
import unicodedata
from collections.abc import Sequence

import numpy as np

from trendlake.llm.workers import slice_by_size

_SHORT_GRAM, _LONG_GRAM = 5, 8
_LONG_GRAM_ONE_IN = 64
_LONG_GRAM_WEIGHT = 1e12
_CHUNK_BYTES = 2**16
# The odd number nearest to 2**64 divided by the golden ratio, and its first 64 powers.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POWERS = _MULTIPLIER ** np.arange(64, dtype=np.uint64)
# Latin-1 punctuation, the General Punctuation block, and CJK stops and brackets.
_UNICODE_PUNCTUATION_PATTERN = re.compile(
    r"[\u00a1-\u00bf\u2000-\u206f\u3001-\u3003\u3008-\u301f]"
)
_SEPARATORS = string.punctuation + "\t\v\f\r"
_ASCII_FOLDING = bytes.maketrans(
    (string.digits + _SEPARATORS).encode(),
    b"0" * len(string.digits) + b" " * len(_SEPARATORS),
)


def _fold_text(text: str) -> bytes:
    if not text.isascii():
        text = _UNICODE_PUNCTUATION_PATTERN.sub(
            " ", unicodedata.normalize("NFKC", text)
        )
    return text.casefold().encode().translate(_ASCII_FOLDING)


def normalise_lines(*texts: str) -> list[bytes]:
    """Split texts into case-folded UTF-8 lines, with digits as 0 and punctuation and whitespace as single spaces.

    Lines containing only digits and punctuation become empty.
    """
    folded = np.frombuffer(b"\n".join(map(_fold_text, texts)), np.uint8)
    is_space = folded == ord(" ")
    collapsed = folded[~(is_space & np.append(is_space[1:], True))].tobytes()
    return [
        line.strip() if line.strip(b"0 ") else b"" for line in collapsed.split(b"\n")
    ]


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def _extract_gram_windows(lines: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram count per line (at least one) and the eight-byte window starting at each n-gram."""
    padded = [
        line.ljust(_SHORT_GRAM) + bytes(_LONG_GRAM - _SHORT_GRAM) for line in lines
    ]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    is_within_line = np.ones(sizes.sum(), bool)
    is_within_line[np.cumsum(sizes)[:, None] - np.arange(1, _LONG_GRAM)] = False
    windows = np.ndarray(
        len(is_within_line), "<u8", b"".join(padded) + bytes(_LONG_GRAM), strides=(1,)
    )[is_within_line]
    return sizes - (_LONG_GRAM - 1), windows


def _hash_grams(windows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram and a mask marking the long n-grams.

    Short n-grams are the most robust to typos, but any two long lines share most of them. A few n-grams, sampled by
    hash, are therefore long and weighted more heavily. The longer the line, the more of its bits they determine.
    """
    salt = np.uint64(seed * int(_MULTIPLIER) % 2**64)
    grams = windows ^ salt
    grams *= _MULTIPLIER
    is_long = grams < 2**64 // _LONG_GRAM_ONE_IN
    long_indices = np.flatnonzero(is_long)
    np.bitwise_and(windows, 2 ** (8 * _SHORT_GRAM) - 1, out=grams)
    grams[long_indices] = windows[long_indices]
    grams ^= salt
    return _splitmix64_finalise(grams), is_long


def _compute_votes(hashes: np.ndarray, is_long: np.ndarray) -> np.ndarray:
    votes = hashes.view(np.int64) + 0.5
    votes *= np.square(votes)
    np.reciprocal(votes, out=votes)
    votes[np.flatnonzero(is_long)] *= _LONG_GRAM_WEIGHT
    return votes


def _sum_bit_votes(
    counts: np.ndarray, hashes: np.ndarray, is_long: np.ndarray
) -> np.ndarray:
    """Sum the weighted votes for each of the 64 bits of every line.

    Each n-gram initially votes on one bit. Bits without a vote are filled in later rounds, each of which doubles the
    number of bits an n-gram covers. Those rounds compute votes only for the bits that are still empty.
    """
    bits = np.repeat(64 * np.arange(len(counts)), counts)
    bits += hashes.view(np.int64) & 63
    sums = np.bincount(bits, _compute_votes(hashes, is_long), 64 * len(counts))
    active_lines = np.arange(len(counts))
    for span in (2, 4, 8, 16, 32, 64):
        is_empty = sums == 0
        has_empty_bits = np.packbits(is_empty).view(np.uint64)[active_lines] != 0
        if not has_empty_bits.any():
            break
        is_active_gram = np.repeat(has_empty_bits, counts)
        active_lines = active_lines[has_empty_bits]
        counts = counts[has_empty_bits]
        bits = bits[is_active_gram]
        hashes = hashes[is_active_gram]
        is_long = is_long[is_active_gram]
        target_bits = (bits ^ np.arange(span // 2, span)[:, None]).ravel()
        vote_indices = np.flatnonzero(is_empty.take(target_bits))
        probes = vote_indices // len(bits)
        gram_indices = vote_indices - probes * len(bits)
        votes = _compute_votes(
            hashes.take(gram_indices) * _POWERS[span // 2 :].take(probes),
            is_long.take(gram_indices),
        )
        np.add.at(sums, target_bits.take(vote_indices), votes)
    return sums


def seeded_fingerprints(lines: Sequence[bytes], seeds: Sequence[int]) -> np.ndarray:
    """Compute `line_fingerprints` for each of the `seeds` in a single pass over the lines."""
    fingerprints = np.empty((len(seeds), len(lines)), np.uint64)
    for chunk in slice_by_size(
        np.fromiter(map(len, lines), np.int64, len(lines)) + 64, _CHUNK_BYTES
    ):
        counts, windows = _extract_gram_windows(lines[chunk])
        for row, seed in zip(fingerprints, seeds):
            row[chunk] = np.packbits(
                _sum_bit_votes(counts, *_hash_grams(windows, seed)) > 0,
                bitorder="little",
            ).view("<u8")
    return fingerprints


def line_fingerprints(lines: Sequence[bytes], seed: int = 0) -> np.ndarray:
    """Compute the SimHash of each line. A bit is set if the sum of its weighted n-gram votes is positive.

    Each `seed` produces different votes and samples different long n-grams.
    """
    return seeded_fingerprints(lines, [seed])[0]
