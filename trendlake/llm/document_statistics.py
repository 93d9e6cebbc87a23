"""Text features for the quality classifier, transformed to be approximately normally distributed."""

import operator
import string
import zlib
from collections.abc import Sequence

import numpy as np

from trendlake.llm.words import STOP_WORDS

FEATURES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "symbols",
    "exclamations",
    "digits",
    "capitals",
    "punctuation",
    "stop_words",
    "echo_words",
    "distinct_words",
    "compressed",
)

_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(characters.encode()))
        for characters in (
            "#*$%&|<>",
            "!",
            string.digits,
            string.ascii_uppercase,
            ".,;:?",
            "\n",
        )
    ],
    np.float64,
).T
# Smooth the ratios with a prior of this many words of typical prose, so that short texts do not get extreme values.
_PRIOR_WORDS = 12


def _compute_text_counts(text: bytes) -> tuple:
    words = text.lower().split()
    return (
        len(text),
        len(words),
        sum(map(_STOP_WORDS.__contains__, words)),
        sum(map(operator.eq, words, words[1:])),
        len(set(words)),
        len(zlib.compress(text, 1)),
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASSES,
    )


def document_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Compute a row of `FEATURES` for each of one or more UTF-8 texts. All values are finite, even for empty text."""
    counts = np.array([_compute_text_counts(text) for text in texts]).T
    (
        num_bytes,
        words,
        stop_words,
        adjacent_repeats,
        distinct_words,
        compressed_bytes,
        symbols,
        exclamations,
        digits,
        capitals,
        punctuation,
        newlines,
    ) = counts

    def compute_smoothed_rate(count: np.ndarray, prior_rate: float = 0) -> np.ndarray:
        return (count + prior_rate * _PRIOR_WORDS) / (words + _PRIOR_WORDS)

    return np.column_stack(
        [
            np.log(words + _PRIOR_WORDS),
            np.log(compute_smoothed_rate(num_bytes, 6)),
            np.log(words / (newlines + 1) + _PRIOR_WORDS),
            np.sqrt(compute_smoothed_rate(symbols)),
            np.sqrt(compute_smoothed_rate(exclamations)),
            np.sqrt(compute_smoothed_rate(digits)),
            np.sqrt(compute_smoothed_rate(capitals, 0.1)),
            np.sqrt(compute_smoothed_rate(punctuation, 0.15)),
            np.sqrt(compute_smoothed_rate(stop_words, 0.25)),
            compute_smoothed_rate(adjacent_repeats),
            compute_smoothed_rate(distinct_words, 0.7),
            compute_smoothed_rate(compressed_bytes, 3)
            / compute_smoothed_rate(num_bytes, 6),
        ]
    )
