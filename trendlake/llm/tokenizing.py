"""Encode texts as token ids using a `tokenizers` vocabulary file.

The library spends nearly all of its time re-encoding repeated words. To avoid this, texts are split at boundaries the
tokenizer would use anyway, each distinct word is encoded once, and the ids are gathered with Arrow. The resulting ids
are identical to the library's.
"""

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trendlake.llm.workers import Batches, slice_by_size, split_batches

_BATCH_BYTES = 4 * 2**20
_LIBRARY_CALL_BYTES = 2**14
_CACHE_BYTES = 48 * 2**20

# Normalizers and first-stage pre-tokenizers known to process words independently, as serialized in vocabulary files.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class Tokens(NamedTuple):
    """Concatenated token ids for a batch of documents. Document `i` has `ids[offsets[i] : offsets[i + 1]]`."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between each pair of adjacent offsets as one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * 4),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_PUNCTUATION = ".,;:!?"
_IS_LETTER = _build_byte_mask(string.ascii_letters)
_IS_VISIBLE = _build_byte_mask(
    string.ascii_letters + string.digits + string.punctuation
)
_IS_PUNCTUATION = _build_byte_mask(_PUNCTUATION)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark safe split points in UTF-8: a space or newline after a visible character, or punctuation after a letter."""
    ends_visible_char = _IS_VISIBLE[data]
    # No character from U+00C0 to U+07FF is whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = ends_visible_char[:-1] & (
        (next_bytes == 0x20) | (next_bytes == 0x0A)
    )
    is_boundary[1:] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[next_bytes]
    return is_boundary


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether splitting texts with `_find_word_boundaries` is known to leave their token ids unchanged."""

    def get_steps(stage: str, key: str) -> list[dict]:
        return (
            definition[stage].get(key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            supported.items() <= first_step.items()
            for supported in _WORDWISE_PRE_TOKENIZERS
        )
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(f"{_PUNCTUATION} \n")
            for token in definition["added_tokens"]
        )
    )


class CachingTokenizer:
    """A tokenizer with a bounded cache of encoded words. Unrecognized configurations encode whole texts instead."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.wordwise = _supports_wordwise_encoding(json.loads(definition))
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def _learn(self, words: pa.Array) -> None:
        chunks = [self._word_ids]
        for word_slice in slice_by_size(
            pc.binary_length(words).to_numpy(), _LIBRARY_CALL_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                words[word_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._word_ids.type)
            )
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(chunks)

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            self._forget()
        # Look up the cached words in the input so that the hash table is built on the smaller side.
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(distinct_words.take(cache_misses))
        return self._word_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts. Return the concatenated token ids and the offsets: each text's start, then the end."""
        texts = texts.cast(pa.large_string())
        buffer_offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            buffer_offsets[0] : buffer_offsets[-1]
        ]
        text_offsets = buffer_offsets - buffer_offsets[0]

        is_boundary = np.append(_find_word_boundaries(data) & self.wordwise, True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> CachingTokenizer:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)


class Vocabulary(NamedTuple):
    """A broadcast tokenizer definition, its end-of-document token id, and the maximum token id."""

    definition: Broadcast
    end_id: int
    max_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        """Load a `tokenizers` file on the driver and broadcast it; these files are only a few megabytes."""
        if not 0 <= end_id < 2**32:
            raise ValueError("end_id must be an unsigned 32-bit integer")
        tokenizer = Tokenizer.from_file(path)
        max_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(spark.sparkContext.broadcast(tokenizer.to_str()), end_id, max_id)

    def tokenize(self, batches: Batches) -> Iterator[Tokens]:
        """Encode batches of `doc_id` and `text`, appending `end_id` to each text and adding no other special tokens."""
        tokenizer = _get_worker_tokenizer(self.definition.value)
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            yield Tokens(
                batch["doc_id"],
                np.insert(ids, offsets[1:], self.end_id),
                offsets + np.arange(len(offsets)),
            )
