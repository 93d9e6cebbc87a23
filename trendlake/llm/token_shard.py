"""Shard file format for token ids, bit-packed at the minimum width the vocabulary allows.

All numbers are little-endian. The file layout is:

    blocks            `BLOCK_TOKENS` ids each (the last may have fewer), bit-packed, least significant bit first
    block offsets     int64 per block: its starting byte offset; followed by the end offset
    block checksums   int64 per block: the CRC-32 of its bytes
    token offsets     int64 per document: its starting token offset in this file; followed by the end offset
    document ids      int64 per document with a non-null id; documents with null ids come first
    footer            int64 each: bit width, ids per block, block count, document count, non-null id count; then `MAGIC`
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from trendlake.llm.tokenizing import Tokens

MAGIC = b"TOKBITS1"
BLOCK_TOKENS = 2**16

_FOOTER = struct.Struct("<5q8s")
# At any bit width, 64 ids fill a whole number of 64-bit words.
_LANES = 64


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into a contiguous bit stream. All ids must be less than `2**bits`."""
    lanes = (
        np.pad(ids, (0, -len(ids) % _LANES))
        .reshape(-1, _LANES)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word_index, shift = divmod(lane * bits, 64)
        words[word_index] |= values << shift
        if shift + bits > 64:
            words[word_index + 1] |= values >> (64 - shift)
    return words.T.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack `count` ids from the output of `pack_bits`."""
    words = (
        np.frombuffer(packed + bytes(-len(packed) % (8 * bits)), "<u8")
        .reshape(-1, bits)
        .T.copy()
    )
    first_word, shift = np.divmod(np.arange(_LANES, dtype=np.uint64) * bits, 64)
    low = words[first_word] >> shift[:, None]
    high = words[np.minimum(first_word + 1, bits - 1)] << (63 - shift[:, None]) << 1
    return ((low | high) & (2**bits - 1)).T.astype(np.uint32, order="C").ravel()[:count]


class ShardWriter:
    """Appends documents to a stream, buffering less than one block of token ids between calls."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._waiting = np.empty(0, np.uint32)
        self._block_offsets = [0]
        self._checksums = []
        self._token_offsets = [[0]]
        self._doc_ids = []
        self.n_docs = self.n_tokens = 0

    def _write_blocks(self, n_tokens: int) -> None:
        for start in range(0, n_tokens, BLOCK_TOKENS):
            block = pack_bits(self._waiting[start : start + BLOCK_TOKENS], self._bits)
            self._stream.write(block)
            self._block_offsets.append(self._block_offsets[-1] + len(block))
            self._checksums.append(zlib.crc32(block))
        self._waiting = self._waiting[n_tokens:]

    def add(self, tokens: Tokens) -> None:
        """Append documents. Documents with null ids must precede all others."""
        self._doc_ids.append(tokens.doc_ids.drop_null().to_numpy().copy())
        self._token_offsets.append(self.n_tokens + tokens.offsets[1:])
        self.n_docs += len(tokens.doc_ids)
        self.n_tokens += len(tokens.ids)
        self._waiting = np.concatenate([self._waiting, tokens.ids])
        self._write_blocks(len(self._waiting) // BLOCK_TOKENS * BLOCK_TOKENS)

    def finish(self) -> None:
        """Flush the last block, then write the index and the footer."""
        self._write_blocks(len(self._waiting))
        for values in (
            self._block_offsets,
            self._checksums,
            *self._token_offsets,
            *self._doc_ids,
        ):
            self._stream.write(np.asarray(values, "<i8").tobytes())
        n_doc_ids = sum(map(len, self._doc_ids))
        self._stream.write(
            _FOOTER.pack(
                self._bits,
                BLOCK_TOKENS,
                len(self._checksums),
                self.n_docs,
                n_doc_ids,
                MAGIC,
            )
        )


class ShardReader:
    """Random-access shard reader. Document `doc_ids[i]` spans tokens `[token_offsets[i], token_offsets[i + 1])`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, index_end)
        if not footer.endswith(MAGIC):
            raise ValueError("Not a complete token file")
        self.bits, self._block_tokens, n_blocks, n_docs, n_doc_ids, _ = _FOOTER.unpack(
            footer
        )
        *section_ends, n_entries = np.cumsum(
            [n_blocks + 1, n_blocks, n_docs + 1, n_doc_ids]
        ).tolist()
        index = np.frombuffer(
            file.read_at(8 * n_entries, index_end - 8 * n_entries), "<i8"
        )
        self._block_offsets, self._checksums, self.token_offsets, doc_ids = np.split(
            index, section_ends
        )
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(n_docs - n_doc_ids, pa.int64()), pa.array(doc_ids)]
        )
        self.n_tokens = int(self.token_offsets[-1])

    def _block(self, block_id: int) -> np.ndarray:
        start, stop = self._block_offsets[block_id : block_id + 2].tolist()
        packed = self._file.read_at(stop - start, start)
        if zlib.crc32(packed) != self._checksums[block_id]:
            raise ValueError(f"Block {block_id} of a token file is damaged")
        return unpack_bits(
            packed,
            self.bits,
            min(self._block_tokens, self.n_tokens - block_id * self._block_tokens),
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in `[start, stop)`, clamped to the file's bounds. Only overlapping blocks are read."""
        start, stop = max(start, 0), min(stop, self.n_tokens)
        if start >= stop:
            return np.empty(0, np.uint32)
        first_block, offset = divmod(start, self._block_tokens)
        blocks = [
            self._block(block_id)
            for block_id in range(first_block, (stop - 1) // self._block_tokens + 1)
        ]
        return np.concatenate(blocks)[offset : offset + stop - start]
