"""LEB128 encoding for lists of unsigned integers. Spark shuffles eight bytes per long; a small varint needs one."""

import numpy as np
import pyarrow as pa

_LIMITS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def encode_lists(
    values: np.ndarray, sizes: np.ndarray, ascending: bool = False
) -> pa.BinaryArray:
    """Split `values` into non-empty lists of the given `sizes` and encode each as binary, as deltas if `ascending`."""
    values = values.astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    if ascending:
        first_values = values[starts]
        values = np.diff(values, prepend=np.uint64(0))
        values[starts] = first_values
    widths = np.searchsorted(_LIMITS, values, side="right") + 1
    byte_positions = np.cumsum(widths) - widths
    encoded = np.empty(widths.sum(), np.uint8)
    offsets = np.append(byte_positions[starts], len(encoded)).astype(np.int32)
    while len(values):
        has_continuation = values > 127
        encoded[byte_positions] = (
            values.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        )
        values = values[has_continuation] >> 7
        byte_positions = byte_positions[has_continuation] + 1
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    )


def decode_lists(
    encoded_lists: pa.Array | pa.ChunkedArray, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_lists` into flattened values and list sizes. Nulls are skipped."""
    binaries = encoded_lists.drop_null().to_pylist()
    encoded = np.frombuffer(b"".join(binaries), np.uint8)
    end_positions = np.flatnonzero(encoded < 128)
    widths = np.diff(end_positions, prepend=-1)
    values = encoded[end_positions].astype(np.uint64)
    for offset_from_end in range(1, widths.max(initial=0)):
        incomplete = np.flatnonzero(widths > offset_from_end)
        values[incomplete] = (
            values[incomplete] << 7
            | encoded[end_positions[incomplete] - offset_from_end] & 127
        )
    sizes = np.diff(np.searchsorted(end_positions, np.cumsum([0, *map(len, binaries)])))
    if ascending:
        prefix_sums = np.cumsum(values)
        values = prefix_sums - np.repeat(
            (prefix_sums - values)[np.cumsum(sizes) - sizes], sizes
        )
    return values, sizes
