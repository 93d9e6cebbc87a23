"""Tests for varint encoding and decoding of integer lists."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from trendlake.llm.varints import decode_lists, encode_lists


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    lists=st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1)),
    ascending=st.booleans(),
)
def test_encode_decode_round_trip(lists, ascending):
    values = [value for sublist in lists for value in sublist]
    sizes = list(map(len, lists))
    encoded = encode_lists(
        np.array(values, np.uint64), np.array(sizes, np.int64), ascending
    )
    assert [array.tolist() for array in decode_lists(encoded, ascending)] == [
        values,
        sizes,
    ]
