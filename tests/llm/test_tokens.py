"""Tests for tokenization, sequence packing and token files. Corrupted files are synthetic."""

import json
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import make_df
from tests.comparing import assert_rows, collect_records, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from trendlake.llm import tokenizing
from trendlake.llm.packing import pack_documents
from trendlake.llm.runs import (
    packed_sequences,
    read_table,
    stored_tokens,
    get_vocabulary_path,
)
from trendlake.llm.token_files import (
    read_manifest,
    read_token_files,
    read_token_range,
    write_token_files,
)
from trendlake.llm.token_shard import BLOCK_TOKENS, pack_bits, unpack_bits

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
_TEXT_FRAGMENTS = [
    *"aZé1'.,!;<| \n\t\r\x85\xa0Σ動🎉",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "\N{COMBINING ACUTE ACCENT}",
]


@cache
def library(name):
    return Tokenizer.from_file(get_vocabulary_path(name))


@cache
def caching(name):
    return tokenizing.CachingTokenizer(library(name).to_str())


def reference_token_ids(name, text, *end_ids):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, *end_ids]


def encode_to_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def reference_chunks(doc_id, ids, max_length):
    start = 0
    while start < len(ids):
        length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
        yield doc_id, start, length, len(ids), as_bytes(ids[start : start + length])
        start += length


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_caching_tokenizer_matches_reference_token_ids(name, texts):
    assert caching(name).wordwise
    assert encode_to_lists(caching(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 1000)
    for text in (generate_text(1, 200), generate_text(2, 5), generate_text(1, 300)):
        assert encode_to_lists(caching(BYTES), [text]) == [
            reference_token_ids(BYTES, text)
        ]


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(library(BYTES).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two.\nthree"
    config_json = json.dumps(config)
    assert encode_to_lists(tokenizing.CachingTokenizer(config_json), [text]) == [
        Tokenizer.from_str(config_json).encode(text).ids
    ]


def test_edge_case_rows_are_packed_into_length_bucketed_batches(spark):
    packed_df = pack_documents(
        make_edge_case_documents_df(spark).repartition(3),
        get_vocabulary_path(WORDS),
        2,
        64,
        batch_tokens=128,
    )
    expected = [
        chunk
        for doc_id, text, _ in EDGE_CASE_ROWS
        for chunk in reference_chunks(doc_id, reference_token_ids(WORDS, text, 2), 64)
    ]
    assert_rows(packed_df.drop("sequence_id", "batch_id"), expected)

    sequences = collect_records(packed_df.orderBy("sequence_id"))
    assert [row["sequence_id"] for row in sequences] == list(range(len(expected)))
    batches = list(
        Counter((row["batch_id"], row["length"]) for row in sequences).items()
    )
    assert [batch_id for (batch_id, _), _ in batches] == list(range(len(batches)))
    for ((_, length), count), ((_, next_length), _) in pairwise(batches):
        assert (
            length * count == 128
            if length == next_length
            else length > next_length and length * count <= 128
        )


def test_packing_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert (
        collect_rows(
            pack_documents(make_documents_df(spark, []), get_vocabulary_path(WORDS), 2)
        )
        == []
    )
    with pytest.raises(ValueError, match="powers of two"):
        pack_documents(
            make_documents_df(spark, []), get_vocabulary_path(WORDS), 2, max_length=1000
        )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_uses_exact_width_and_round_trips(bits):
    for count in (1, 63, 64, 65, 333):
        ids = np.random.default_rng(count).integers(0, 2**bits, count, np.uint32)
        packed = pack_bits(ids, bits)
        expected_bitstream = sum(
            value << bits * index for index, value in enumerate(ids.tolist())
        )
        assert packed == expected_bitstream.to_bytes((count * bits + 7) // 8, "little")
        assert unpack_bits(packed, bits, count).tolist() == ids.tolist()


@pytest.mark.parametrize(("end_id", "bits"), [(0, 16), (70_000, 17)])
def test_edge_case_rows_round_trip_through_token_files(
    spark, tmp_path, settings, end_id, bits
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    output_dir = str(tmp_path / "token files é")
    write_token_files(
        make_edge_case_documents_df(spark),
        output_dir,
        get_vocabulary_path(BYTES),
        end_id,
        shard_tokens=100,
    )
    sorted_rows = sorted(
        EDGE_CASE_ROWS,
        key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode()),
    )
    ids_per_doc = [
        reference_token_ids(BYTES, text, end_id) for _, text, _ in sorted_rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), as_bytes(ids))
        for row, start, ids in zip(sorted_rows, offsets, ids_per_doc)
    ]
    assert_rows(read_token_files(spark, output_dir), expected)

    shards = collect_records(read_manifest(spark, output_dir))
    assert len(shards) > 3 and {shard["bits"] for shard in shards} == {bits}
    token_stream = [token for ids in ids_per_doc for token in ids]
    for start, stop in (
        (0, 700),
        (BLOCK_TOKENS, BLOCK_TOKENS + 900),
        (len(token_stream) - 400, len(token_stream) + 5),
        (9, 9),
    ):
        assert (
            read_token_range(spark, output_dir, start, stop).tolist()
            == token_stream[start:stop]
        )


def test_rows_with_null_doc_ids_are_range_partitioned_by_text(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [f"{generate_text(seed % 30, 40)} {seed}" for seed in range(90)]
    docs_df = make_df(spark, [(None, text, "web") for text in texts], DOCUMENTS_SCHEMA)
    write_token_files(docs_df, str(tmp_path), get_vocabulary_path(BYTES), 0)
    assert (
        max(
            shard["n_docs"]
            for shard in collect_records(read_manifest(spark, str(tmp_path)))
        )
        < 45
    )
    token_stream = [
        token for text in sorted(texts) for token in reference_token_ids(BYTES, text, 0)
    ]
    assert (
        read_token_range(spark, str(tmp_path), 0, len(token_stream)).tolist()
        == token_stream
    )


def test_orphan_files_are_ignored_and_corruption_is_detected(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, ["some text"]),
        str(tmp_path),
        get_vocabulary_path(BYTES),
        0,
    )
    (shard,) = tmp_path.glob("*.bin")
    (tmp_path / "tokens-of-a-lost-task.bin").write_bytes(shard.read_bytes())
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), get_vocabulary_path(BYTES), 0
        )
    for content, expected_error in (
        (b"\xff" + shard.read_bytes()[1:], "damaged"),
        (shard.read_bytes()[:-1], "complete"),
    ):
        shard.write_bytes(content)
        with pytest.raises(ValueError, match=expected_error):
            read_token_range(spark, str(tmp_path), 0, 1)


def test_empty_table_produces_no_shards(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), get_vocabulary_path(BYTES), 0
    )
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []


def test_stored_tokens_and_packed_sequences_match_reference_on_sample(spark, data_dir):
    sample_dir = f"{data_dir}/sf0.001"
    docs = sorted(collect_rows(read_table(spark, sample_dir).select("doc_id", "text")))
    ids_per_doc = [reference_token_ids(BYTES, text, 0) for _, text in docs]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc[0], start, len(ids), zlib.crc32(as_bytes(ids)))
        for doc, start, ids in zip(docs, offsets, ids_per_doc)
    ]
    assert_rows(stored_tokens(spark, sample_dir), expected)

    chunks = (
        chunk
        for doc_id, text in docs
        for chunk in reference_chunks(doc_id, reference_token_ids(WORDS, text, 2), 4096)
    )
    packed_df = packed_sequences(spark, sample_dir).select(
        "doc_id", "start", "length", "doc_tokens", "ids_crc32", "offset"
    )
    assert_rows(
        packed_df, [(*chunk[:-1], zlib.crc32(chunk[-1]), 0) for chunk in chunks]
    )
