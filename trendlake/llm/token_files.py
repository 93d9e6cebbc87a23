"""Write and read a corpus as bit-packed token files on the executors.

A folder holds shards in the `token_shard` format and a Parquet `manifest` that defines their order. Each task attempt
uses unique shard names, and only shards listed in the manifest are read, so failed or retried tasks are safe. The
folder must be on a file system accessible to both Spark and PyArrow: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.frames import select_id_and_text
from trendlake.llm.token_shard import ShardReader, ShardWriter
from trendlake.llm.tokenizing import Vocabulary, ids_to_binary
from trendlake.llm.workers import Batches, slice_by_size, map_batches
from trendlake.operators.running import earlier, with_running_aggregates
from trendlake.sources import files
from trendlake.sources.scratch import materialize

_MANIFEST_SCHEMA = "file string, bits long, n_docs long, n_tokens long"
_READ_TOKENS = 2**21
# Partitioning on a text prefix preserves sort order and splits skewed ids (e.g. null) while keeping range bounds small.
_BOUND_CHARS = 128


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to a PyArrow-compatible URI."""
    file_system, location = files.resolve_path(spark, folder)
    scheme, _, rest = (
        file_system.makeQualified(location).toUri().toASCIIString().partition(":")
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def _write_shards(
    vocabulary: Vocabulary, uri: str, shard_tokens: int, batches: Batches
) -> Batches:
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    bits = max(vocabulary.max_id.bit_length(), 1)
    token_batches = vocabulary.tokenize(batches)
    for first_batch in token_batches:
        name = f"tokens-{uuid.uuid4().hex}.bin"
        with file_system.open_output_stream(f"{folder}/{name}") as stream:
            shard = ShardWriter(stream, bits)
            shard.add(first_batch)
            while shard.n_tokens < shard_tokens and (
                next_batch := next(token_batches, None)
            ):
                shard.add(next_batch)
            shard.finish()
        yield pa.record_batch(
            {
                "file": [name],
                "bits": [bits],
                "n_docs": [shard.n_docs],
                "n_tokens": [shard.n_tokens],
            }
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary_path: str,
    end_id: int,
    shard_tokens: int = 2**27,
) -> None:
    """Tokenize documents and write their token ids to a new folder, in ascending `doc_id` order.

    A null or empty text is stored as just `end_id`. Documents are never split across shards, regardless of length. Null
    `doc_id` values sort first, ties are ordered by text, and duplicate rows are preserved. Empty input produces an
    empty manifest. Other columns are ignored.

    Args:
        vocabulary_path: Path to a `tokenizers` file. The maximum token id, including `end_id`, sets the bit width.
        end_id: End-of-document token id, appended to every document.
        shard_tokens: A shard is closed once it has at least this many tokens.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    vocabulary = Vocabulary.load(spark, vocabulary_path, end_id)
    partitioned = select_id_and_text(docs).repartitionByRange(
        "doc_id", F.substring("text", 1, _BOUND_CHARS)
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "text")
    shard_metadata = map_batches(
        ordered,
        partial(_write_shards, vocabulary, _to_arrow_uri(spark, folder), shard_tokens),
        _MANIFEST_SCHEMA,
    )
    shards = materialize(
        shard_metadata.withColumn("place", F.monotonically_increasing_id())
    )
    manifest = with_running_aggregates(
        shards, [], ["place"], start=earlier(F.sum, "n_tokens")
    )
    files.write_parquet(
        manifest.drop("place").fillna({"start": 0}), f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: `file`, `bits` per id, `n_docs`, `n_tokens` and `start` (its global token offset)."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def _read_shards(uri: str, batches: Batches) -> Batches:
    file_system, folder = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{folder}/{entry['file']}") as file:
            shard = ShardReader(file)
            token_counts = np.diff(shard.token_offsets)
            for doc_slice in slice_by_size(token_counts, _READ_TOKENS):
                offsets = shard.token_offsets[doc_slice.start : doc_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": token_counts[doc_slice],
                        "ids": ids_to_binary(
                            shard.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    Returns:
        `doc_id`, `start` (the document's global token offset), `n_tokens`, and the `ids` as little-endian unsigned
        32-bit integers.
    """
    manifest = read_manifest(spark, folder).select("file", "start")
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        partitioned, partial(_read_shards, _to_arrow_uri(spark, folder)), schema
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> np.ndarray:
    """Read the token ids at global offsets `[start, stop)` on the driver. Only overlapping blocks are read."""
    file_system, path = FileSystem.from_uri(_to_arrow_uri(spark, folder))
    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    chunks = [np.empty(0, np.uint32)]
    for entry in (
        read_manifest(spark, folder).filter(overlaps).orderBy("start").collect()
    ):
        with file_system.open_input_file(f"{path}/{entry.file}") as file:
            chunks.append(
                ShardReader(file).read(start - entry.start, stop - entry.start)
            )
    return np.concatenate(chunks)
