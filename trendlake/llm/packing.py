"""Split documents into training sequences whose lengths are powers of two.

A document of 4096 + 512 + 8 tokens yields three sequences. Sequences of equal length form a bucket and are batched
together, so no padding is needed and attention never crosses documents. See Pouransari et al., "Dataset Decomposition:
Faster LLM Training with Variable Sequence Length Curriculum", 2024.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.frames import select_id_and_text
from trendlake.llm.tokenizing import Vocabulary, ids_to_binary
from trendlake.llm.workers import Batches, map_batches
from trendlake.operators.joins import broadcast_if_small
from trendlake.operators.running import earlier, with_running_aggregates
from trendlake.sources.scratch import materialize

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, rank long"
)
_TASKS_PER_BLOCK = 4096


def decompose_into_powers_of_two(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each size into powers of two up to `max_length`, longest first. Return parent indices and chunk lengths."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // powers
    counts[:, 1:] %= 2
    parent_indices = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))
    return parent_indices, np.repeat(np.tile(powers, len(sizes)), counts.ravel())


def _tokenize_and_chunk(
    vocabulary: Vocabulary, max_length: int, batches: Batches
) -> Batches:
    """Yield the token chunks of a task's documents, each with its `rank` among the task's chunks of the same length."""
    chunk_counts = dict.fromkeys(
        (1 << exponent for exponent in range(max_length.bit_length())), 0
    )
    for doc_ids, token_ids, offsets in vocabulary.tokenize(batches):
        sizes = np.diff(offsets)
        doc_indices, lengths = decompose_into_powers_of_two(sizes, max_length)
        bounds = np.append(0, np.cumsum(lengths))
        ranks = np.empty_like(lengths)
        for length in chunk_counts:
            chunk_indices = np.flatnonzero(lengths == length)
            ranks[chunk_indices] = chunk_counts[length] + np.arange(len(chunk_indices))
            chunk_counts[length] += len(chunk_indices)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": bounds[:-1] - offsets[doc_indices],
                "length": lengths,
                "doc_tokens": sizes[doc_indices],
                "ids": ids_to_binary(token_ids, bounds),
                "rank": ranks,
            }
        )


def _compute_bucket_offsets(chunks: DataFrame, batch_tokens: int) -> DataFrame:
    """For each `length` and `task`, return its bucket offset (`before`) and the bucket's first sequence and batch."""
    counts = materialize(
        chunks.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    )
    longer_buckets = Window.orderBy(F.desc("length")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    batches = F.call_function(
        "div",
        F.col("pieces") * F.col("length") + (batch_tokens - 1),
        F.lit(batch_tokens),
    )
    # The unpartitioned window sees only one row per power of two.
    buckets = (
        counts.groupBy("length")
        .agg(F.sum("pieces").alias("pieces"))
        .select(
            "length",
            F.coalesce(F.sum("pieces").over(longer_buckets), F.lit(0)).alias(
                "first_sequence"
            ),
            F.coalesce(F.sum(batches).over(longer_buckets), F.lit(0)).alias(
                "first_batch"
            ),
        )
    )
    block = F.floor(F.col("task") / _TASKS_PER_BLOCK)
    task_offsets = with_running_aggregates(
        counts, ["length"], ["task"], block, before=earlier(F.sum, "pieces")
    )
    return materialize(
        task_offsets.fillna({"before": 0}).join(F.broadcast(buckets), "length")
    )


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    max_length: int = 4096,
    batch_tokens: int = 2**19,
) -> DataFrame:
    """Tokenize documents and split them into sequences, with every token in exactly one sequence.

    Only per-task counts are shuffled to number the sequences; the tokens stay in their partitions.

    A null or empty text yields one sequence containing `end_id`. A long text yields as many `max_length` sequences as
    fit, followed by shorter ones. Duplicate rows, such as the epochs of a mixture, are each packed in full, and null
    ids are preserved. Sequences retain their input order within a bucket. Other columns are ignored.

    Args:
        vocabulary_path: Path to a tokenizer file for the `tokenizers` library.
        end_id: Token id appended to every document.
        max_length, batch_tokens: Powers of two. Every batch except a bucket's last has exactly `batch_tokens` tokens.

    Returns:
        One row per sequence: `doc_id`, its `start` and `length` within the document's `doc_tokens`, the token `ids` as
        little-endian unsigned 32-bit integers, `sequence_id` and `batch_id`. The last two are consecutive from 0,
        ordered from the longest bucket to the shortest.
    """
    if (
        not 0 < max_length <= batch_tokens
        or max_length.bit_count() != 1
        or batch_tokens.bit_count() != 1
    ):
        raise ValueError(
            "max_length and batch_tokens must be powers of two, and a batch must hold a sequence"
        )
    vocabulary = Vocabulary.load(docs.sparkSession, vocabulary_path, end_id)
    tokenized = map_batches(
        select_id_and_text(docs),
        partial(_tokenize_and_chunk, vocabulary, max_length),
        _CHUNK_SCHEMA,
    )
    # Materialize so that texts are tokenized once and a task retry cannot change ranks that were already counted.
    chunks = materialize(tokenized.withColumn("task", F.spark_partition_id()))
    with_offsets = chunks.join(
        broadcast_if_small(_compute_bucket_offsets(chunks, batch_tokens)),
        ["length", "task"],
    )
    position = F.col("before") + F.col("rank")
    return with_offsets.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        (F.col("first_sequence") + position).alias("sequence_id"),
        (
            F.col("first_batch")
            + F.call_function("div", position * F.col("length"), F.lit(batch_tokens))
        ).alias("batch_id"),
    )
