"""Five-stage pipeline that turns raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the session, the output of the previous stage, and the corpus directory. All but the last preserve the
schema of the documents table. Each result is materialized as Parquet before the next stage reads it, so losing an
executor only affects the running stage. A stage's materialized input and intermediate tables are deleted when it ends.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake import build_session
from trendlake.llm.line_dedup import drop_repeated_lines
from trendlake.llm.mixing import cyclic_weights, mix_sources
from trendlake.llm.quality_rules import drop_low_quality
from trendlake.llm.runs import SOURCE_WEIGHTS, read_table, training_sequences
from trendlake.llm.simhash import drop_near_duplicates
from trendlake.sources.scratch import stepwise


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if present, after a stage that shortens the text."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a text quality rule, including null and empty documents."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical and near-identical lines. Every row is retained, even if its text becomes empty."""
    return _update_char_count(drop_repeated_lines(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, preserving the word count. Emits one row per document per epoch."""
    return _update_char_count(
        mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into token id sequences with power-of-two lengths."""
    return training_sequences(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory. An empty table produces no sequences."""
    docs = read_table(spark, sf_dir)
    with stepwise() as materialize_step:
        for _, stage in STAGES:
            docs = materialize_step(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument("corpus", help="a folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the sequences, with one subfolder per length"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.partitionBy("length").parquet(
        arguments.output
    )
