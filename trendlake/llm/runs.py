"""Predefined jobs for a corpus folder that contains `documents`, `pages` and `labels` as `<table>.parquet`."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.html_extraction import extract_main_text
from trendlake.llm.licenses import scan_licenses
from trendlake.llm.line_dedup import line_dedup_report
from trendlake.llm.mixing import cyclic_weights, plan_source_mixture
from trendlake.llm.packing import pack_documents
from trendlake.llm.quality_classifier import fit_quality_model, score_quality
from trendlake.llm.quality_rules import BASE_RULES, build_quality_report
from trendlake.llm.simhash import find_simhash_groups
from trendlake.llm.token_files import read_token_files, write_token_files
from trendlake.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses in each document. The `base` columns cover only explicit license mentions."""
    return scan_licenses(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        F.size("matches").cast("long").alias("n_matches"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text metrics, whether it violates a base rule, and whether it passes all prose rules."""
    return build_quality_report(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap(
            "broken_rules", F.lit([rule.name for rule in BASE_RULES])
        ).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's word contribution to a corpus-sized mixture, with round-robin source weights 1, 2, 3."""
    docs = read_table(spark, folder)
    plan = plan_source_mixture(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines, and the removed line count."""
    report = line_dedup_report(read_table(spark, folder))
    return report.select(
        "doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance 4.
    """
    groups = find_simhash_groups(
        read_table(spark, folder), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Split the documents into sequences of up to 4096 tokens, returning a checksum instead of the token ids."""
    return training_sequences(read_table(spark, folder)).drop("ids")


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents with the end-of-word BPE vocabulary. Each chunk is a full sequence, so its `offset` is 0."""
    return pack_documents(
        docs, get_vocabulary_path("word_bpe_49k.json"), end_id=2, max_length=4096
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch_id",
        "ids",
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files in scratch space, then read them back and summarise each document."""
    output_folder = create_scratch_folder(spark)
    write_token_files(
        read_table(spark, folder),
        output_folder,
        get_vocabulary_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_token_files(spark, output_folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_repeated_words")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained without the `held_out` quarter of the documents."""
    docs = read_table(spark, folder)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int")
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_odds",
    )
