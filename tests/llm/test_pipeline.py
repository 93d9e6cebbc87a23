"""End-to-end tests for the pipeline from raw documents to training sequences."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import make_df
from tests.comparing import collect_records, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from trendlake.sources.scratch import materialize, shared_folder


def test_each_stage_processes_previous_stage_output(spark):
    banner = "Subscribe to the newsletter today"
    rows = [
        *(
            (10 + seed, f"{banner}\n{generate_text(10 + seed, 200, 50)}", "web")
            for seed in range(6)
        ),
        (20, "buy now $$$ " * 30, "web"),
        # The words of document 11 with different line breaks: missed by line deduplication, but caught by SimHash.
        (21, generate_text(11, 200, 13), "web"),
        (22, generate_text(12, 200, 50), "web"),
        *(row for row in EDGE_CASE_ROWS if row[0] != 5),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs.append(collect_records(docs))
    filtered, line_deduped, doc_deduped, mixed, packed = stage_outputs

    def get_doc_ids(records):
        return {row["doc_id"] for row in records}

    def count_words(records):
        return sum(len(row["text"].split()) for row in records)

    assert (
        get_doc_ids(filtered)
        == get_doc_ids(line_deduped)
        == {*range(10, 16), 21, 22, None, -7, 2**62}
    )
    assert [row["doc_id"] for row in line_deduped if banner in row["text"]] == [10]
    assert get_doc_ids(line_deduped) - get_doc_ids(doc_deduped) == {21, 22}
    assert (
        abs(count_words(mixed) - count_words(doc_deduped)) <= 2
        and sum(row["doc_id"] == -7 for row in mixed) == 3
    )
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped + mixed)
    assert sum(row["start"] == 0 for row in packed) == len(mixed) and get_doc_ids(
        packed
    ) == get_doc_ids(mixed)


def test_run_leaves_only_final_result_in_scratch_dir(spark, tmp_path):
    make_documents_df(
        spark, [generate_text(1, 50), generate_text(1, 50), generate_text(2, 50)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    existing_paths = set(scratch_dir.glob("*/rows"))
    sequences_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(scratch_dir.glob("*/rows")) - existing_paths) == 1
    assert {row["doc_id"] for row in collect_records(sequences_df)} == {0, 2}
    assert spark.read.parquet(str(tmp_path / "documents.parquet")).count() == 3


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    sequences_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids" in sequences_df.columns and collect_rows(sequences_df) == []
