"""Tests for table storage and scratch space."""

import os
import time
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.failing import (
    SimulatedInterruption,
    as_another_process,
    interrupted_before_move,
)
from trendlake import Lake, Table
from trendlake.session import default_settings
from trendlake.sources import files
from trendlake.sources.delta import DeltaTable
from trendlake.sources.live import LiveTable
from trendlake.sources.scratch import materialize, materialized, shared_folder, stepwise
from trendlake.sources.staging import WriteId
from trendlake.sources.tables import partition_by_bucket
from trendlake.streaming.sinks import append_stream

KEY_VALUE_SCHEMA = "key STRING, value INT"


@pytest.fixture(params=[Table, DeltaTable])
def table(request, spark, tmp_path):
    if request.param is DeltaTable and "delta" not in spark.conf.get(
        "spark.sql.extensions", ""
    ):
        pytest.skip("the Delta connector is not among Spark's jars")
    return request.param(spark, str(tmp_path / "table"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, KEY_VALUE_SCHEMA)


def test_create_if_absent_skips_existing_table(table, pairs):
    assert not table.exists()
    assert table.create_if_absent(pairs(("a", 1)))
    assert not table.create_if_absent(pairs(("b", 2)))
    assert_rows(table.read(), [("a", 1)])


def test_new_columns_are_null_for_existing_rows(table, pairs):
    table.append(pairs(("a", 1)).drop("value"))
    table.append(pairs(("b", 2)))
    assert_rows(table.read(), [("a", None), ("b", 2)])


def test_append_with_write_id_is_idempotent_across_overwrites(table, pairs):
    table.append(pairs(("a", 1)), WriteId("some/writer", 1))
    table.overwrite(table.read())
    table.append(pairs(("a", 1)), WriteId("some/writer", 1))
    table.append(pairs(("b", 2)), WriteId("some/writer", 11))
    table.append(pairs(("c", 3)), WriteId("writer", 1))
    assert_rows(table.read(), [("a", 1), ("b", 2), ("c", 3)])


def test_self_overwrite_can_change_schema(table, pairs):
    table.append(pairs(("a", 1), ("b", 2)))
    table.overwrite(table.read().select(F.sum("value").alias("total")))
    assert table.read().columns == ["total"]
    assert_rows(table.read(), [(3,)])


@pytest.mark.parametrize("write", ["append", "overwrite"])
def test_failed_write_leaves_table_unchanged(spark, table, pairs, write):
    table.append(pairs(("a", 1)))
    failing_col = F.when(F.col("id") == 7, F.raise_error("lost")).otherwise(1)
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        getattr(table, write)(
            spark.range(8).select(F.lit("b").alias("key"), failing_col.alias("value"))
        )
    assert_rows(table.read(), [("a", 1)])


@pytest.fixture
def streamed(lake):
    """Return a function that resumes streaming a table from its checkpoint and returns all rows in the sink."""

    def resume_stream(table, name="copy"):
        append_stream(
            table.stream(KEY_VALUE_SCHEMA),
            lake.table("copies", name),
            lake.checkpoint(name),
        ).awaitTermination()
        return lake.table("copies", name).read()

    return resume_stream


@pytest.mark.parametrize("partition_by", [[], ["value"], ["day"]])
def test_externally_created_table_is_consistent_across_readers(
    spark, lake, pairs, streamed, partition_by
):
    table = lake.silver
    external_df = (
        pairs(("a", 1), ("b", 1), ("c", 2))
        .withColumn("day", F.lit("mon day"))
        .coalesce(1)
    )
    external_df.write.parquet(table.path, partitionBy=partition_by)
    streamed(table, "old")
    table.append(pairs(("d", 3)))
    table.delete(F.col("key").isin("a", "c"))

    for df in (
        table.read(),
        table.read(KEY_VALUE_SCHEMA),
        spark.read.parquet(table.path),
        streamed(table, "new"),
    ):
        assert_rows(df.select("key", "value"), [("b", 1), ("d", 3)])
    assert_rows(streamed(table, "old"), [("a", 1), ("b", 1), ("c", 2), ("d", 3)])


def test_overwrite_replaces_existing_rows(spark, lake, pairs, streamed):
    lake.silver.append(pairs(("a", 1)))
    lake.silver.overwrite(pairs(("b", 2)), partition_by=["value"])
    lake.silver.append(pairs(("c", 3)))
    for df in (
        lake.silver.read(),
        spark.read.parquet(lake.silver.path),
        streamed(lake.silver),
    ):
        assert_rows(df, [("b", 2), ("c", 3)])


def test_file_with_old_mtime_is_streamed_exactly_once(lake, pairs, streamed):
    lake.silver.append(pairs(("a", 1)))
    streamed(lake.silver)
    files_before = set(Path(lake.silver.path).iterdir())
    lake.silver.append(pairs(("b", 2)))
    for new_file in set(Path(lake.silver.path).iterdir()) - files_before:
        os.utime(new_file, (time.time() - 30 * 86400,) * 2)
    streamed(lake.silver)
    assert_rows(streamed(lake.silver), [("a", 1), ("b", 2)])


def test_overwrite_deletes_only_files_written_by_current_process(lake, pairs):
    with as_another_process():
        lake.silver.append(pairs(("a", 1)))
    original_files = {
        file.name: file.read_bytes()
        for file in Path(lake.silver.path).glob("*.parquet")
    }
    for value in (2, 3, 4):
        lake.silver.overwrite(pairs(("b", value)))
    (retired_dir,) = lake.silver.retired_folders()
    assert {
        file.name: file.read_bytes() for file in Path(retired_dir).glob("*.parquet")
    } == original_files
    assert not Path(retired_dir).is_relative_to(lake.silver.path)


@pytest.mark.parametrize("move", [1, 2, 3])
@pytest.mark.parametrize(
    ("write", "expected"),
    [
        (
            lambda table: table.append(table.read().withColumn("value", F.lit(0))),
            [0, 0, 0, 0, 0, 1, 2, 3],
        ),
        (
            lambda table: table.overwrite(table.read().filter("value > 0").coalesce(1)),
            [1, 2, 3],
        ),
        (lambda table: table.delete(F.col("value") % 2 == 0), [1, 3]),
    ],
)
def test_interrupted_write_is_atomic(spark, lake, write, expected, move):
    with as_another_process():
        lake.silver.append(
            spark.range(4, numPartitions=2).select(
                F.col("id").cast("int").alias("value")
            )
        )
    with interrupted_before_move(move), pytest.raises(SimulatedInterruption):
        write(lake.silver)
    assert_rows(lake.silver.read(), zip(range(4) if move == 1 else expected))


def test_append_rejects_file_sink_directory(lake, pairs):
    Path(lake.silver.path, "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="streaming file sink"):
        lake.silver.append(pairs(("a", 1)))


def test_empty_table_preserves_schema(spark, lake, pairs):
    lake.silver.append(pairs(), partition_by=["value"])
    assert collect_rows(lake.silver.read().select("key")) == []
    lake.bronze.append(
        pairs(("a", 1)).withColumn("processing_time", F.current_timestamp())
    )
    lake.bronze.delete(F.lit(True))
    assert (
        collect_rows(spark.read.parquet(lake.bronze.path).select("key", "value")) == []
    )


def test_exists_raises_on_unreachable_storage(spark):
    with pytest.raises(Py4JJavaError, match="nosuch"):
        Table(spark, "nosuch://bucket/table").exists()


def test_unknown_table_formats_are_rejected(spark):
    with pytest.raises(ValueError, match="csv"):
        Lake(spark, "anywhere", table_format="csv")


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, pairs):
    table_dir = tmp_path / "live"
    live_table = LiveTable(
        Table(spark, str(table_dir), partition_by_bucket("key", 8)), KEY_VALUE_SCHEMA
    )
    assert_rows(live_table.read(), [])
    keys = [None, *"abcdefghijklmnop"]
    live_table.upsert(pairs(*((key, 5) for key in keys)), ["key"], WriteId("writer", 0))
    files_before = set(table_dir.rglob("*.parquet"))
    live_table.upsert(pairs((None, None)), ["key"])
    assert not live_table.upsert(pairs(("a", 9)), ["key"], WriteId("writer", 0))

    assert_rows(
        spark.read.parquet(str(table_dir)).select("key", "value"),
        [(key, key and 5) for key in keys],
    )
    assert (
        len(files_before) > 4
        and len(files_before - set(table_dir.rglob("*.parquet"))) == 1
    )
    with pytest.raises(ValueError, match="bucket_of_9"):
        LiveTable(
            Table(spark, str(table_dir), partition_by_bucket("key", 9)),
            KEY_VALUE_SCHEMA,
        ).upsert(pairs(("a", 1)), ["key"])


def test_delta_insert_unmatched_uses_native_merge(spark, pairs):
    df = pairs(("a", 1))
    with patch.object(type(spark), "sql") as mock_sql:
        DeltaTable(spark, "/lake/silver").insert_unmatched(df, ["key"])
    merge_sql = "MERGE INTO delta.`/lake/silver` AS stored USING {rows} AS new ON stored.`key` = new.`key`"
    mock_sql.assert_called_once_with(
        f"{merge_sql} WHEN NOT MATCHED THEN INSERT *", rows=df
    )
    spark._jsparkSession.sessionState().sqlParser().parsePlan(
        mock_sql.call_args.args[0].format(rows="source")
    )


def test_materialize_writes_to_shared_folder(spark, pairs):
    materialized_df = materialize(pairs(("a", 1)))
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    with materialized(spark, materialized_df) as temp_df:
        assert_rows(temp_df, [("a", 1)])
    assert not any(files.exists(spark, path) for path in temp_df.inputFiles())


def test_stepwise_cleans_up_previous_steps(spark, pairs):
    def input_files_exist(*dfs):
        return [
            all(files.exists(spark, path) for path in df.inputFiles()) for df in dfs
        ]

    input_df = materialize(pairs(("a", 1)))
    with stepwise() as materialize_step:
        first_df = materialize_step(input_df)
        with stepwise() as materialize_inner_step:
            temp_df = materialize(first_df)
            inner_df = materialize_inner_step(temp_df)
        with pytest.raises(PySparkException):
            materialize_step(
                inner_df.select(F.raise_error("stop").cast("int").alias("never"))
            )
        assert input_files_exist(input_df, first_df, temp_df, inner_df) == [
            True,
            True,
            False,
            True,
        ]
        last_df = materialize_step(first_df.union(inner_df))
    assert input_files_exist(input_df, first_df, inner_df, last_df) == [
        True,
        False,
        False,
        True,
    ]
    assert_rows(last_df, [("a", 1)] * 2)


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_context:
        first_context.enter_context(default_settings(spark, {conf_key: "7"}))
        with default_settings(spark, {conf_key: "7"}):
            first_context.close()
            assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key, None) is None


def test_shared_folder_must_be_configured_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
