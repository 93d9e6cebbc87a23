"""Working space for intermediate tables, in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from trendlake.session import default_settings
from trendlake.sources import files

# Shuffle files are not needed after materialization. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Folders created by `materialize` in the current thread's innermost `stepwise` block.
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="trendlake-")).as_uri()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_temp_folder()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    path = f"{shared_folder(spark)}/trendlake-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = files.resolve_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _write_and_read(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        files.write_parquet(rows, f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage and tolerates executor loss. It also gives the planner accurate size statistics, so
    the result is broadcast in joins if and only if it is below the session's broadcast threshold.
    """
    folder = create_scratch_folder(rows.sparkSession)
    _step_folders.get([]).append(folder)
    return _write_and_read(rows.sparkSession, rows, folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it along with aggregate metrics over all of its rows."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict(),
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy, read through `spark`, and delete it on exit. Intended for long-running jobs."""
    folder = create_scratch_folder(spark)
    try:
        yield _write_and_read(spark, rows, folder)
    finally:
        _remove_scratch_folder(spark, folder)


@contextmanager
def stepwise() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `materialize` that keeps scratch usage bounded in iterative or multi-stage jobs.

    Each call writes its result, then deletes everything materialized earlier in the block, including by nested
    calls. The final result is retained after the block exits, as is anything materialized before the block.
    """
    folders = []

    def materialize_step(rows: DataFrame) -> DataFrame:
        materialized_df = materialize(rows)
        while len(folders) > 1:
            _remove_scratch_folder(rows.sparkSession, folders.pop(0))
        return materialized_df

    token = _step_folders.set(folders)
    try:
        yield materialize_step
    finally:
        _step_folders.reset(token)
        _step_folders.get([]).extend(folders)
