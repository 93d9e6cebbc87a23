"""Path-based Parquet tables.

A `Table` is a plain folder of Parquet files with optional Hive-style partitioning. It contains only the current rows,
so any Parquet reader can read it. Writes are committed through `staging`. Concurrent appends are safe, but only one
job may replace rows at a time, and a reader that starts during a swap may see a partial commit. Use `DeltaTable` when
stronger isolation is required.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.times import utc_date
from trendlake.operators.joins import find_unmatched_rows
from trendlake.session import default_settings
from trendlake.sources import files, staging
from trendlake.sources.staging import WriteId

_log = logging.getLogger(__name__)

# Prevents a lagging stream from processing its entire backlog in one micro-batch.
DEFAULT_BATCH_BYTES = 256 * 2**30
# By default, a stream skips new files that are over a week older than the latest one, such as restored archives.
_UNLIMITED_FILE_AGE = "1000000d"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_KEY = "rewritten_file"
# One open writer per partition avoids buffering and sorting rows. Tasks fall back to sorting above this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class PartitionLayout(NamedTuple):
    """A partition column `name` derived from the `source` column, by date or by hashing into `buckets` buckets."""

    name: str
    source: str
    buckets: int | None = None

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return (
            F.pmod(F.xxhash64(self.source), self.buckets)
            if self.buckets
            else utc_date(self.source)
        )


def partition_by_date(source_column: str, name: str = "date") -> PartitionLayout:
    """Return a layout that partitions by the date of a timestamp column."""
    return PartitionLayout(name, source_column)


def partition_by_bucket(source_column: str, num_buckets: int) -> PartitionLayout:
    """Return a layout that hash-partitions by a column. The partition column name includes the bucket count."""
    return PartitionLayout(f"bucket_of_{num_buckets}", source_column, num_buckets)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a placeholder for a table that does not exist yet. The optimizer prunes it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Table:
    """A Parquet table. `path` may also be a single file or an externally written folder, whose layout is preserved."""

    spark: SparkSession
    path: str
    layout: PartitionLayout | None = None

    def exists(self) -> bool:
        """Check whether the table has been written to. Raises if the file system is unreachable."""
        return self._partition_columns() is not None

    def read(
        self, schema: str | None = None, partitions: Column | None = None
    ) -> DataFrame:
        """Read the table's current rows.

        Args:
            schema: If omitted, the schemas of all files are merged and columns added later are null in older rows.
                An explicit schema avoids reading every file's footer.
            partitions: A predicate on the `layout` column, used for partition pruning. It is ignored if the table
                is partitioned differently, so it is not a substitute for a row filter.
        """
        partition_columns = self._partition_columns()
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        df = reader.option("recursiveFileLookup", not partition_columns).parquet(
            self.path
        )
        if self.layout and self.layout.name in (partition_columns or ()):
            df = (df if partitions is None else df.filter(partitions)).drop(
                self.layout.name
            )
        return (
            df.select(*StructType.fromDDL(schema).names)
            if schema and partition_columns
            else df
        )

    def stream(
        self, schema: str, batch_bytes: int | None = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Stream the current rows, followed by every newly added file regardless of its age.

        `delete` preserves file names, so it does not cause rows to be reprocessed. `overwrite` creates new files.
        """
        partition_columns = self._partition_columns()
        columns = StructType.fromDDL(schema).names
        if partition_columns is None:
            _log.warning("Streaming from %s, which holds nothing yet", self.path)
        # Spark needs a glob pattern to stream from a single file or a folder that does not exist yet.
        path = self.path.rstrip("/")
        source_path = (
            path if files.is_folder(self.spark, path) else f"{path[:-1]}[{path[-1]}]"
        )
        options = {
            "maxFileAge": _UNLIMITED_FILE_AGE,
            # Skip partition discovery unless a partition column is requested, so partition folders can appear later.
            "recursiveFileLookup": not set(partition_columns or ()) & set(columns),
            **({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}),
        }
        return (
            self.spark.readStream.schema(schema)
            .options(**options)
            .parquet(source_path)
            .select(*columns)
        )

    def append(
        self, df: DataFrame, *once: WriteId | None, partition_by: Sequence[str] = ()
    ) -> bool:
        """Append rows, allowing new columns. Return False if a write ID in `once` was already committed.

        Args:
            partition_by: Partition columns for a new table. An existing table keeps its partitioning.
        """
        existing_partition_columns = self._partition_columns()
        partition_columns = (
            self._folders(partition_by)
            if existing_partition_columns is None
            else existing_partition_columns
        )
        with default_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            return self._write(df, partition_columns, [], once)

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        once: WriteId | None = None,
    ) -> bool:
        """Overwrite the table's data and schema. `df` may be derived from this table."""
        replaced_files = (
            files.list_partitioned_files(self.spark, self.path) if self.exists() else []
        )
        return self._write(df, self._folders(partition_by), replaced_files, [once])

    def replace_partitions(
        self, df: DataFrame, values: Collection[str | None], once: WriteId | None = None
    ) -> bool:
        """Overwrite the `layout` partitions listed in `values` with `df`, leaving other partitions unchanged."""
        partition_column = self.layout.name
        if self._partition_columns() not in (None, [partition_column]):
            raise ValueError(f"{self.path} is not laid out by {partition_column}")
        existing_names = set(files.list_visible_names(self.spark, self.path))
        folders = existing_names & {
            f"{partition_column}={_NULL_PARTITION if value is None else value}"
            for value in values
        }
        replaced_files = [
            f"{folder}/{file}"
            for folder in folders
            for file in files.list_visible_names(self.spark, f"{self.path}/{folder}")
        ]
        # Unlike a repartition, a rebalance splits skewed partitions across multiple tasks.
        return self._write(
            df.withColumn(partition_column, self.layout.value()).hint(
                "rebalance", partition_column
            ),
            [partition_column],
            replaced_files,
            [once],
        )

    def delete(self, condition: Column, among: DataFrame | None = None) -> None:
        """Delete the rows matching a condition. Only the affected files are rewritten, under their original names.

        Args:
            among: A snapshot from an earlier `read`. Files outside it, such as those added since, are not modified.
        """
        among = self.read() if among is None else among
        files_by_hash = self._files_of(among.filter(condition))
        if not files_by_hash:
            return
        partition_columns = self._partition_columns()
        reader = self.spark.read.schema(among.schema).options(
            **({"basePath": self.path} if partition_columns else {})
        )
        df = reader.parquet(*(f"{self.path}/{name}" for name in files_by_hash.values()))
        keyed_df = df.withColumn(_FILE_KEY, F.md5("_metadata.file_path"))
        remaining_df = keyed_df.filter(~condition.eqNullSafe(True)).drop(
            *partition_columns
        )
        staging_path = staging.new_staging_folder(self.spark, self.path)
        files.write_parquet(
            remaining_df.repartition(len(files_by_hash), _FILE_KEY),
            staging_path,
            [_FILE_KEY],
            maxRecordsPerFile="0",
        )

        staged_files = files.list_partitioned_files(self.spark, staging_path)
        added_files = {
            file: files_by_hash[file.partition("/")[0].removeprefix(f"{_FILE_KEY}=")]
            for file in staged_files
        }
        if not added_files and len(files_by_hash) == len(among.inputFiles()):
            added_files = {
                self._stage_schema(remaining_df.drop(_FILE_KEY), staging_path): min(
                    files_by_hash.values()
                )
            }
        staging.swap_in(
            self.spark,
            self.path,
            staging_path,
            added_files,
            list(files_by_hash.values()),
        )

    def create_if_absent(self, df: DataFrame) -> bool:
        """Create the table from `df`. Return False without writing if it already exists."""
        return not self.exists() and self.append(df)

    def insert_unmatched(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not in the table. As in SQL, null keys never match."""
        self.append(
            find_unmatched_rows(df, self.read(df.select(*keys).schema.toDDL()), keys)
        )

    def last_sequence(self, writer: str) -> int:
        """Return a writer's last committed sequence number, or -1 if there is none."""
        staging.finish_swaps(self.spark, self.path)
        return staging.last_sequence(self.spark, self.path, writer)

    def retired_folders(self) -> list[str]:
        """List the archive folders of replaced files. No job reads or deletes them; remove them to reclaim storage."""
        folder = staging.retired_folder(self.path)
        return [
            f"{folder}/{name}" for name in files.list_visible_names(self.spark, folder)
        ]

    def _partition_columns(self) -> list[str] | None:
        """Infer the partition columns from folder names. Return None if the table has no files."""
        staging.finish_swaps(self.spark, self.path)
        path_parts = files.find_first_file(self.spark, self.path)
        return (
            None
            if path_parts is None
            else [
                folder.partition("=")[0] for folder in path_parts[:-1] if "=" in folder
            ]
        )

    def _files_of(self, df: DataFrame) -> dict[str, str]:
        """Return the table-relative source file paths of the rows in `df`, keyed by the MD5 of each full path."""
        source_files = (
            df.select("_metadata.file_path")
            .distinct()
            .select(F.md5("file_path"), "file_path")
            .collect()
        )
        if source_files and not files.is_folder(self.spark, self.path):
            raise ValueError(f"{self.path} is a single file, which can only be read")
        file_system, hadoop_path = files.resolve_path(self.spark, self.path)
        root = file_system.makeQualified(hadoop_path).toUri().getPath()
        return {
            path_hash: unquote(urlparse(uri).path).removeprefix(f"{root}/")
            for path_hash, uri in source_files
        }

    def _folders(self, partition_by: Sequence[str]) -> Sequence[str]:
        return partition_by or ([self.layout.name] if self.layout else [])

    def _stage_schema(self, df: DataFrame, staging_path: str) -> str:
        """Stage an empty Parquet file to preserve the schema in case the table has no other files."""
        files.write_parquet(df.limit(0), f"{staging_path}/schema")
        return f"schema/{files.list_visible_names(self.spark, f'{staging_path}/schema')[0]}"

    def _write(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        replaced_files: Sequence[str],
        once: Sequence[WriteId | None],
    ) -> bool:
        write_ids = [write_id for write_id in once if write_id]
        if any(
            write_id.sequence
            <= staging.last_sequence(self.spark, self.path, write_id.writer)
            for write_id in write_ids
        ):
            return False
        for name in [name for name in partition_by if name not in df.columns]:
            is_derived = (
                self.layout
                and name == self.layout.name
                and self.layout.source in df.columns
            )
            df = df.withColumn(
                name, self.layout.value() if is_derived else F.lit(None).cast("string")
            )

        staging_path = staging.new_staging_folder(self.spark, self.path)
        files.write_parquet(df, staging_path, partition_by)
        added_files = {
            name: staging.committed_file_name(name)
            for name in files.list_partitioned_files(self.spark, staging_path)
        }
        if not added_files and (replaced_files or not self.exists()):
            schema_file = self._stage_schema(df.drop(*partition_by), staging_path)
            partition_path = "".join(
                f"{name}={_NULL_PARTITION}/" for name in partition_by
            )
            added_files = {
                schema_file: staging.committed_file_name(
                    schema_file.replace("schema/", partition_path)
                )
            }
        staging.swap_in(
            self.spark, self.path, staging_path, added_files, replaced_files, write_ids
        )
        return True
