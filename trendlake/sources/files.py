"""File operations for any file system that Spark can access."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from trendlake.session import SPLIT_BYTES, default_settings, small_splits

# Spark's default, INT96, has no Parquet statistics, which prevents timestamp filters from skipping row groups.
_PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Row groups are not splittable, so their size is the minimum that a downstream task reads.
_PARQUET_OPTIONS = {"parquet.block.size": str(SPLIT_BYTES)}
_HIDDEN = ("_", ".")


def _get_java_class(spark: SparkSession, name: str) -> JavaObject:
    # Looking up a class by its fully qualified name takes one JVM call instead of one per package.
    return getattr(spark._jvm, name)


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """List the names in a directory that are not hidden from Spark. A file lists itself; a missing path returns []."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    entries = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Concatenate the paths in the JVM, because one Py4J call per entry is slow for large directories.
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(entries).mkString("\n")
    )
    names = (entry.rpartition("/")[2] for entry in listing.splitlines())
    return [name for name in names if not name.startswith(_HIDDEN)]


def find_first_file(spark: SparkSession, path: str) -> list[str] | None:
    """Return the relative path components of a visible file under `path`, or None. Stops at the first match."""
    file_system, hadoop_path = resolve_path(spark, path)

    def search(directory: JavaObject) -> list[str] | None:
        entries = file_system.listStatusIterator(directory)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if not name.startswith(_HIDDEN):
                child_parts = search(entry.getPath()) if entry.isDirectory() else []
                if child_parts is not None:
                    return [name, *child_parts]
        return None

    return search(hadoop_path) if file_system.exists(hadoop_path) else None


def list_partitioned_files(spark: SparkSession, path: str) -> list[str]:
    """List entries relative to `path`, recursing into `column=value` partition directories."""
    relative_paths = []
    for name in list_visible_names(spark, path):
        if "=" in name and is_folder(spark, f"{path}/{name}"):
            relative_paths += [
                f"{name}/{child_path}"
                for child_path in list_partitioned_files(spark, f"{path}/{name}")
            ]
        else:
            relative_paths.append(name)
    return relative_paths


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. This is a no-op if `destination` already exists, so it is safe to retry."""
    file_system, destination_path = resolve_path(spark, destination)
    if file_system.exists(destination_path):
        return
    file_system.mkdirs(destination_path.getParent())
    if not file_system.rename(
        resolve_path(spark, source)[1], destination_path
    ) and not file_system.exists(destination_path):
        raise OSError(f"Could not move {source} to {destination}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not already exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write `rows` as Parquet to a path that must not already exist. Input files are read under `small_splits`."""
    with default_settings(rows.sparkSession, _PARQUET_SETTINGS), small_splits(
        rows.sparkSession
    ):
        rows.write.options(**_PARQUET_OPTIONS | options).partitionBy(
            *partition_by
        ).parquet(path)
