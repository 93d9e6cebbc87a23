"""Crash-safe commit protocol that swaps staged files into a table without data loss or duplicates.

Spark writes the files to a hidden staging folder. A single rename marks that folder as ready and is the commit point.
The replaced files are then moved out and the new files moved in. An interrupted swap is completed by the next job that
opens the table. Like streaming checkpoints, this requires a file system with atomic renames.

Replaced files are deleted only if the current process wrote them. All others are archived in `retired_folder`, next to
the table, until the table's owner removes them.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from trendlake.sources import files

# File name prefix that identifies the data files written by this process.
_OWN_PREFIX = f"part-{uuid.uuid4().hex[:16]}-"


class WriteId(NamedTuple):
    """Idempotency key for a write: a writer ID and a monotonically increasing sequence number."""

    writer: str
    sequence: int


def retired_folder(table: str) -> str:
    """Return the archive path for files removed from a table."""
    parent, separator, name = table.rstrip("/").rpartition("/")
    return f"{parent}{separator}_retired/{name}"


def new_staging_folder(spark: SparkSession, table: str) -> str:
    """Return a unique staging path that is hidden from the table's readers."""
    if files.exists(spark, f"{table}/_spark_metadata"):
        raise ValueError(
            f"{table} belongs to a streaming file sink, whose readers would not see the change"
        )
    return f"{table}/_staging-{uuid.uuid4().hex}"


def committed_file_name(staged_file: str) -> str:
    """Return the name a staged file will have once it is committed to the table."""
    folder, separator, name = staged_file.rpartition("/")
    return f"{folder}{separator}{_OWN_PREFIX}{name.removeprefix('part-')}"


def _progress_folder(table: str, writer: str) -> str:
    return f"{table}/_writers/{quote(writer, safe='')}"


def last_sequence(spark: SparkSession, table: str, writer: str) -> int:
    """Return a writer's last committed sequence number, or -1 if there is none.

    The number is stored as the name of a single empty marker folder, which each write renames.
    """
    return max(
        map(int, files.list_visible_names(spark, _progress_folder(table, writer))),
        default=-1,
    )


def _record_write(spark: SparkSession, table: str, write: WriteId) -> None:
    folder = _progress_folder(table, write.writer)
    last_committed = last_sequence(spark, table, write.writer)
    if last_committed < 0:
        file_system, hadoop_path = files.resolve_path(
            spark, f"{folder}/{write.sequence}"
        )
        file_system.mkdirs(hadoop_path)
    elif last_committed < write.sequence:
        files.move(spark, f"{folder}/{last_committed}", f"{folder}/{write.sequence}")


def _delete(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def _apply_swap(spark: SparkSession, table: str, swap: str, note: Mapping) -> None:
    """Apply the swap manifest `note`. Every step is idempotent, even when two jobs run it concurrently."""
    target_names = set(note["added"].values())
    for name in note["replaced"]:
        if name.rpartition("/")[2].startswith(_OWN_PREFIX) and name not in target_names:
            _delete(spark, f"{table}/{name}")
        elif files.exists(spark, f"{table}/{name}"):
            files.move(
                spark, f"{table}/{name}", f"{retired_folder(table)}/{swap}/{name}"
            )
    for staged_name, name in note["added"].items():
        files.move(spark, f"{table}/_ready/{swap}/{staged_name}", f"{table}/{name}")
    for write in note["writes"]:
        _record_write(spark, table, WriteId(*write))


def swap_in(
    spark: SparkSession,
    table: str,
    staged: str,
    added: Mapping[str, str],
    replaced: Sequence[str] = (),
    writes: Sequence[WriteId] = (),
) -> None:
    """Commit a staged write. File paths are relative to `staged` or `table`.

    Args:
        staged: A path from `new_staging_folder` that contains the new files.
        added: Mapping from each staged file to its target path in the table.
        replaced: The files to remove from the table.
    """
    manifest = {"added": added, "replaced": replaced, "writes": writes}
    files.write_bytes(spark, f"{staged}/_swap.json", json.dumps(manifest).encode())
    swap_id = uuid.uuid4().hex
    files.move(spark, staged, f"{table}/_ready/{swap_id}")
    _apply_swap(spark, table, swap_id, manifest)
    _delete(spark, f"{table}/_ready/{swap_id}")


def finish_swaps(spark: SparkSession, table: str) -> None:
    """Complete any pending swaps started by other jobs."""
    for swap_id in (
        files.list_visible_names(spark, f"{table}/_ready")
        if files.is_folder(spark, table)
        else []
    ):
        ready_path = f"{table}/_ready/{swap_id}"
        try:
            _apply_swap(
                spark,
                table,
                swap_id,
                json.loads(files.read_bytes(spark, f"{ready_path}/_swap.json")),
            )
            files.move(spark, ready_path, f"{retired_folder(table)}/{swap_id}/_staged")
        except (OSError, Py4JJavaError):
            # A missing folder means the job that started the swap completed it concurrently.
            if files.exists(spark, ready_path):
                raise
