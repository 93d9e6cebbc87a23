"""Running NumPy code on the executors, over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from trendlake.sources import files
from trendlake.sources.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    """Send this package's source to the executors, once per application, so that they need not have it installed."""
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zipped:
        for source in package.rglob("*.py"):
            zipped.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = create_scratch_folder(spark)
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    file_system, location = files.resolve_path(spark, path)
    context.addPyFile(file_system.makeQualified(location).toUri().toString())


def run_and_release_memory(
    function: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run a task on the system's allocator, and hand the memory that it has freed back when it ends.

    Arrow's own allocator keeps over 100 MB in every worker, which an executor then lacks in all later stages.
    """
    usual = pa.default_memory_pool()
    system = pa.system_memory_pool()
    pa.set_memory_pool(system)
    try:
        yield from function(batches)
    finally:
        pa.set_memory_pool(usual)
        usual.release_unused()
        system.release_unused()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """`mapInArrow` for a function of this package, or a `partial` of one. Query plans show the function's name."""

    def task(batches: Batches) -> Batches:
        return run_and_release_memory(function, batches)

    task.__name__ = getattr(function, "func", function).__name__
    _ship_package(rows.sparkSession.sparkContext)
    return rows.mapInArrow(task, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to less than `limit` plus the size of their last item."""
    chunk_of_item = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_of_item, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches(
    batches: Batches, max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches to about `max_bytes` of a text column without nulls. A longer text stays whole."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[rows]


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Join batches until they have `min_rows`. The last one may have fewer, but none is empty."""
    waiting = []
    for batch in filter(len, batches):
        waiting.append(batch)
        if sum(map(len, waiting)) >= min_rows:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer `key`, so that no key is spread over two of them."""
    waiting = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = np.searchsorted(keys, keys[-1])
        if last_start or (waiting and waiting[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*waiting, batch[:last_start]])
            waiting = []
        waiting.append(batch[last_start:])
    if waiting:
        yield pa.concat_batches(waiting)
