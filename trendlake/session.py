"""Helpers for creating and configuring a Spark session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Spark splits files by on-disk size, and Bronze data expands about 20x in a task that sorts or aggregates it.
SPLIT_BYTES = 16 * 2**20
_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference count of active contexts for each (session, config key) pair.
_active_contexts: Counter[tuple[SparkSession, str]] = Counter()
_active_contexts_lock = Lock()
# Each session's user-configured split size, saved on entering the first `small_splits` context.
_original_split_sizes: dict[SparkSession, str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for this library's jobs. They also work with any other session, in any time zone."""
    builder = SparkSession.builder.appName("trendlake").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Contexts may overlap across threads. A setting stays in effect until the last context using it exits.
    """
    with _active_contexts_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        applied_keys = [
            key
            for key in settings
            if key in unset_keys or (spark, key) in _active_contexts
        ]
        _active_contexts.update((spark, key) for key in applied_keys)
    try:
        yield
    finally:
        with _active_contexts_lock:
            for key in applied_keys:
                _active_contexts[spark, key] -= 1
                if not _active_contexts[spark, key]:
                    del _active_contexts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap each task's input split at `SPLIT_BYTES`, or one row group if that is larger.

    A smaller split size already set on the session is preserved. Contexts may overlap across threads.
    """
    with _active_contexts_lock:
        if spark not in _original_split_sizes:
            _original_split_sizes[spark] = spark.conf.get(_SPLIT_SIZE_KEY, None)
            spark.conf.set(
                _SPLIT_SIZE_KEY, min(spark._jconf.filesMaxPartitionBytes(), SPLIT_BYTES)
            )
        _active_contexts[spark, _SPLIT_SIZE_KEY] += 1
    try:
        yield
    finally:
        with _active_contexts_lock:
            _active_contexts[spark, _SPLIT_SIZE_KEY] -= 1
            if not _active_contexts[spark, _SPLIT_SIZE_KEY]:
                del _active_contexts[spark, _SPLIT_SIZE_KEY]
                if (original_size := _original_split_sizes.pop(spark)) is None:
                    spark.conf.unset(_SPLIT_SIZE_KEY)
                else:
                    spark.conf.set(_SPLIT_SIZE_KEY, original_size)


def _count_input_splits(scanned: DataFrame) -> int:
    with small_splits(scanned.sparkSession):
        return scanned.rdd.getNumPartitions()


@contextmanager
def small_tasks(*scanned: DataFrame) -> Iterator[None]:
    """Apply `small_splits` with at least one shuffle partition per input split, for high-cardinality aggregations."""
    spark = scanned[0].sparkSession
    with small_splits(spark):
        num_partitions = max(
            sum(map(_count_input_splits, scanned)),
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        )
        with default_settings(
            spark,
            {
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                    num_partitions
                )
            },
        ):
            yield


def repartition_by_key(scanned: DataFrame, *keys: str) -> DataFrame:
    """Ensure a downstream join on `keys` has at least one partition per input split, even outside `small_tasks`."""
    num_splits = _count_input_splits(scanned)
    needs_repartition = (
        int(scanned.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY)) < num_splits
    )
    return scanned.repartition(num_splits, *keys) if needs_repartition else scanned
