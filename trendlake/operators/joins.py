"""Join helpers with explicit handling of null keys, skew and broadcasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tens of megabytes, assuming rows with a few ID and numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast. Triggers a count."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it `is_broadcastable`. Larger ones use a shuffle join."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on `keys` that allows skewed keys to be split across tasks.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle and no downstream
    step relies on the join's partitioning. That rules out the common case of joining rows with an aggregate by the
    same key. A null-safe join is partitioned on derived key expressions, so it always qualifies.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def find_unmatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose join key is not in the target. As in SQL, null keys never match."""
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti").select(
        *source.columns
    )


def find_missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct source rows that are missing from the target, using null-safe comparison.

    Unlike `subtract`, this deduplicates both sides map-side and needs only one shuffle.
    """
    columns = source.columns
    unioned = source.withColumn("_stored", F.lit(False)).union(
        target.select(*columns, F.lit(True))
    )
    return (
        unioned.groupBy(*columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter(~F.col("_stored"))
        .drop("_stored")
    )
