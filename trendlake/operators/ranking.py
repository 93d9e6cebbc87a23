"""Ranks and exact order statistics that never sort a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.columns import ColumnOrName
from trendlake.operators.joins import skew_join
from trendlake.operators.running import later, with_running_aggregates

# Maps a group's size to the 1-based position to select from the sorted group.
Position = Callable[[Column], Column]


def _log_bucket(value_col: str) -> Column:
    """Assign values to logarithmic buckets that are 1% wide. All 64-bit integers fit into fewer than 9,000 buckets."""
    bucket = F.floor(F.log(F.abs(F.col(value_col).cast("double"))) * 100) + 100_000
    return (
        F.when(F.col(value_col) > 0, bucket)
        .when(F.col(value_col) < 0, -bucket)
        .otherwise(0)
    )


def top_k(rows: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based `rank`. Each task emits only its local top `k`."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return (
        rows.orderBy(*order).limit(k).select(row_number.cast("long").alias("rank"), "*")
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    Spark applies the limit in every task before the shuffle, for `k` up to 1,000.
    """
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def with_rank(rows: DataFrame, score_col: str) -> DataFrame:
    """Add a `rank` column ordered by `score_col` descending. Ties share a rank, and null scores get a null rank."""
    score_counts = rows.filter(F.col(score_col).isNotNull()).groupBy(score_col).count()
    totals = with_running_aggregates(
        score_counts,
        [],
        [score_col],
        _log_bucket(score_col),
        higher=later(F.sum, "count"),
    )
    ranks = totals.select(score_col, (F.zeroifnull("higher") + 1).alias("rank"))
    return skew_join(rows, ranks, [score_col], "left")


def percentile_position(percent: int) -> Position:
    """Return the nearest-rank `Position`: the first with at least `percent` percent of the group at or before it."""
    return lambda size: F.floor((size * percent + 99) / 100)


def order_statistics(
    rows: DataFrame, keys: Sequence[str], value_col: str, **positions: Position
) -> DataFrame:
    """Return each group's `size`, `mean`, and the value at each named position in ascending order.

    Duplicate values are counted before the shuffle. A coarse histogram then identifies the buckets containing the
    requested positions, and only those buckets are sorted. Null values are ignored; null keys form their own group.
    """
    counts = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    counts = counts.withColumn("_block", _log_bucket(value_col))
    targets = {name: position(F.col("size")) for name, position in positions.items()}

    window = Window.partitionBy(*keys)
    target_buckets = (
        counts.groupBy(*keys, "_block")
        .agg(
            F.sum("_copies").alias("_held"),
            F.sum(F.col(value_col).cast("double") * F.col("_copies")).alias("_total"),
        )
        .withColumns(
            {
                "size": F.sum("_held").over(window),
                "mean": F.sum("_total").over(window) / F.sum("_held").over(window),
                "_before": F.sum("_held").over(window.orderBy("_block"))
                - F.col("_held"),
            }
        )
        .filter(
            F.exists(
                F.array(*targets.values()),
                lambda pos: (pos - F.col("_before")).between(1, F.col("_held")),
            )
        )
    )

    cumulative_count = F.col("_before") + F.sum("_copies").over(
        Window.partitionBy(*keys, "_block").orderBy(value_col)
    )
    return (
        skew_join(counts, target_buckets, [*keys, "_block"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            F.max("size").alias("size"),
            F.max("mean").alias("mean"),
            *(
                F.min(F.when(F.col("_reached") >= pos, F.col(value_col))).alias(name)
                for name, pos in targets.items()
            ),
        )
    )


def exact_median(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `size`, `mean` and `median`. Even-sized groups use the mean of the two middle values."""
    stats = order_statistics(
        rows,
        keys,
        value_col,
        lower=lambda size: F.floor((size + 1) / 2),
        upper=lambda size: F.floor(size / 2) + 1,
    )
    return stats.select(
        *keys, "size", "mean", (F.col("lower") / 2 + F.col("upper") / 2).alias("median")
    )
