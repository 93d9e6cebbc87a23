"""Sessionization by merging time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.times import seconds_between


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: int,
    *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals where they overlap or are less than `gap_seconds` apart.

    Returns the keys, the merged `start` and `end`, and `aggregates` over the merged rows. All intervals for a key
    are processed by a single task, so pre-aggregate individual events to one interval per time bucket.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens", seconds_between(max_previous_end, start) >= gap_seconds
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggregates)
        .drop("_session")
    )
