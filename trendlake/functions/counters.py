"""Casts and aggregates for view and like counters, which the chart API sends as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlake.functions.columns import ColumnOrName, to_column


def cast_counter(counter: ColumnOrName) -> Column:
    """Cast a counter to long, returning null if it is not a valid 64-bit integer."""
    return to_column(counter).try_cast("long")


def counter_or_zero(counter: ColumnOrName) -> Column:
    """Cast like `cast_counter`, but default a missing counter, such as hidden likes, to 0."""
    return cast_counter(F.coalesce(counter, F.lit("0")))


def overflow_safe_sum(counter: ColumnOrName) -> Column:
    """Sum counters into a double for use in ratios. Summing as decimal avoids overflow and row-order dependence."""
    return F.sum(to_column(counter).cast("decimal(20,0)")).cast("double")


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a short array without nulls, or null if it is empty.

    Spark's built-in median does not support sliding windows.
    """
    lower, upper = (
        F.get(F.sort_array(values), ((F.size(values) - offset) / 2).cast("int"))
        for offset in (1, 0)
    )
    return lower / 2 + upper / 2
