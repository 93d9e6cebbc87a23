"""Deduplicate DataFrames to one complete row per key.

These operators use aggregations instead of window functions: partial aggregation reduces each task's input to one row
per key before the shuffle, so a hot key with a third of all rows costs no more than any other. Null keys form one group.

This requires each task to sort its input split. For large tables, write or `materialize` the result, which keeps the
splits small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _get_sort_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [*order_by, *(name for name in df.columns if name not in (*keys, *order_by))]


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column
) -> DataFrame:
    deduped_df = df.groupBy(*keys).agg(row_agg.alias("_row"))
    return deduped_df.select(
        *(
            name if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        )
    )


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by` ascending with nulls last. The remaining columns break ties.

    If `order_by` is empty, an arbitrary row is kept for each key.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    nulls_last_fields = [
        field
        for name in _get_sort_columns(df, keys, order_by)
        for field in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    return _select_row_per_key(df, keys, F.min(F.struct(*nulls_last_fields)))


def keep_max_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the maximum row per key, compared by `order_by` and then the remaining columns. Nulls sort lowest."""
    return _select_row_per_key(
        df, keys, F.max(F.struct(*_get_sort_columns(df, keys, order_by)))
    )
