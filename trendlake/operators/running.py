"""Running aggregates over window partitions that are too large for one task.

A regular window sends all rows for a key to one task. This module splits each partition into blocks instead. Each
block is pre-aggregated, a window over those partial aggregates computes the carry-in from the other blocks, and the
carry-in is added to the block as a synthetic row. The window over the input rows then never spans more than a block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.columns import ColumnOrName, to_column
from trendlake.sources.scratch import materialize

_ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row. Create one with `earlier` or `later`."""

    combine: Callable[[str], Column]
    value: Column
    direction: Callable[[str], Column]


def earlier(combine: Callable[[str], Column], value: ColumnOrName) -> RunningAggregate:
    """Define a running `F.min`, `F.max` or `F.sum` of `value` over the rows preceding each row.

    To emulate `lag`, take the maximum of a struct whose leading fields are the ordering columns.
    """
    return RunningAggregate(combine, to_column(value), F.asc)


def later(combine: Callable[[str], Column], value: ColumnOrName) -> RunningAggregate:
    """Define a running `F.min`, `F.max` or `F.sum` of `value` over the rows following each row."""
    return RunningAggregate(combine, to_column(value), F.desc)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate. The value is null where the window frame is empty.

    Args:
        keys: The columns to partition by; empty for a single global partition.
        order: The columns to order by within each partition.
        block: An expression that splits a partition into blocks, such as days. It must be non-decreasing in `order`.
            Omit it if nothing in the data bounds the block size: the rows are then sorted and split evenly, at the
            cost of an extra shuffle.
    """
    if block is None:
        # Materialize, because a retried task would sample different range boundaries and assign different row IDs.
        row_id = F.monotonically_increasing_id()
        rows = materialize(
            rows.orderBy(*keys, *order).withColumn(
                "_block", F.floor(row_id / _ROWS_PER_BLOCK)
            )
        )
        block = F.col("_block")

    def build_window_columns(
        partition_by: Sequence[str],
        order_prefix: Sequence[Column],
        order_by: Sequence[str],
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {
            name: agg.combine(name).over(
                window.orderBy(*order_prefix, *map(agg.direction, order_by))
            )
            for name, agg in aggregates.items()
        }

    inputs = rows.withColumns(
        {"_block": block, **{name: agg.value for name, agg in aggregates.items()}}
    )
    block_aggregates = inputs.groupBy(*keys, "_block").agg(
        *(agg.combine(name).alias(name) for name, agg in aggregates.items())
    )
    carry_in = block_aggregates.withColumns(
        {**build_window_columns(keys, [], ["_block"]), "_real": F.lit(False)}
    )
    return (
        inputs.withColumn("_real", F.lit(True))
        .unionByName(carry_in, allowMissingColumns=True)
        .withColumns(build_window_columns([*keys, "_block"], [F.col("_real")], order))
        .filter("_real")
        .drop("_block", "_real")
    )
