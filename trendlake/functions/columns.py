"""Helpers for building and unpacking columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as `pyspark.sql.functions` does."""
    return F.col(col) if isinstance(col, str) else col


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once no matter how often `func` references it."""
    return F.transform(F.array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Prevent predicate pushdown from evaluating an expensive expression twice.

    Spark pushes a filter below a projection by copying the projected expression into the filter. It cannot do so
    through a generator, and exploding a single-element array leaves the rows unchanged.
    """
    return F.explode(F.array(expr))


def expand_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Flatten a struct column into top-level columns with lowercase names. A null struct yields null fields.

    As in `evaluate_once`, the generator prevents downstream filters from re-evaluating the struct.
    """
    field_names = [field.lower() for field in df.schema[struct_col].dataType.names]
    other_cols = [name for name in df.columns if name != struct_col]
    return df.select(*other_cols, F.inline(F.array(struct_col)).alias(*field_names))
