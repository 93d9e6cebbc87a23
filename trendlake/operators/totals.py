"""Grand totals for rollup reports, where null keys mark subtotal rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.dedup import keep_max_by_key


def ensure_grand_total(
    report: DataFrame, keys: Sequence[str], **defaults: float
) -> DataFrame:
    """Add the grand total row (all-null `keys`) that Spark omits on empty input. Real totals must exceed `defaults`."""
    default_columns = (F.lit(value).alias(name) for name, value in defaults.items())
    default_total = report.sparkSession.range(1, numPartitions=1).select(
        *default_columns
    )
    return keep_max_by_key(
        report.unionByName(default_total, allowMissingColumns=True),
        keys,
        list(defaults),
    )
