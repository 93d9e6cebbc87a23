"""Tables that are updated incrementally by rewriting only the affected partitions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.operators.joins import skew_join
from trendlake.sources import files
from trendlake.sources.staging import WriteId
from trendlake.sources.tables import Table, empty_dataframe

Partitions = Collection[str | None]


@dataclass(frozen=True)
class LiveTable:
    """A plain Parquet table with a fixed schema, partitioned by date or key bucket."""

    table: Table
    schema: str

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partition values of `df`. The result is bounded by the number of dates or buckets."""
        return [
            value
            for (value,) in df.select(self.table.layout.value().cast("string"))
            .distinct()
            .collect()
        ]

    def partitions_from(self, df: DataFrame) -> Partitions:
        """Return the existing date partitions on or after the earliest date in `df`."""
        existing_dates = (
            name.partition("=")[2]
            for name in files.list_visible_names(self.table.spark, self.table.path)
        )
        (min_date,) = df.select(F.min(self.table.layout.value()).cast("string")).first()
        return [date for date in existing_dates if min_date and min_date <= date]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the given partitions (all by default). Return an empty DataFrame if the table does not exist yet."""
        if not self.table.exists():
            return empty_dataframe(self.table.spark, self.schema)
        if partitions is None:
            return self.table.read(self.schema)
        partition_col = F.col(self.table.layout.name).cast("string")
        return self.table.read(
            self.schema,
            partition_col.isin(*partitions)
            | (partition_col.isNull() & F.lit(None in partitions)),
        )

    def replace(
        self, df: DataFrame, partitions: Partitions, write_id: WriteId | None = None
    ) -> bool:
        """Overwrite the given partitions with `df`. Return False if `write_id` was already committed."""
        return self.table.replace_partitions(
            df.select(*StructType.fromDDL(self.schema).names), partitions, write_id
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], write_id: WriteId | None = None
    ) -> bool:
        """Upsert `df` on `keys` using null-safe matching. The keys must determine the partition."""
        if not self.table.exists():
            return self.replace(df, [], write_id)
        partitions = self.partitions_of(df)
        unmatched_df = skew_join(
            self.read(partitions), df.select(*keys), keys, "left_anti"
        )
        return self.replace(
            unmatched_df.unionByName(df.select(*unmatched_df.columns)),
            partitions,
            write_id,
        )
