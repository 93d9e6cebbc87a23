"""Layout of the data lake's tables under a base path."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.times import timestamp_or_now, utc_date
from trendlake.schemas import BRONZE
from trendlake.sources.delta import DeltaTable
from trendlake.sources.live import LiveTable
from trendlake.sources.tables import (
    PartitionLayout,
    Table,
    partition_by_bucket,
    partition_by_date,
)

TABLE_FORMATS = ("parquet", "delta")

AnyTable = Table | DeltaTable

BRONZE_LAYOUT = partition_by_date("processing_time", "landed_date")


@dataclass(frozen=True)
class Lake:
    """A data lake with tables at `<base>/<layer>/<name>` and streaming checkpoints at `<base>/checkpoints/<name>`.

    Attributes:
        dataset: The name of the Bronze and Silver tables.
        table_format: "parquet" or "delta".
        bronze_path: The path of the Bronze table, if it is stored outside the base path.
        key_buckets: The bucket count for live tables with no date in their key. Must not change once one exists.
    """

    spark: SparkSession
    base: str
    dataset: str = "videos"
    table_format: str = "parquet"
    bronze_path: str | None = None
    key_buckets: int = 16

    def __post_init__(self) -> None:
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(
                f"Unknown table format {self.table_format!r}; choose from {sorted(TABLE_FORMATS)}"
            )

    @property
    def bronze(self) -> AnyTable:
        """The Bronze table: one row per ingested message, partitioned by processing date."""
        return self._open(
            self.bronze_path or self.path("bronze", self.dataset), BRONZE_LAYOUT
        )

    @property
    def silver(self) -> AnyTable:
        """The Silver table: one typed row per video."""
        return self.table("silver", self.dataset)

    @property
    def expired(self) -> AnyTable:
        """The summary table for rows deleted from Bronze by the retention policy."""
        return self.table("bronze", "expired")

    def landed_since(self, start_time: datetime) -> DataFrame:
        """Read the Bronze rows with `processing_time` at or after `start_time`, pruning earlier date partitions."""
        df = self.bronze.read(
            BRONZE, F.col(BRONZE_LAYOUT.name) >= utc_date(timestamp_or_now(start_time))
        )
        return df.filter(F.col("processing_time") >= timestamp_or_now(start_time))

    def gold(self, name: str) -> AnyTable:
        """Return the Gold reporting table with the given name."""
        return self.table("gold", name)

    def table(self, layer: str, name: str) -> AnyTable:
        """Return the table with the given layer and name."""
        return self._open(self.path(layer, name))

    def dated(
        self, layer: str, name: str, schema: str, timestamp_col: str
    ) -> LiveTable:
        """Return a live table partitioned by the date of `timestamp_col`. Live tables always use Parquet."""
        return LiveTable(
            Table(self.spark, self.path(layer, name), partition_by_date(timestamp_col)),
            schema,
        )

    def bucketed(self, layer: str, name: str, schema: str, key_col: str) -> LiveTable:
        """Return a live table partitioned into hash buckets on `key_col`."""
        return LiveTable(
            Table(
                self.spark,
                self.path(layer, name),
                partition_by_bucket(key_col, self.key_buckets),
            ),
            schema,
        )

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return self.path("checkpoints", name)

    def path(self, layer: str, name: str) -> str:
        """Return the path of `name` in the given layer."""
        return f"{self.base.rstrip('/')}/{layer}/{name}"

    def _open(self, path: str, layout: PartitionLayout | None = None) -> AnyTable:
        # Delta uses its own file statistics for data skipping, so it needs no partition layout.
        return (
            Table(self.spark, path, layout)
            if self.table_format == "parquet"
            else DeltaTable(self.spark, path)
        )
