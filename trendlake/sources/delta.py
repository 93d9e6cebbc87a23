"""Delta Lake implementation of the `Table` API. Requires the Delta connector on the classpath and `DELTA_SETTINGS`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendlake.sources import files
from trendlake.sources.staging import WriteId
from trendlake.sources.tables import DEFAULT_BATCH_BYTES

# Settings required at session creation to read and write Delta tables.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


@dataclass(frozen=True)
class DeltaTable:
    """A path-based Delta table. Relies on Delta for atomic and idempotent writes."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(files.list_visible_names(self.spark, f"{self.path}/_delta_log"))

    def read(
        self, schema: str | None = None, partitions: Column | None = None
    ) -> DataFrame:
        """Read the current snapshot, projected to `schema` if given. The `partitions` filter is ignored."""
        df = self.spark.read.format("delta").load(self.path)
        return df.to(StructType.fromDDL(schema)) if schema else df

    def stream(
        self, schema: str, batch_bytes: int | None = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Read appended rows as a stream."""
        rate_limit = (
            {"maxBytesPerTrigger": batch_bytes}
            if batch_bytes
            else {"maxFilesPerTrigger": 2**31 - 1}
        )
        reader = self.spark.readStream.format("delta").options(
            skipChangeCommits=True, **rate_limit
        )
        return reader.load(self.path).to(StructType.fromDDL(schema))

    def append(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        *,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Append rows with schema evolution. Delta skips the write if `write_id` is already committed."""
        txn_options = (
            {"txnAppId": write_id.writer, "txnVersion": write_id.sequence}
            if write_id
            else {}
        )
        writer = df.write.format("delta").options(mergeSchema=True, **txn_options)
        writer.save(self.path, mode="append", partitionBy=list(partition_by) or None)
        return True

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the data and schema in a new table version. Files from earlier versions are retained."""
        writer = (
            df.write.format("delta")
            .partitionBy(*partition_by)
            .options(overwriteSchema=True)
        )
        writer.save(self.path, mode="overwrite")

    def delete(self, condition: Column, among: DataFrame | None = None) -> None:
        """Delete rows matching `condition` by overwriting the table. Delta fails the write on a concurrent append."""
        df = self.read()
        if not df.filter(condition).isEmpty():
            self.overwrite(df.filter(~condition.eqNullSafe(True)))

    def insert_unmatched(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose keys are not in the table, in a single transaction. As in SQL, null keys never match."""
        escaped_path = (
            self.path.replace("`", "``").replace("{", "{{").replace("}", "}}")
        )
        merge_condition = " AND ".join(f"stored.`{key}` = new.`{key}`" for key in keys)
        merge_sql = f"MERGE INTO delta.`{escaped_path}` AS stored USING {{rows}} AS new ON {merge_condition}"
        df.sparkSession.sql(f"{merge_sql} WHEN NOT MATCHED THEN INSERT *", rows=df)

    def retired_folders(self) -> list[str]:
        """Return an empty list, since Delta keeps replaced files in the table directory until they are vacuumed."""
        return []

    def create_if_absent(self, df: DataFrame) -> bool:
        """Create the table from `df`. Return False without writing if it already exists."""
        return not self.exists() and self.append(df)
