"""Reader for an export: a read-only directory with a `<table>.parquet` file or directory per input table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendlake import schemas
from trendlake.sources.tables import Table
from trendlake.sources.topics import FolderTopic

EXPORT_SCHEMAS = {
    "api_responses": schemas.RESPONSE,
    "chart_polls": schemas.POLL,
    "topic_messages": schemas.ENVELOPE,
    "consumer_commits": schemas.COMMIT,
    "bronze_observations": schemas.BRONZE,
    "silver_videos": schemas.SILVER,
}


@dataclass(frozen=True)
class Export:
    """Reads the tables of an export with their fixed schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read the given table as a batch DataFrame."""
        return self.spark.read.schema(EXPORT_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read the given table as a streaming DataFrame."""
        return Table(self.spark, self.path(table_name)).stream(
            EXPORT_SCHEMAS[table_name]
        )

    @property
    def responses(self) -> DataFrame:
        """All chart API requests, with their raw response bodies."""
        return self.read("api_responses")

    @property
    def polls(self) -> DataFrame:
        """The archive of successful responses, stored as nested structs."""
        return self.read("chart_polls")

    @property
    def messages(self) -> DataFrame:
        """The messages retained in the topic."""
        return self.read("topic_messages")

    @property
    def topic(self) -> FolderTopic:
        """The retained messages, exposed as a file-backed topic."""
        return FolderTopic(self.spark, self.path("topic_messages"))

    @property
    def commits(self) -> DataFrame:
        """The offsets committed by consumer groups."""
        return self.read("consumer_commits")

    @property
    def bronze(self) -> DataFrame:
        """The Bronze table."""
        return self.read("bronze_observations")

    @property
    def silver(self) -> DataFrame:
        """The Silver table."""
        return self.read("silver_videos")
