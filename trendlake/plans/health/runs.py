"""Data quality and pipeline health reports for an export."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.monitoring import bronze, layers, polls, recovery, topic
from trendlake.plans.trial import march_midnight
from trendlake.sources.export import Export


def poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count each chart's failed, malformed, empty and valid responses per day."""
    return polls.poll_health(Export(spark, folder).responses)


def poll_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than two hours in each chart's observations."""
    return polls.poll_outages(Export(spark, folder).responses)


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and value types observed in message payloads."""
    return topic.message_schema_drift(Export(spark, folder).messages)


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the offset ranges that are missing from the topic."""
    return topic.topic_offset_gaps(Export(spark, folder).messages)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each consumer group's lag per partition."""
    export = Export(spark, folder)
    return topic.consumer_lag(export.messages, export.commits)


def bronze_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the Bronze rows that violate each data quality rule, per day."""
    return bronze.bronze_quality_report(Export(spark, folder).bronze)


def ingest_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly percentiles of the latency between observation and ingestion."""
    return bronze.ingest_latency(Export(spark, folder).bronze)


def out_of_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report the frequency and lateness of out-of-order observations, per day."""
    return bronze.out_of_order_arrivals(Export(spark, folder).bronze)


def silver_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far Silver's view counts lag behind the latest observations."""
    export = Export(spark, folder)
    return layers.silver_staleness(export.bronze, export.silver)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each video's row counts across the topic, Bronze and Silver."""
    export = Export(spark, folder)
    return layers.reconcile_layers(export.messages, export.bronze, export.silver)


def bronze_volume_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hours before March 15 in which Bronze ingested less than a quarter of its usual row count."""
    return bronze.bronze_volume_drops(Export(spark, folder).bronze, march_midnight(15))


def recovered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return repaired versions of the malformed messages that are recoverable."""
    return recovery.recovered_messages(Export(spark, folder).messages)
