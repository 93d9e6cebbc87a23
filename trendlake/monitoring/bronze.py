"""Bronze layer monitoring: data quality, ingestion latency, out-of-order arrivals and volume."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.analytics.observations import get_observations, with_observed_at
from trendlake.functions.columns import bind_once
from trendlake.functions.counters import array_median
from trendlake.functions.times import (
    HOUR,
    add_seconds,
    hour_bucket,
    hours_between,
    timestamp_or_now,
    parse_ingested_at,
    parse_published_at,
    seconds_between,
    utc_date,
)
from trendlake.operators.ranking import order_statistics, percentile_position
from trendlake.operators.running import earlier, with_running_aggregates
from trendlake.schemas import MESSAGE_COLUMNS
from trendlake.session import small_tasks
from trendlake.sources.scratch import materialize


def quality_rules() -> dict[str, Column]:
    """Map each data quality rule to a condition that is true when a Bronze row violates it."""

    def is_null_or_empty(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) == "")

    def is_null_or_negative(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) < 0)

    return {
        "unreadable": F.least(*map(F.isnull, MESSAGE_COLUMNS)),
        "no_video_id": is_null_or_empty("video_id"),
        "no_text": is_null_or_empty("title") | is_null_or_empty("channel"),
        "bad_counter": is_null_or_negative("viewcount")
        | is_null_or_negative("likecount"),
        "likes_over_views": F.col("likecount") > F.col("viewcount"),
        "bad_ingested_at": parse_ingested_at("ingested_at").isNull(),
        "bad_published_at": parse_published_at("published_at").isNull(),
    }


def bronze_quality_report(bronze: DataFrame) -> DataFrame:
    """Count total rows, violations of each of the `quality_rules`, and duplicates per landing date."""
    row_count = F.col("count")
    distinct_rows = bronze.groupBy(
        utc_date("processing_time").alias("landed_date"), *MESSAGE_COLUMNS
    ).count()
    report = distinct_rows.groupBy("landed_date").agg(
        F.sum(row_count).alias("total_rows"),
        *(
            F.sum(F.when(is_violated, row_count).otherwise(0)).alias(rule)
            for rule, is_violated in quality_rules().items()
        ),
        F.sum(row_count - 1).alias("repeats"),
    )
    with small_tasks(bronze):
        return materialize(report)


def ingest_latency(bronze: DataFrame) -> DataFrame:
    """Compute exact percentiles of observation-to-Bronze latency, in seconds, per landing hour."""
    latencies = with_observed_at(bronze).select(
        hour_bucket("processing_time").alias("landed_hour"),
        seconds_between("observed_at", "processing_time").alias("delay"),
    )
    percentiles = {
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    positions = {
        name: percentile_position(percentile)
        for name, percentile in percentiles.items()
    }
    hourly_stats = order_statistics(latencies, ["landed_hour"], "delay", **positions)
    return hourly_stats.select(
        "landed_hour", F.col("size").alias("row_count"), *percentiles
    )


def out_of_order_arrivals(bronze: DataFrame) -> DataFrame:
    """Report the count and lateness of observations that arrived after a newer one of the same video, per landing date.

    This shows what a watermark of a given length would drop.
    """
    # Rows within a micro-batch are sorted by event time, so they are never out of order relative to each other.
    arrivals = with_running_aggregates(
        get_observations(bronze)
        .groupBy("video_id", "processing_time", "observed_at")
        .count(),
        ["video_id"],
        ["processing_time", "observed_at"],
        newest=earlier(F.max, "observed_at"),
    )
    lateness = seconds_between("observed_at", "newest")
    return arrivals.groupBy(utc_date("processing_time").alias("landed_date")).agg(
        F.sum("count").alias("observations"),
        F.sum(F.when(lateness > 0, F.col("count")).otherwise(0)).alias("overtaken"),
        F.sum(F.when(lateness > HOUR, F.col("count")).otherwise(0)).alias(
            "over_one_hour"
        ),
        F.max(F.when(lateness > 0, lateness)).alias("max_lateness_seconds"),
    )


def _count_hourly_rows(bronze: DataFrame, end_hour: Column) -> DataFrame:
    """Return the `row_count` per `landed_hour` from the first hour to `end_hour` (exclusive), filling gaps with 0."""
    next_landed_hour = F.coalesce(
        F.lead("landed_hour").over(Window.orderBy("landed_hour")), end_hour
    )
    return (
        bronze.filter(F.col("processing_time") < end_hour)
        .groupBy(hour_bucket("processing_time").alias("landed_hour"))
        .count()
        .withColumn(
            "steps",
            F.sequence(F.lit(0), hours_between("landed_hour", next_landed_hour) - 1),
        )
        .withColumn("step", F.explode("steps"))
        .select(
            add_seconds("landed_hour", F.col("step") * HOUR).alias("landed_hour"),
            F.when(F.col("step") == 0, F.col("count")).otherwise(0).alias("row_count"),
        )
    )


def bronze_volume_drops(
    bronze: DataFrame,
    clock: datetime | None = None,
    max_share: float = 0.25,
    lookback_hours: int = 24,
) -> DataFrame:
    """Find complete hours before `clock` whose row count is below `max_share` of the baseline. These need a backfill.

    Late data keeps arriving during an outage, so checking for empty hours would miss it. The baseline is the median of
    the last `lookback_hours` healthy hours, so an outage of any length is reported in full, even while ongoing. The
    first three hours of the history are assumed healthy.
    """
    initial_state = F.struct(
        F.array().cast("array<bigint>").alias("healthy"),
        F.array()
        .cast(
            "array<struct<landed_hour: timestamp, row_count: bigint, usual_rows: double>>"
        )
        .alias("drops"),
    )

    def classify_hour(acc: Column, hour: Column) -> Column:
        healthy_counts = acc["healthy"]
        drops = acc["drops"]
        updated_counts = F.array_prepend(healthy_counts, hour["row_count"])
        healthy_state = acc.withField(
            "healthy", F.slice(updated_counts, 1, lookback_hours)
        )
        return bind_once(
            F.when(
                F.size(healthy_counts) >= min(3, lookback_hours),
                array_median(healthy_counts),
            ),
            lambda baseline: F.when(
                hour["row_count"] < baseline * max_share,
                acc.withField(
                    "drops",
                    F.concat(drops, F.array(hour.withField("usual_rows", baseline))),
                ),
            ).otherwise(healthy_state),
        )

    # Each hour's classification depends on the earlier ones, so fold over a sorted array. The array holds one small
    # entry per hour of history, regardless of row volume.
    hourly_counts = F.sort_array(F.collect_list(F.struct("landed_hour", "row_count")))
    history = _count_hourly_rows(bronze, hour_bucket(timestamp_or_now(clock))).agg(
        hourly_counts.alias("hours")
    )
    return history.select(
        F.inline(F.aggregate("hours", initial_state, classify_hour)["drops"])
    )
