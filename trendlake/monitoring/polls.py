"""Poller monitoring based on the API response log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.json import parse_object
from trendlake.functions.times import HOUR, seconds_between, time_bucket, utc_date
from trendlake.sources.responses import HTTP_OK, parse_response_body


def poll_health(responses: DataFrame) -> DataFrame:
    """Count responses by mutually exclusive outcome, and the items in good responses, per chart and day.

    A chart is empty if `items` is missing, null or an empty array. Any other value counts as `good`, but only arrays
    contribute to `item_count`.
    """
    is_success = F.col("http_status") == HTTP_OK
    # A non-array value parses as a null array. Only for null arrays is the body parsed again, with `items` as a string.
    has_items_value = parse_object("response_body", "STRUCT<items: STRING>")[
        "items"
    ].isNotNull()
    is_non_empty = F.coalesce(F.array_size("reply.items") > 0, has_items_value)
    return (
        responses.withColumn("reply", parse_response_body())
        .withColumn("filled", is_non_empty)
        .groupBy("chart_id", utc_date("fetched_at").alias("poll_date"))
        .agg(
            F.count_if(F.col("http_status").isNull()).alias("timeouts"),
            F.count_if(~is_success).alias("http_errors"),
            F.count_if(is_success & F.col("reply").isNull()).alias("unreadable"),
            F.count_if(
                is_success & F.col("reply").isNotNull() & ~F.col("filled")
            ).alias("empty_charts"),
            F.count_if(is_success & F.col("filled")).alias("good"),
            F.sum(F.zeroifnull(F.when(is_success, F.array_size("reply.items")))).alias(
                "item_count"
            ),
        )
    )


def poll_outages(responses: DataFrame, min_gap_seconds: int = 2 * HOUR) -> DataFrame:
    """Find gaps longer than `min_gap_seconds` between a chart's successful polls.

    `failed_polls` distinguishes API failures from poller downtime, for which it is 0.
    """
    is_success = F.col("http_status").eqNullSafe(HTTP_OK)
    polls = responses.withColumn("at", time_bucket("fetched_at", 1))
    # An outage cannot fit inside a bucket of `min_gap_seconds`, so only each bucket's first and last success matter.
    outages = (
        polls.filter(is_success)
        .groupBy("chart_id", time_bucket("at", min_gap_seconds).alias("bucket"))
        .agg(F.min("at").alias("next_success"), F.max("at").alias("last"))
        .withColumn(
            "last_success",
            F.lag("last").over(Window.partitionBy("chart_id").orderBy("bucket")),
        )
        .withColumn("gap_seconds", seconds_between("last_success", "next_success"))
        .filter(F.col("gap_seconds") > min_gap_seconds)
    )
    outage_days = outages.withColumn(
        "day", F.explode(F.sequence(utc_date("last_success"), utc_date("next_success")))
    )
    failures = (
        polls.filter(~is_success)
        .groupBy(F.col("chart_id").alias("failed_chart"), "at")
        .count()
    )
    join_conditions = [
        F.col("failed_chart") == F.col("chart_id"),
        utc_date("at") == F.col("day"),
        F.col("at") > F.col("last_success"),
        F.col("at") < F.col("next_success"),
    ]
    return (
        outage_days.join(failures, join_conditions, "left")
        .groupBy("chart_id", "last_success", "next_success", "gap_seconds")
        .agg(F.zeroifnull(F.sum("count")).alias("failed_polls"))
    )
