"""Jobs that write and serve the Gold tables."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.analytics import gold
from trendlake.analytics.growth import compute_growth_updates
from trendlake.analytics.observations import hourly_views, get_observations
from trendlake.functions.times import DAY, time_bucket
from trendlake.schemas import SILVER
from trendlake.session import small_tasks
from trendlake.sources.lake import Lake
from trendlake.sources.live import LiveTable
from trendlake.sources.scratch import materialize, materialized

# The tables that every refresh rebuilds from Silver.
GOLD_TABLES = {
    "channel_performance": gold.channel_performance,
    "trending_leaderboard": gold.trending_leaderboard,
    "hourly_growth": gold.hourly_growth,
}

# Maps dashboard labels, such as "Trending Leaderboard", to table names.
GOLD_LABELS = {name.replace("_", " ").title(): name for name in GOLD_TABLES}


def refresh_gold(lake: Lake) -> None:
    """Rebuild all `GOLD_TABLES` from the same Silver snapshot.

    Tables are written concurrently so that executors do not idle on one table's straggler tasks. If a write fails, its
    error is raised after the others have finished.
    """
    silver_df = lake.silver.read(SILVER)
    with small_tasks(silver_df), ThreadPoolExecutor(len(GOLD_TABLES)) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(
                inheritable_thread_target(lake.spark)(lake.gold(name).overwrite),
                build(silver_df),
            )
            for name, build in GOLD_TABLES.items()
        ]
    for future in futures:
        future.result()


def read_gold(lake: Lake, label: str) -> DataFrame:
    """Read a Gold table by its label in `GOLD_LABELS`."""
    if label not in GOLD_LABELS:
        raise ValueError(
            f"Unknown Gold table {label!r}; choose from {sorted(GOLD_LABELS)}"
        )
    return lake.gold(GOLD_LABELS[label]).read()


def store_report(lake: Lake, name: str, report_df: DataFrame) -> DataFrame:
    """Overwrite the Gold table `name` with a report and read it back."""
    lake.gold(name).overwrite(report_df)
    return lake.gold(name).read(report_df.schema.toDDL())


def observed_growth_table(lake: Lake) -> LiveTable:
    """Return the table of view counts and deltas per video and observed hour."""
    schema = "video_id STRING, hour TIMESTAMP, max_views_hour BIGINT, view_delta BIGINT"
    return lake.dated("gold", "observed_growth", schema, "hour")


def _with_adjacent_days(
    new_days_df: DataFrame, existing_days_df: DataFrame
) -> DataFrame:
    """Return each video's new days, plus the nearest observed day before and after each one."""
    days_df = new_days_df.withColumn("is_new", F.lit(True)).union(
        existing_days_df.withColumn("is_new", F.lit(False))
    )
    window = Window.partitionBy("video_id").orderBy("day").rowsBetween(-1, 1)
    deduped_df = days_df.groupBy("video_id", "day").agg(F.max("is_new").alias("is_new"))
    return (
        deduped_df.withColumn("is_near", F.max("is_new").over(window))
        .filter("is_near")
        .select("video_id", "day")
    )


def merge_observed_growth(lake: Lake, new_bronze_df: DataFrame) -> DataFrame:
    """Merge new Bronze rows into the `observed_growth_table` and return the inserted or updated rows.

    Older Bronze rows are not read. An index of each video's observed days identifies the date partitions that hold the
    hours adjacent to the new ones. Only those partitions are read, and only changed ones are written. The merge is
    idempotent, and rerunning it completes an interrupted merge.
    """
    table = observed_growth_table(lake)
    key_cols = ["video_id", "day"]
    day_index = lake.bucketed(
        "state", "observed_days", "video_id STRING, day TIMESTAMP", "video_id"
    )
    day = time_bucket("hour", DAY).alias("day")
    with materialized(
        lake.spark, hourly_views(get_observations(new_bronze_df))
    ) as incoming_df:
        new_days_df = incoming_df.select("video_id", day).distinct()
        existing_days_df = day_index.read(day_index.partitions_of(new_days_df)).join(
            new_days_df, "video_id", "left_semi"
        )
        with materialized(
            lake.spark, _with_adjacent_days(new_days_df, existing_days_df)
        ) as affected_days_df:
            partitions = table.partitions_of(
                affected_days_df.withColumnRenamed("day", "hour")
            )
            existing_df = (
                table.read(partitions)
                .select("*", day)
                .join(affected_days_df, key_cols, "left_semi")
            )
            updates_df = materialize(compute_growth_updates(existing_df, incoming_df))
        table.upsert(updates_df, ["video_id", "hour"])
        day_index.upsert(new_days_df, key_cols)
    return updates_df
