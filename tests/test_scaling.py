"""Physical plan checks that guard job performance on large, skewed tables."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from tests.building import utc_time, make_df
from trendlake.analytics import charts, gold, growth, silver
from trendlake.jobs.registry import REPORTS, STREAMS
from trendlake.operators.joins import skew_join
from trendlake.operators.running import earlier, with_running_aggregates
from trendlake.sources import files
from trendlake.sources.export import Export
from trendlake.sources.messages import decode_messages
from trendlake.sources.topics import start_from_offsets

INPUTS = {"bronze", "silver", "polls", "responses", "messages", "commits"}

# Appears in a plan once per full parse of the message payload.
FULL_PARSE = "StructField(video_id,"


def required_parameters(report):
    parameters = inspect.signature(report).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_executed_plan(df):
    df.toArrow()
    return get_physical_plan(df)


@pytest.fixture
def export(spark, odd_export, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )
    return Export(spark, odd_export)


@pytest.mark.parametrize(
    "name",
    [name for name, job in REPORTS.items() if set(required_parameters(job)) <= INPUTS],
)
def test_reports_avoid_python_udfs_and_cartesian_joins(
    export, settings, monkeypatch, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans, original_write = [], files.write_parquet

    def capture_plan_and_write(df, *args):
        plans.append(get_physical_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(files, "write_parquet", capture_plan_and_write)
    report = REPORTS[name]
    plans.append(
        get_physical_plan(
            report(*(getattr(export, table) for table in required_parameters(report)))
        )
    )
    assert not re.search(
        "Python|Pandas|CartesianProduct|BroadcastNestedLoopJoin", "".join(plans)
    )


def test_first_observations_use_partial_aggregation_and_one_shuffle(export):
    map_side, reduce_side = reversed(
        get_physical_plan(silver.get_first_observations(export.bronze)).split(
            "Exchange"
        )
    )
    assert "partial_min" in map_side and "Window" not in reduce_side


def test_scans_prune_unused_columns(export):
    assert (
        "ReadSchema: struct<video_id:string,viewcount:bigint,ingested_at:string>"
        in get_physical_plan(growth.hourly_view_delta(export.bronze))
    )
    assert (
        "array<struct<id:string,snippet:struct<channelid:string,categoryid:string>>>"
        in get_physical_plan(charts.category_share(export.polls))
    )
    assert (
        "array<struct<id:string,statistics:struct<viewcount:string>>>"
        in get_physical_plan(charts.chart_position_growth(export.polls))
    )


def get_last_batch_plan(query):
    query.awaitTermination()
    return query._jsq.explainInternal(False).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "hourly_views",
        "view_milestones",
        "trending_spells",
        "live_channel_performance",
        "channel_activity",
    ],
)
def test_counter_streams_prune_title_column(export, lake, name):
    plan = get_last_batch_plan(
        STREAMS[name](export.stream("bronze_observations"), lake)
    )
    assert "title" not in re.search("ReadSchema: .*", plan)[0]


@pytest.mark.parametrize("name", ["unique_messages", "current_videos", "late_messages"])
def test_streams_parse_each_message_once(export, lake, name):
    assert get_last_batch_plan(STREAMS[name](export.topic, lake)).count(FULL_PARSE) == 1


def test_time_travel_filter_is_pushed_down(export):
    plan = get_physical_plan(silver.state_as_of(export.bronze, utc_time("08 00:00")))
    assert "LessThanOrEqual(ingested_at,2024-03-08 00:00:00)" in plan


def test_offset_filter_is_pushed_down(spark, export):
    offsets_df = make_df(spark, [(7, 500)], "msg_partition BIGINT, next_offset BIGINT")
    plan = get_physical_plan(start_from_offsets(export.messages, offsets_df))
    assert (
        "Or(Not(EqualTo(msg_partition,7)),GreaterThanOrEqual(msg_offset,500))" in plan
    )


def test_offset_filter_is_pushed_down_with_many_partitions(spark, export):
    offsets_df = make_df(
        spark, enumerate(range(500, 700)), "msg_partition BIGINT, next_offset BIGINT"
    )
    pushed = re.search(
        "PushedFilters: .*",
        get_physical_plan(start_from_offsets(export.messages, offsets_df)),
    )[0]
    assert (
        "Or(Or(LessThan(msg_partition,4),GreaterThan(msg_partition,7)),GreaterThanOrEqual(msg_offset,504))"
        in pushed
    )


def test_filters_do_not_repeat_parsing(export):
    assert (
        get_physical_plan(decode_messages(export.messages).dropna()).count(FULL_PARSE)
        == 1
    )
    assert (
        get_physical_plan(growth.hourly_view_delta(export.bronze)).count("RLIKE") == 1
    )


def test_top_k_limit_is_applied_per_partition(export):
    assert "TakeOrderedAndProject" in get_physical_plan(gold.top_videos(export.silver))
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(growth.daily_top_gainers(export.bronze)),
    )


@pytest.mark.parametrize("report", [growth.counter_drops, growth.daily_top_gainers])
def test_plan_branches_reuse_one_scan(export, report):
    assert get_executed_plan(report(export.bronze)).count("FileScan") == 1


@pytest.mark.parametrize("given_blocks", [True, False])
def test_running_aggregates_distribute_hot_key_across_tasks(
    spark, settings, given_blocks
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # Both cases produce about 400 blocks, enough for hash partitioning to distribute them evenly.
    num_rows, block = (
        (400_000, F.floor(F.col("id") / 1000)) if given_blocks else (1_600_000, None)
    )
    df = spark.range(num_rows).withColumn("key", F.lit("hot"))
    running_df = with_running_aggregates(
        df, ["key"], ["id"], block, total=earlier(F.sum, "id")
    )
    correct_count = F.count_if(F.expr("total = id * (id - 1) DIV 2"))
    task_counts = [
        count
        for _, count in running_df.groupBy(F.spark_partition_id())
        .agg(correct_count)
        .collect()
    ]
    assert sum(task_counts) == num_rows - 1 and max(task_counts) < num_rows / 4


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max(F.col("id") * F.col("count")))
    )
