"""Test the batch jobs against hand-computed results, including recovery from interrupted runs."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.building import (
    utc_time,
    make_bronze_df,
    make_envelopes_df,
    make_message,
    make_bronze_row,
)
from tests.comparing import assert_rows, collect_rows, query_export
from tests.failing import (
    SimulatedInterruption,
    as_another_process,
    interrupted_before_write,
)
from trendlake.analytics.gold import top_videos
from trendlake.analytics.growth import hourly_view_delta
from trendlake.analytics.silver import state_as_of
from trendlake.jobs.checks import RowCountError, require_row_count
from trendlake.jobs.daily import refresh_all
from trendlake.jobs.erasure import erase_channel
from trendlake.jobs.gold import merge_observed_growth, observed_growth_table, read_gold
from trendlake.jobs.maintenance import compact_bronze, expire_bronze, expired_summary
from trendlake.jobs.operations import run_lake, run_log
from trendlake.jobs.silver import (
    catch_up_silver,
    refresh_silver,
    refresh_silver_incrementally,
    upsert_silver,
)
from trendlake.plans.refinement import runs as refinement
from trendlake.plans.sql import render_statement
from trendlake.sources import staging

ALPHA = {"title": "Alpha", "processing_time": utc_time("02 11:00")}
BETA = {"title": "Beta", "published_at": "2024-03-01T08:59:59Z", "likecount": 0}
NEXT_DAY = {"processing_time": utc_time("03 00:00")}

FIRST_DAY_ROWS = [
    make_bronze_row("a", "02 10:00", 100, likecount=10, **ALPHA),
    make_bronze_row("a", "02 10:00", 100, likecount=10, **ALPHA),
    make_bronze_row("a", "02 10:59:59", 150, likecount=12, **ALPHA),
    make_bronze_row("b", "02 10:00", 300, **BETA),
    {"processing_time": utc_time("02 11:00")},
]
SECOND_DAY_ROWS = [
    make_bronze_row("a", "02 13:00", 400, likecount=30, title="Alpha", **NEXT_DAY),
    make_bronze_row("b", "02 09:30", 310, **BETA, **NEXT_DAY),
    make_bronze_row(
        "c",
        "02 13:00",
        300,
        likecount=None,
        channel="south",
        published_at="junk",
        **NEXT_DAY,
    ),
    make_bronze_row(
        "d",
        "02 13:00",
        300,
        likecount=7,
        channel="south",
        published_at="2024-03-01T09:00:00Z",
        **NEXT_DAY,
    ),
]
EXPECTED_FIRST_OBSERVATIONS = [
    ("a", 100, 10),
    ("b", 300, 0),
    ("c", 300, None),
    ("d", 300, 7),
]


def append_to_bronze(lake, *batches):
    for rows in batches:
        lake.bronze.append(make_bronze_df(lake.spark, *rows))


def select_counters(df):
    return df.select("video_id", "viewcount", "likecount")


def assert_gold_is_complete(lake):
    assert_rows(
        select_counters(read_gold(lake, "Trending Leaderboard")),
        EXPECTED_FIRST_OBSERVATIONS,
    )
    assert_rows(
        read_gold(lake, "Channel Performance"),
        [("north", 300, 5.0, 2), ("south", 300, 7.0, 2)],
    )
    assert_rows(
        read_gold(lake, "Hourly Growth"),
        [
            (utc_time("01 08:00"), "a", 100),
            (utc_time("01 08:00"), "b", 300),
            (None, "c", 300),
            (utc_time("01 09:00"), "d", 300),
        ],
    )


@pytest.fixture
def second_day(lake):
    """Return a lake refreshed after day one, with day two's rows in Bronze but not yet processed."""
    append_to_bronze(lake, FIRST_DAY_ROWS)
    refresh_all(lake, utc_time("03 00:00"))
    append_to_bronze(lake, SECOND_DAY_ROWS)
    return lake


def test_daily_runs_insert_videos_once_and_never_update_them(second_day):
    refresh_all(second_day, utc_time("04 00:00"))
    refresh_all(second_day, utc_time("05 00:00"))
    assert_gold_is_complete(second_day)
    assert (
        second_day.spark.read.parquet(
            second_day.gold("trending_leaderboard").path
        ).count()
        == 4
    )
    silver_df = second_day.silver.read()
    assert_rows(
        silver_df.groupBy("ingestion_time").count(),
        [(utc_time("03 00:00"), 2), (utc_time("04 00:00"), 2)],
    )
    assert_rows(
        top_videos(silver_df).select("rank", "video_id"),
        [(1, "d"), (2, "b"), (3, "c"), (4, "a")],
    )


def test_incremental_refresh_matches_full_refresh_without_rereading_files(lake):
    append_to_bronze(lake, FIRST_DAY_ROWS)
    refresh_all(lake, incremental=True)
    for processed_file in Path(lake.bronze.path).rglob("*.parquet"):
        processed_file.write_text("made up to fail any job that reads it")
    append_to_bronze(lake, SECOND_DAY_ROWS)
    with interrupted_before_write(1):
        refresh_all(lake, incremental=True)
    assert_gold_is_complete(lake)


def test_point_in_time_state_and_hourly_view_delta(spark):
    bronze_df = make_bronze_df(spark, *FIRST_DAY_ROWS, *SECOND_DAY_ROWS)
    assert_rows(
        select_counters(state_as_of(bronze_df, utc_time("02 10:59:59"))),
        [("a", 150, 12), ("b", 300, 0)],
    )
    assert_rows(
        select_counters(state_as_of(bronze_df, utc_time("02 09:59:59.999999"))),
        [("b", 310, 0)],
    )
    assert_rows(
        hourly_view_delta(bronze_df),
        [
            ("a", utc_time("02 10:00"), 150, None, None),
            ("a", utc_time("02 13:00"), 400, 250, 3),
            ("b", utc_time("02 09:00"), 310, None, None),
            ("b", utc_time("02 10:00"), 300, -10, 1),
            ("c", utc_time("02 13:00"), 300, None, None),
            ("d", utc_time("02 13:00"), 300, None, None),
        ],
    )


def test_each_stage_is_retried_once(second_day):
    with interrupted_before_write(1, 4):
        refresh_all(second_day)
    assert_gold_is_complete(second_day)


def test_gold_is_unchanged_if_silver_fails(second_day):
    paths_before = set(Path(second_day.base, "gold").rglob("*"))
    with interrupted_before_write(1, 2), pytest.raises(SimulatedInterruption):
        refresh_all(second_day)
    assert set(Path(second_day.base, "gold").rglob("*")) == paths_before


def test_rerun_recovers_from_interruption_between_gold_writes(second_day):
    with interrupted_before_write(3), pytest.raises(SimulatedInterruption):
        refresh_all(second_day, retries=0)
    refresh_all(second_day)
    assert_gold_is_complete(second_day)


def test_missing_bronze_fails_the_job(lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh_silver(lake)
    assert not lake.silver.exists()


def test_corrupt_silver_fails_the_job(lake):
    append_to_bronze(lake, FIRST_DAY_ROWS)
    Path(lake.silver.path).mkdir(parents=True)
    Path(lake.silver.path, "part-0.parquet").write_text("made up to be corrupt")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh_silver(lake)
    assert [file.name for file in Path(lake.silver.path).rglob("*.parquet")] == [
        "part-0.parquet"
    ]


@pytest.mark.parametrize("label", ["channel_performance", "../silver/videos", ""])
def test_unknown_gold_labels_are_rejected(lake, label):
    with pytest.raises(ValueError, match="Unknown Gold table"):
        read_gold(lake, label)


def test_upsert_keeps_latest_row_and_recovers_from_interruption(second_day):
    with interrupted_before_write(1), pytest.raises(SimulatedInterruption):
        upsert_silver(second_day)
    assert_rows(
        select_counters(second_day.silver.read()), EXPECTED_FIRST_OBSERVATIONS[:2]
    )

    outcomes_df = upsert_silver(second_day).select("video_id", "viewcount", "outcome")
    assert_rows(
        outcomes_df,
        [
            ("a", 400, "updated"),
            ("b", 300, "kept"),
            ("c", 300, "inserted"),
            ("d", 300, "inserted"),
        ],
    )
    rows_before = collect_rows(second_day.silver.read())
    assert_rows(upsert_silver(second_day).select("outcome").distinct(), [("kept",)])
    assert_rows(second_day.silver.read(), rows_before)


def test_upsert_creates_silver(lake):
    append_to_bronze(lake, FIRST_DAY_ROWS)
    upsert_silver(lake)
    assert_rows(select_counters(lake.silver.read()), [("a", 150, 12), ("b", 300, 0)])


def test_backfill_matches_daily_runs(lake):
    append_to_bronze(lake, FIRST_DAY_ROWS, SECOND_DAY_ROWS)
    catch_up_silver(lake, utc_time("03 23:59"))
    assert_rows(select_counters(lake.silver.read()), EXPECTED_FIRST_OBSERVATIONS[:2])
    with interrupted_before_write(2), pytest.raises(SimulatedInterruption):
        catch_up_silver(lake, utc_time("09 12:00"))
    catch_up_silver(lake, utc_time("09 12:00"))
    assert_rows(select_counters(lake.silver.read()), EXPECTED_FIRST_OBSERVATIONS)
    assert_rows(
        lake.silver.read().groupBy("ingestion_time").count(),
        [(utc_time("03 00:00"), 2), (utc_time("04 00:00"), 2)],
    )


def test_late_arriving_hour_updates_next_hour_delta(spark, lake):
    merge_observed_growth(lake, make_bronze_df(spark, *FIRST_DAY_ROWS))
    changes_df = merge_observed_growth(lake, make_bronze_df(spark, *SECOND_DAY_ROWS))
    assert_rows(
        changes_df.filter("video_id = 'b'"),
        [
            ("b", utc_time("02 09:00"), 310, None, "inserted"),
            ("b", utc_time("02 10:00"), 300, -10, "updated"),
        ],
    )
    assert merge_observed_growth(
        lake, make_bronze_df(spark, *SECOND_DAY_ROWS)
    ).isEmpty()
    recomputed_df = hourly_view_delta(
        make_bronze_df(spark, *FIRST_DAY_ROWS, *SECOND_DAY_ROWS)
    )
    assert_rows(
        observed_growth_table(lake).read(),
        collect_rows(recomputed_df.drop("hours_elapsed")),
    )


def test_merge_reads_only_adjacent_date_partitions(spark, lake):
    history_rows = [
        make_bronze_row("a", f"{day:02} 10:00", day * day) for day in (1, 3, 7, 9, 11)
    ]
    merge_observed_growth(lake, make_bronze_df(spark, *history_rows))
    for day in ("01", "09"):
        (pruned_file,) = Path(observed_growth_table(lake).table.path).glob(
            f"date=2024-03-{day}/*.parquet"
        )
        pruned_file.write_text("made up to fail any job that reads it")
    new_rows_df = make_bronze_df(
        spark,
        make_bronze_row("a", "05 10:00", 25),
        make_bronze_row("a", "12 10:00", 144),
    )
    changes_df = merge_observed_growth(lake, new_rows_df)
    assert_rows(
        changes_df.select(F.day("hour"), "view_delta"), [(5, 16), (7, 24), (12, 23)]
    )


def test_compaction_preserves_added_columns_and_source_table(spark, lake):
    append_to_bronze(lake, FIRST_DAY_ROWS)
    lake.bronze.append(
        make_bronze_df(spark, FIRST_DAY_ROWS[0]).withColumn("chart_id", F.lit(4))
    )
    compacted_table = lake.table("bronze", "compacted")
    compact_bronze(lake.bronze, compacted_table)
    partitions = {path.name for path in Path(compacted_table.path).glob("obs_date=*")}
    assert partitions == {"obs_date=2024-03-02", "obs_date=__HIVE_DEFAULT_PARTITION__"}
    assert_rows(
        compacted_table.read().filter("viewcount = 100").select("chart_id", "copies"),
        [(None, 2), (4, 1)],
    )
    assert lake.bronze.read().count() == 6


def test_row_count_mismatch_raises():
    with pytest.raises(RowCountError, match="Copies: 3 rows instead of 4"):
        require_row_count("Copies", 3, 4)


def test_expiry_counts_every_dropped_row_once(lake):
    summary_table = lake.table("bronze", "expired")
    append_to_bronze(lake, FIRST_DAY_ROWS, SECOND_DAY_ROWS)
    for write_number in (1, 2):
        with interrupted_before_write(write_number), pytest.raises(
            SimulatedInterruption
        ):
            expire_bronze(lake.bronze, summary_table, utc_time("03 00:00"))
        assert lake.bronze.read().count() == 9

    expire_bronze(lake.bronze, summary_table, utc_time("03 00:00"))
    assert_rows(
        lake.bronze.read(), collect_rows(make_bronze_df(lake.spark, *SECOND_DAY_ROWS))
    )
    paths_before = set(Path(lake.base).rglob("*"))
    expire_bronze(lake.bronze, summary_table, utc_time("03 00:00"))
    assert set(Path(lake.base).rglob("*")) == paths_before

    append_to_bronze(lake, [make_bronze_row("e", "05 00:00", 1)])
    expire_bronze(lake.bronze, summary_table, utc_time("04 00:00"))
    assert_rows(lake.bronze.read().select("video_id"), [("e",)])
    assert_rows(expired_summary(summary_table).select(F.sum("expired_rows")), [(9,)])
    assert_rows(
        expired_summary(summary_table).filter("video_id = 'a'"),
        [
            (
                "a",
                date(2024, 3, 2),
                4,
                utc_time("02 10:00"),
                utc_time("02 13:00"),
                100,
                400,
                30,
            )
        ],
    )


def test_expiry_is_visible_to_all_readers_and_preserves_concurrent_appends(
    spark, lake, monkeypatch
):
    with as_another_process():
        append_to_bronze(
            lake,
            FIRST_DAY_ROWS,
            [make_bronze_row("e", "03 01:00", 1), make_bronze_row("f", "03 02:00", 1)],
        )
    original_swap_in = staging.swap_in

    def append_then_swap(*args):
        monkeypatch.undo()
        append_to_bronze(
            lake,
            [
                make_bronze_row("g", "03 03:00", 1),
                make_bronze_row("archived", "01 00:00", 1),
            ],
        )
        original_swap_in(*args)

    monkeypatch.setattr(staging, "swap_in", append_then_swap)
    (retired_path,) = expire_bronze(lake.bronze, lake.expired, utc_time("03 02:00"))
    assert not list(Path(lake.bronze.path).glob("landed_date=2024-03-02/*")) and list(
        Path(retired_path).rglob("*.parquet")
    )
    refresh_silver_incrementally(lake)
    for df in (
        lake.bronze.read(),
        spark.read.parquet(lake.bronze.path),
        lake.silver.read(),
    ):
        assert_rows(df.select("video_id"), [("f",), ("g",), ("archived",)])

    expire_bronze(lake.bronze, lake.expired, utc_time("03 02:00"))
    assert lake.bronze.read().count() == 2
    assert_rows(expired_summary(lake.expired).select(F.sum("expired_rows")), [(7,)])


@pytest.mark.parametrize("stop", [2, 3, 5])
def test_erasure_cascades_by_video_id_but_not_by_channel_alias(spark, lake, stop):
    append_to_bronze(
        lake,
        [
            make_bronze_row("renamed", "02 09:00", 1, channel="old"),
            make_bronze_row("only in silver", "02 09:00", 1),
        ],
    )
    refresh_silver(lake)
    lake.bronze.delete(F.col("video_id") == "only in silver")
    other_videos = [
        ("only in silver", "south"),
        ("kept", "old"),
        ("spaced", "north "),
        (None, None),
    ]
    second_batch = [("renamed", "north"), (None, "north"), *other_videos]
    append_to_bronze(
        lake,
        [
            make_bronze_row(video_id, "02 10:00", 2, channel=name)
            for video_id, name in second_batch
        ],
    )
    refresh_all(lake)

    with interrupted_before_write(stop), pytest.raises(SimulatedInterruption):
        erase_channel(lake, "north")
    erase_channel(lake, "north")
    assert_rows(
        spark.read.parquet(lake.bronze.path).select("video_id", "channel"),
        other_videos[1:],
    )
    for table in (lake.silver, lake.gold("trending_leaderboard")):
        assert_rows(
            spark.read.parquet(table.path).select("video_id", "channel"),
            other_videos[1:3],
        )


def test_interrupted_run_is_logged_once_with_complete_counts(spark, lake, topic):
    append_to_bronze(
        lake,
        [make_bronze_row("old", "01 00:00", 1), make_bronze_row("a", "02 00:00", 1)],
    )
    topic.mirror(
        make_envelopes_df(
            spark,
            [
                make_message(make_bronze_row(video_id, "02 10:00", 5))
                for video_id in "aab"
            ]
            + [b"junk"],
        )
    )
    with interrupted_before_write(9), pytest.raises(SimulatedInterruption):
        run_lake(topic, lake, utc_time("09 00:00"))
    for run_time in ("09 00:00", "09 00:00", "10 00:00"):
        run_lake(topic, lake, utc_time(run_time))
    assert_rows(
        run_log(lake).read(),
        [
            (utc_time("09 00:00"), 4, 3, 1, 5, 3, 3),
            (utc_time("10 00:00"), 0, 0, 5, 0, 3, 3),
        ],
    )


def test_expiry_rejects_future_cutoff(lake):
    with pytest.raises(ValueError, match="must be in the past"):
        expire_bronze(
            lake.bronze, lake.table("bronze", "expired"), datetime(9999, 1, 1)
        )


def test_insert_only_merge_adds_intact_rows_and_one_null_key_row_per_run(
    spark, odd_export
):
    merged_df = refinement.merge_insert_only(spark, odd_export)
    inserted_rows = [
        row for row in collect_rows(merged_df) if row[-1] >= utc_time("15 00:00")
    ]
    assert_rows(
        merged_df,
        query_export(odd_export, render_statement("silver_rows")) + inserted_rows,
    )

    source_rows_sql = f"""
        SELECT video_id, title, channel, published, viewcount, likecount, ingested_at, processing_time
        FROM ({render_statement("timed_bronze")})
    """
    assert {row[:-1] for row in inserted_rows} <= set(
        query_export(odd_export, source_rows_sql)
    )
    new_ids_sql = "SELECT video_id FROM bronze_observations WHERE video_id NOTNULL EXCEPT SELECT video_id FROM silver_videos"
    expected = [
        (video_id, utc_time("15 00:00"))
        for (video_id,) in query_export(odd_export, new_ids_sql)
    ]
    expected += [(None, utc_time("15 00:00")), (None, utc_time("16 00:00"))]
    assert sorted(((row[0], row[-1]) for row in inserted_rows), key=repr) == sorted(
        expected, key=repr
    )
