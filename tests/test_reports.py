"""Test reports against small, hand-computed examples. The malformed API responses are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import utc_time, make_bronze_df, make_df, make_bronze_row
from tests.comparing import assert_rows
from trendlake.analytics import channels, charts, lifecycle, network
from trendlake.models.curves import early_curves
from trendlake.monitoring import bronze, polls
from trendlake.operators import joins
from trendlake.schemas import POLL, RESPONSE


def make_hourly_bronze_df(spark, hourly_counts):
    """Build a Bronze DataFrame with the given row count for each hour, starting on March 1."""
    hours = (
        utc_time("01 00:00") + timedelta(hours=hour)
        for hour, count in enumerate(hourly_counts)
        for _ in range(count)
    )
    return make_bronze_df(spark, *({"processing_time": hour} for hour in hours))


def test_long_outage_is_reported_for_its_full_duration(spark):
    drops_df = bronze.bronze_volume_drops(
        make_hourly_bronze_df(spark, [8] * 24 + [1, 0] * 18 + [2] * 12),
        utc_time("04 00:00"),
    )
    assert_rows(
        drops_df,
        [
            (utc_time("02 00:00") + timedelta(hours=hour), 1 - hour % 2, 8.0)
            for hour in range(36)
        ],
    )


def test_ongoing_outage_is_reported(spark):
    drops_df = bronze.bronze_volume_drops(
        make_hourly_bronze_df(spark, [900, 6, 8, 10]), utc_time("01 06:59")
    )
    assert_rows(
        drops_df, [(utc_time("01 04:00"), 0, 9.0), (utc_time("01 05:00"), 0, 9.0)]
    )


@pytest.mark.parametrize(
    "fast_clock",
    [
        [],
        [make_bronze_row("ahead", "02 19:00", 1, processing_time=utc_time("02 12:00"))],
    ],
)
def test_clock_skew_does_not_end_other_trending_sessions(spark, fast_clock):
    hours_by_video = {
        "before": ["00"],
        "brief": ["04", "05"],
        "long": ["04", "06"],
        "running": ["10", "12"],
    }
    rows = [
        make_bronze_row(video_id, f"02 {hour}:00", 1)
        for video_id, hours in hours_by_video.items()
        for hour in hours
    ]
    survival_df = lifecycle.trending_survival(make_bronze_df(spark, *rows, *fast_clock))
    assert_rows(
        survival_df.filter("hours > 0"), [(1, 1, 0, 3, 2 / 3), (2, 1, 1, 2, 1 / 3)]
    )


def test_each_response_has_one_outcome(spark):
    bodies_by_outcome = {
        "unreadable": [None, '{"items": [1]', "[]"],
        "empty_charts": ["{}", '{"items": null}', '{"items": [ ]}', '{"Items": [1]}'],
        "good": [
            '{"items": "x"}',
            '{"items": "[]"}',
            '{"items": {"id": 1}}',
            '{"items": ""}',
            '{"items": [1, null]}',
        ],
    }
    responses = [
        (None, "{}"),
        (403, "{}"),
        (500, None),
        *((200, body) for bodies in bodies_by_outcome.values() for body in bodies),
    ]
    responses_df = make_df(
        spark,
        [(1, 7, utc_time("02 10:00"), *response) for response in responses],
        RESPONSE,
    )
    assert_rows(
        polls.poll_health(responses_df), [(7, date(2024, 3, 2), 1, 2, 3, 4, 5, 2)]
    )


def test_poll_outage_counts_failures_within_its_interval(spark):
    statuses = {
        "00:00:00": 200,
        "02:00:00": 200,
        "03:00:00": 500,
        "04:00:00": None,
        "04:00:01": 200,
        "09:00:00": 403,
    }
    responses_df = make_df(
        spark,
        [
            (1, 7, utc_time(f"02 {time}"), status, "{}")
            for time, status in statuses.items()
        ],
        RESPONSE,
    )
    assert_rows(
        polls.poll_outages(responses_df),
        [(7, utc_time("02 02:00"), utc_time("02 04:00:01"), 7201, 2)],
    )


def test_row_is_out_of_order_only_if_a_newer_event_arrived_earlier(spark):
    timestamps = [
        ("12:00", "02 12:00"),
        ("11:30", "02 12:00"),
        ("11:00", "02 13:00"),
        ("10:59:59", "03 00:00"),
    ]
    rows = [
        make_bronze_row(
            "a", f"02 {event_time}", 1, processing_time=utc_time(arrival_time)
        )
        for event_time, arrival_time in timestamps
    ]
    arrivals_df = bronze.out_of_order_arrivals(
        make_bronze_df(spark, *rows, rows[2], make_bronze_row("b", "02 23:00", 1))
    )
    assert_rows(
        arrivals_df,
        [(date(2024, 3, 2), 5, 2, 0, 3600), (date(2024, 3, 3), 1, 1, 1, 3601)],
    )


def test_video_lifecycle_with_two_sessions_and_three_title_versions(spark):
    observations = [
        ("01 10:15", 5, "A"),
        ("01 12:15", 9, "B"),
        ("01 15:15", 8, "B"),
        ("01 15:45", 7, "A"),
    ]
    bronze_df = make_bronze_df(
        spark,
        *(
            make_bronze_row("a", time, views, title=title)
            for time, views, title in observations
        ),
    )
    assert_rows(
        lifecycle.video_lifecycle(bronze_df),
        [("a", utc_time("01 10:15"), utc_time("01 15:45"), 2, 9000, 9, 7200)],
    )
    assert_rows(
        lifecycle.video_metadata_history(bronze_df).select(
            "version_no", "title", "valid_from", "valid_to"
        ),
        [
            (1, "A", utc_time("01 10:15"), utc_time("01 12:15")),
            (2, "B", utc_time("01 12:15"), utc_time("01 15:45")),
            (3, "A", utc_time("01 15:45"), None),
        ],
    )


def test_cohorts_count_returning_videos(spark):
    days_by_video = {"a": "123", "b": "13", "c": "1", "d": "1", "e": "2"}
    bronze_df = make_bronze_df(
        spark,
        *(
            make_bronze_row(video_id, f"0{day} 10:00", 1)
            for video_id, days in days_by_video.items()
            for day in days
        ),
    )
    cohorts_df = lifecycle.trending_cohorts(bronze_df).select(
        F.day("cohort_date"), "days_later", "retention"
    )
    assert_rows(cohorts_df, [(1, 0, 1.0), (1, 1, 0.25), (1, 2, 0.5), (2, 0, 1.0)])


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_early_growth_curves_use_max_views_within_each_second(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    observations = zip(
        ["01 18:00", "01 18:00", "01 21:00", "02 00:00", "02 06:00", "02 07:00"],
        [90, 100, 110, 150, 200, 900],
    )
    assert_rows(
        early_curves(
            make_bronze_df(spark, *(make_bronze_row("a", *obs) for obs in observations))
        ),
        [("a", 0.1, 0.5, 0.5)],
    )


def make_chart_item(video_id, channel_id, channel_title=None):
    return {
        "id": video_id,
        "snippet": {"channelid": channel_id, "channeltitle": channel_title},
    }


def test_co_trending_channels_counts_shared_polls(spark):
    poll_channels = [(1, "xy"), (1, "xxy"), (2, "yx"), (2, "xz")]
    rows = [
        (
            1,
            chart_id,
            utc_time("01 00:00"),
            [make_chart_item("v", channel) for channel in channel_ids],
        )
        for chart_id, channel_ids in poll_channels
    ]
    pairs_df = network.co_trending_channels(make_df(spark, rows, POLL))
    assert_rows(pairs_df, [("x", "y", 3, 2, 0.75), ("x", "z", 1, 1, 0.25)])


def test_channel_id_resolution_uses_first_matching_rule(spark):
    chart_entries = [
        ("listed", "c1", "shared"),
        ("x", "c2", "shared"),
        ("y", "c3", "old"),
        ("z", None, "z"),
    ]
    items = [make_chart_item(*entry) for entry in chart_entries]
    channels_by_video = {
        "listed": ["shared"],
        "vague": ["shared"],
        "renamed": ["old", "new"],
        "later": ["new"],
        "z": ["z", None],
    }
    rows = (
        make_bronze_row(video_id, "02 10:00", 1, channel=name)
        for video_id in channels_by_video
        for name in channels_by_video[video_id]
    )
    bronze_df = make_bronze_df(spark, *rows)
    assert_rows(
        network.resolve_channel_ids(
            bronze_df, make_df(spark, [(1, 1, utc_time("01 00:00"), items)], POLL)
        ),
        [
            ("listed", "c1", "video", 1),
            ("vague", None, "name", 2),
            ("renamed", "c3", "name", 1),
            ("later", "c3", "alias", 1),
            ("z", None, "none", 0),
        ],
    )


def test_movements_tenure_and_spread_of_two_charts(spark):
    snapshots = [
        (1, "10:00", "ab"),
        (1, "10:30", "bac"),
        (1, "15:00", "bc"),
        (2, "11:00", "ac"),
    ]
    rows = [
        (
            poll_id,
            chart_id,
            utc_time(f"01 {time}"),
            [make_chart_item(video_id, "x") for video_id in video_ids],
        )
        for poll_id, (chart_id, time, video_ids) in enumerate(snapshots)
    ]
    polls_df = make_df(spark, rows, POLL)
    assert_rows(
        charts.chart_movements(polls_df).select("poll_id", "video_id", "movement"),
        [
            (1, "a", "down"),
            (1, "b", "up"),
            (1, "c", "entered"),
            (2, "a", "left"),
            (2, "c", "up"),
        ],
    )
    assert_rows(
        charts.chart_tenure(polls_df).filter("chart_id = 1").drop("chart_id"),
        [
            ("a", 2, 1, 9000, 1800, 1.8),
            ("b", 3, 1, 9000, 7200, 1.2),
            ("c", 2, 2, 7200, 0, 3.0),
        ],
    )
    assert_rows(charts.chart_spread(polls_df), [(1, 2, 2, 2700.0)])


def test_channel_reports_with_a_rename_and_hidden_likes(spark):
    bronze_df = make_bronze_df(
        spark,
        make_bronze_row("a", "01 10:00", 100, channel="old"),
        make_bronze_row("a", "01 11:00", 130, channel="old"),
        make_bronze_row("a", "02 10:00", 300, likecount=30),
        make_bronze_row("b", "02 10:00", 100, likecount=0),
        make_bronze_row("c", "02 10:00", 10, likecount=5, channel="south"),
    )
    assert_rows(
        channels.channel_engagement(bronze_df),
        [("north", 2, 1, 400, 0.1, 2), ("south", 1, 1, 10, 0.5, 1)],
    )
    assert_rows(
        channels.channel_daily_growth(bronze_df).withColumn(
            "obs_date", F.day("obs_date")
        ),
        [("north", 1, 1, 30, 30), ("north", 2, 2, 170, 200), ("south", 2, 1, 0, 0)],
    )
    assert_rows(
        channels.channel_top_videos(bronze_df, k=1),
        [
            ("north", 1, "a", 300, 0.75),
            ("old", 1, "a", 130, 1.0),
            ("south", 1, "c", 10, 1.0),
        ],
    )
