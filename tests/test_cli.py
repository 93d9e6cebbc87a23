"""Tests for the CLI, from ingesting raw API responses to building reports."""

import shlex
from unittest.mock import patch

import pytest

from tests.comparing import assert_matches_sql
from trendlake import Table
from trendlake.cli import main
from trendlake.jobs.gold import observed_growth_table
from trendlake.jobs.operations import run_log
from trendlake.jobs.registry import STREAMS
from trendlake.plans.sql import render_statement
from trendlake.sources.export import Export
from trendlake.sources.responses import save_bodies, save_polls


@pytest.fixture
def command(lake, topic, odd_export):
    def run(command_line):
        options = {
            "TOPIC": f"--source {topic.path}",
            "RESPONSES": f"--responses {odd_export}/api_responses.parquet",
        }
        main([*shlex.split(command_line.format(**options)), "--base", lake.base])

    return run


@pytest.fixture
def landed(command):
    command("publish {RESPONSES} {TOPIC}")
    command("ingest {TOPIC}")


def test_pipeline_runs_from_responses_to_dashboard(
    command, landed, lake, odd_export, capsys
):
    command("publish {RESPONSES} {TOPIC}")
    command("ingest {TOPIC} --wide --start '{{\"0\": 5}}'")
    command("daily --clock 2024-03-18")
    assert_matches_sql(
        lake.bronze.read().drop("processing_time"),
        odd_export,
        render_statement("publish_chart_messages"),
    )
    assert_matches_sql(
        lake.gold("hourly_growth").read(),
        odd_export,
        render_statement("responses_to_gold"),
    )
    command("show 'Channel Performance' --rows 2")
    assert "avg_likes" in capsys.readouterr().out


def test_end_to_end_in_one_command(command, lake, odd_export):
    command("end-to-end {RESPONSES}")
    assert_matches_sql(
        lake.gold("hourly_growth").read(),
        odd_export,
        render_statement("responses_to_gold"),
    )


def test_maintenance_commands(command, landed, lake):
    row_count = lake.bronze.read().count()
    for command_line in (
        "consume console {TOPIC}",
        "backfill {TOPIC}",
        "quarantine {TOPIC}",
        "compact",
        "expire 2024-03-08",
    ):
        command(command_line)
    command("growth 2024-03-01")
    assert (
        lake.bronze.read().count()
        == lake.table("consumed", "console").read().count()
        == row_count
    )
    assert not observed_growth_table(lake).read().isEmpty()


def test_reports_resolve_inputs_and_parameters_by_name(
    command, landed, lake, odd_export
):
    command("silver --mode upsert")
    command("gold")
    command("report top_videos --set k=3")
    command("report state_as_of --set at=2024-03-01")
    command("report views_at_age --set ages=[1,2]")
    command("report poll_health {RESPONSES}")
    assert lake.gold("top_videos").read().count() == 3
    assert lake.gold("state_as_of").read().isEmpty()
    assert lake.gold("views_at_age").read().select("age_hours").distinct().count() == 2
    assert_matches_sql(
        lake.gold("poll_health").read(), odd_export, render_statement("poll_health")
    )


def test_every_stream_starts_by_target_table_name(command, landed, lake):
    for name in STREAMS:
        command(f"stream {name} {{TOPIC}} {{RESPONSES}}")
        assert any(
            lake.table(layer, name).exists() for layer in ("bronze", "silver", "gold")
        )


def test_flattens_saved_polls(spark, command, lake, odd_export, tmp_path):
    save_polls(Export(spark, odd_export).polls, str(tmp_path / "polls"))
    command(f"flatten {tmp_path / 'polls'}")
    assert_matches_sql(
        lake.table("silver", "chart_positions").read(),
        odd_export,
        render_statement("flatten_chart_polls"),
    )


def test_load_operate_and_erase_commands(spark, command, lake, odd_export, tmp_path):
    save_bodies(Export(spark, odd_export).responses, str(tmp_path / "saved"))
    command(f"load {tmp_path / 'saved'}")
    assert_matches_sql(
        lake.table("bronze", "listed_videos").read(),
        odd_export,
        render_statement("load_response_files"),
    )
    for command_line in (
        "publish {RESPONSES} {TOPIC}",
        "operate {TOPIC} --retention-days 1",
        "erase 'a '",
    ):
        command(command_line)
    assert 0 < lake.bronze.read().count() < run_log(lake).read().first()["bronze_rows"]


def test_delta_format_configures_session_extension_and_catalog():
    with patch(
        "trendlake.cli.build_session", side_effect=SystemExit
    ) as mock_build_session, pytest.raises(SystemExit):
        main(["gold", "--base", "anywhere", "--format", "delta"])
    assert mock_build_session.call_args.kwargs["settings"] == {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    }


def test_try_command_runs_against_export(spark, odd_export, tmp_path):
    main(["try", "top_videos", odd_export, "--output", str(tmp_path)])
    assert_matches_sql(
        Table(spark, str(tmp_path)).read(), odd_export, render_statement("top_videos")
    )


@pytest.mark.parametrize(
    ("line", "hint"),
    [
        ("ingest", "needs --source"),
        ("report state_as_of", "needs ['at']"),
        ("report top_videos --set size=3", "accepts ['k']"),
        ("report top_videos --set k=three", "k=three"),
        ("show Silver", "invalid choice"),
    ],
)
def test_invalid_arguments_exit_with_helpful_error(command, capsys, line, hint):
    with pytest.raises(SystemExit):
        command(line)
    assert hint in capsys.readouterr().err
