"""CLI subcommands and their options."""

import json
from argparse import ArgumentParser
from collections.abc import Callable
from datetime import datetime

from trendlake.cli.context import Context
from trendlake.jobs import (
    daily,
    erasure,
    gold,
    maintenance,
    operations,
    publish,
    replay,
    silver,
)
from trendlake.jobs.registry import REPORTS, STREAMS
from trendlake.plans.catalog import RUNS
from trendlake.schemas import MESSAGE, RESPONSE, WIDE_MESSAGE
from trendlake.sources.lake import TABLE_FORMATS
from trendlake.sources.tables import Table
from trendlake.sources.topics import StartOffsets
from trendlake.streaming import ingest

_SILVER_MODES = {
    "insert": silver.refresh_silver,
    "incremental": silver.refresh_silver_incrementally,
    "upsert": silver.upsert_silver,
    "catch-up": silver.catch_up_silver,
}


def _parse_start_offsets(text: str) -> StartOffsets:
    if text in ("earliest", "latest"):
        return text
    return {int(partition): offset for partition, offset in json.loads(text).items()}


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_OPTIONS = {
    "--base": dict(required=True, help="base path of the lake"),
    "--dataset": dict(
        default="videos", help="name of the Bronze and Silver tables (default: videos)"
    ),
    "--format": dict(
        choices=TABLE_FORMATS, default="parquet", help="table format (default: parquet)"
    ),
    "--source": dict(
        help="kafka://host:port[?option=value], or a folder that holds the topic"
    ),
    "--topic": dict(help="name of the topic; a folder that holds only one needs none"),
    "--responses": dict(help="Parquet table of raw API responses"),
    "--polls": dict(help="Parquet table of nested polls"),
    "--clock": dict(
        type=datetime.fromisoformat, help="time of the run, in UTC (default: now)"
    ),
    "--every": dict(
        help="keep running with this trigger interval, such as '10 seconds' (default: stop when done)"
    ),
    "--start": dict(
        type=_parse_start_offsets,
        default="earliest",
        help='earliest, latest or offsets such as {"0": 1200}',
    ),
    "--wide": dict(action="store_true", help="also store commentCount and chart_id"),
    "--mode": dict(
        choices=_SILVER_MODES, default="insert", help="how to merge (default: insert)"
    ),
    "--incremental": dict(
        action="store_true",
        help="read only the Bronze files that are new since the last such run",
    ),
    "--retry-delay": dict(
        type=float,
        default=180,
        help="seconds before a failed stage is retried (default: 180)",
    ),
    "--retention-days": dict(
        type=float, default=7, help="days that Bronze keeps its rows (default: 7)"
    ),
    "--rows": dict(type=int, default=20, help="number of rows to print (default: 20)"),
    "--output": dict(
        help="store the result as a table at this path instead of printing it"
    ),
    "--set": dict(
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    ),
    "channel": dict(help="display name of the channel, exactly as stored"),
    "group": dict(help="name of the consumer group"),
    "label": dict(choices=gold.GOLD_LABELS, help="label of the Gold table"),
    "folder": dict(help="folder to read"),
    "time": dict(
        type=datetime.fromisoformat, help="landing time in UTC, such as 2024-03-08"
    ),
    "report": dict(choices=REPORTS, metavar="report", help="one of: %(choices)s"),
    "table": dict(choices=STREAMS, metavar="table", help="one of: %(choices)s"),
    "run": dict(choices=RUNS, metavar="run", help="one of: %(choices)s"),
}
_LAKE_OPTIONS = ("--base", "--dataset", "--format")
_TOPIC_OPTIONS = ("--source", "--topic")


def _publish(context: Context) -> None:
    """Publish one message per video in the API responses that have not been published yet."""
    responses_df = context.responses.stream(RESPONSE)
    ingest.publish_response_stream(
        responses_df, context.topic, context.lake, context.args.every
    ).awaitTermination()


def _ingest(context: Context) -> None:
    """Stream the topic into Bronze."""
    args = context.args
    schema = WIDE_MESSAGE if args.wide else MESSAGE
    ingest.ingest_bronze(
        context.topic, context.lake, args.every, start=args.start, schema=schema
    ).awaitTermination()


def _consume(context: Context) -> None:
    """Decode a consumer group's unread messages into consumed/<group>."""
    group = context.args.group
    replay.consume(
        context.topic, group, context.commits, context.lake.table("consumed", group)
    )


def _silver(context: Context) -> None:
    """Merge Bronze into Silver."""
    _SILVER_MODES[context.args.mode](context.lake, context.args.clock)


def _gold(context: Context) -> None:
    """Rebuild the three Gold tables from Silver."""
    gold.refresh_gold(context.lake)


def _daily(context: Context) -> None:
    """Refresh Silver and then Gold, retrying a failed stage once."""
    args = context.args
    daily.refresh_all(
        context.lake,
        args.clock,
        incremental=args.incremental,
        retry_delay_seconds=args.retry_delay,
    )


def _end_to_end(context: Context) -> None:
    """Take API responses through a topic folder, Bronze and Silver to Gold."""
    daily.responses_to_gold(
        context.responses.stream(RESPONSE), context.lake, context.args.clock
    )


def _show(context: Context) -> None:
    """Print the first rows of a Gold table."""
    gold.read_gold(context.lake, context.args.label).show(context.args.rows)


def _flatten(context: Context) -> None:
    """Load a folder of JSON polls into silver/chart_positions."""
    publish.flatten_saved_polls(
        context.args.folder, context.lake.table("silver", "chart_positions")
    )


def _load(context: Context) -> None:
    """Load a folder of raw API responses into bronze/listed_videos and bronze/rejected_responses."""
    tables = (
        context.lake.table("bronze", name)
        for name in ("listed_videos", "rejected_responses")
    )
    publish.load_response_files(context.args.folder, *tables)


def _backfill(context: Context) -> None:
    """Add the topic's messages that Bronze has missed."""
    replay.backfill_bronze(context.topic, context.lake)


def _quarantine(context: Context) -> None:
    """Split the topic into bronze/accepted_messages and bronze/quarantined_messages."""
    tables = (
        context.lake.table("bronze", name)
        for name in ("accepted_messages", "quarantined_messages")
    )
    replay.quarantine_messages(context.topic, *tables)


def _compact(context: Context) -> None:
    """Rewrite Bronze by date and without repeats into bronze/compacted."""
    maintenance.compact_bronze(
        context.lake.bronze, context.lake.table("bronze", "compacted")
    )


def _print_unreferenced_folders(folders: list[str]) -> None:
    for folder in folders:
        print(f"No longer part of any table, and safe to delete: {folder}")


def _expire(context: Context) -> None:
    """Replace the Bronze rows that landed before a time by a summary in bronze/expired."""
    _print_unreferenced_folders(
        maintenance.expire_bronze(
            context.lake.bronze, context.lake.expired, context.args.time
        )
    )


def _erase(context: Context) -> None:
    """Remove a channel and all its videos from Bronze, Silver and Gold."""
    _print_unreferenced_folders(
        erasure.erase_channel(context.lake, context.args.channel)
    )


def _operate(context: Context) -> None:
    """Ingest, refresh Silver and Gold, expire old Bronze rows, and log the run in state/run_log."""
    operations.run_lake(
        context.topic, context.lake, context.args.clock, context.args.retention_days
    )


def _growth(context: Context) -> None:
    """Merge the Bronze rows that landed from a time on into gold/observed_growth."""
    gold.merge_observed_growth(
        context.lake, context.lake.landed_since(context.args.time)
    )


def _report(context: Context) -> None:
    """Compute a report and store it as gold/<report>."""
    name = context.args.report
    gold.store_report(
        context.lake, name, context.call(REPORTS[name], context.batch_inputs())
    )


def _stream(context: Context) -> None:
    """Keep a live table up to date."""
    context.call(
        STREAMS[context.args.table], context.stream_inputs()
    ).awaitTermination()


def _dry_run(context: Context) -> None:
    """Run a job or report on a read-only export, without touching any lake."""
    result_df = RUNS[context.args.run](context.spark, context.args.folder)
    if context.args.output:
        Table(context.spark, context.args.output).overwrite(result_df)
    else:
        result_df.show(context.args.rows)


_COMMANDS: dict[str, tuple[Callable[[Context], None], tuple[str, ...]]] = {
    "publish": (_publish, ("--responses", *_TOPIC_OPTIONS, *_LAKE_OPTIONS, "--every")),
    "ingest": (
        _ingest,
        (*_TOPIC_OPTIONS, *_LAKE_OPTIONS, "--every", "--start", "--wide"),
    ),
    "consume": (_consume, ("group", *_TOPIC_OPTIONS, *_LAKE_OPTIONS)),
    "silver": (_silver, (*_LAKE_OPTIONS, "--clock", "--mode")),
    "gold": (_gold, _LAKE_OPTIONS),
    "daily": (_daily, (*_LAKE_OPTIONS, "--clock", "--incremental", "--retry-delay")),
    "end-to-end": (_end_to_end, ("--responses", *_LAKE_OPTIONS, "--clock")),
    "show": (_show, ("label", *_LAKE_OPTIONS, "--rows")),
    "flatten": (_flatten, ("folder", *_LAKE_OPTIONS)),
    "load": (_load, ("folder", *_LAKE_OPTIONS)),
    "backfill": (_backfill, (*_TOPIC_OPTIONS, *_LAKE_OPTIONS)),
    "quarantine": (_quarantine, (*_TOPIC_OPTIONS, *_LAKE_OPTIONS)),
    "compact": (_compact, _LAKE_OPTIONS),
    "expire": (_expire, ("time", *_LAKE_OPTIONS)),
    "erase": (_erase, ("channel", *_LAKE_OPTIONS)),
    "operate": (
        _operate,
        (*_TOPIC_OPTIONS, *_LAKE_OPTIONS, "--clock", "--retention-days"),
    ),
    "growth": (_growth, ("time", *_LAKE_OPTIONS)),
    "report": (
        _report,
        ("report", *_LAKE_OPTIONS, *_TOPIC_OPTIONS, "--responses", "--polls", "--set"),
    ),
    "stream": (
        _stream,
        ("table", *_LAKE_OPTIONS, *_TOPIC_OPTIONS, "--responses", "--every", "--set"),
    ),
    "try": (_dry_run, ("run", "folder", "--output", "--rows")),
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the subcommand's handler as `command`."""
    parser = ArgumentParser(
        prog="trendlake",
        description="Refine trending-video observations with Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
