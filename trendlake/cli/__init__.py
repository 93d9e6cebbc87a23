"""Command-line interface with one command per job, for scheduled or manual runs."""

from collections.abc import Sequence

from trendlake.cli.commands import build_parser
from trendlake.cli.context import Context, UsageError
from trendlake.session import build_session
from trendlake.sources.delta import DELTA_SETTINGS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The process exits with a non-zero status if the job fails."""
    parser = build_parser()
    args = parser.parse_args(argv)
    settings = DELTA_SETTINGS if getattr(args, "format", None) == "delta" else {}
    try:
        args.command(Context(build_session(settings=settings), args))
    except UsageError as error:
        parser.error(str(error))
