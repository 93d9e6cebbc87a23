"""Reference DuckDB SQL for the runs' expected results, over views named after the export's tables.

Each statement is stored next to its run; this package holds the shared subqueries. The statements favour readability
over scalability, so that they serve as an independent check on the Spark code.
"""

import re
from collections.abc import Callable
from functools import cache
from importlib import resources

# Maps run names to shared statements. All other runs use the statement with their own name.
_SHARED_STATEMENTS = {
    "append_evolving": "bronze_schema_evolution",
    "append_stream": "bronze_rows",
    "create_if_absent": "silver_rows",
    "decode_utf8": "message_texts",
    "flatten_items": "item_messages",
    "overwrite_table": "channel_performance",
    "publish_messages": "item_messages",
    "read_gold": "hourly_growth",
    "read_gold_table": "trending_leaderboard",
    "replay_messages": "message_fields",
    "resume_stream": "message_texts",
    "scan_api_items": "item_texts",
    "scan_table": "bronze_rows",
    "stream_messages": "message_texts",
    "stream_trending_spells": "trending_spells",
}


@cache
def _load_sql_files() -> dict[str, str]:
    folders = (
        entry
        for entry in resources.files("trendlake.plans").iterdir()
        if entry.is_dir()
    )
    files = (
        file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def render_statement(name: str) -> str:
    """Render `<name>.sql`, recursively replacing each `{{other}}` placeholder with that statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_statement(match[1])})",
        _load_sql_files()[name],
    )


def get_statement_for_run(run: Callable) -> str | None:
    """Return a run's reference SQL, or None if its result is nondeterministic or cannot be expressed in SQL."""
    name = _SHARED_STATEMENTS.get(run.__name__, run.__name__)
    return render_statement(name) if name in _load_sql_files() else None
