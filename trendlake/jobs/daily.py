"""Jobs that orchestrate several layers in sequence."""

import logging
import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from trendlake.jobs.gold import refresh_gold
from trendlake.jobs.silver import refresh_silver, refresh_silver_incrementally
from trendlake.sources.lake import Lake
from trendlake.sources.topics import FolderTopic
from trendlake.streaming.ingest import ingest_bronze, publish_response_stream

_log = logging.getLogger(__name__)


def _run_stage(
    name: str, stage: Callable[[], None], retries: int, retry_delay_seconds: float
) -> None:
    for _ in range(retries):
        try:
            return stage()
        except Exception:
            _log.warning(
                "The %s stage failed; trying again in %s s",
                name,
                retry_delay_seconds,
                exc_info=True,
            )
            time.sleep(retry_delay_seconds)
    return stage()


def refresh_all(
    lake: Lake,
    clock: datetime | None = None,
    *,
    incremental: bool = False,
    retries: int = 1,
    retry_delay_seconds: float = 0,
) -> None:
    """Run the daily refresh: Silver first, then Gold if Silver succeeded.

    Both stages are idempotent, so a failed stage is retried and the next run recovers from an interrupted one.

    Args:
        incremental: Read only the Bronze data added since the last incremental run.
    """
    silver_stage = refresh_silver_incrementally if incremental else refresh_silver
    _run_stage(
        "Silver", lambda: silver_stage(lake, clock), retries, retry_delay_seconds
    )
    _run_stage("Gold", lambda: refresh_gold(lake), retries, retry_delay_seconds)


def responses_to_gold(
    responses_df: DataFrame, lake: Lake, clock: datetime | None = None
) -> None:
    """Process a stream of raw API responses through a topic folder, Bronze, Silver and Gold, under one base path."""
    topic = FolderTopic(lake.spark, lake.path("topics", lake.dataset), lake.dataset)
    publish_response_stream(responses_df, topic, lake).awaitTermination()
    ingest_bronze(topic, lake, clock=clock).awaitTermination()
    refresh_all(lake, clock)
