"""Jobs that publish saved API responses to the topic or flatten them into tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.analytics.silver import cast_to_silver_types
from trendlake.sources.lake import AnyTable
from trendlake.sources.messages import encode_messages
from trendlake.sources.responses import (
    explode_body_items,
    flatten_items,
    is_json_object,
    select_item_fields,
    read_bodies,
    explode_response_items,
    scan_poll_items,
)
from trendlake.sources.topics import Topic


def publish_messages(df: DataFrame, topic: Topic) -> None:
    """Publish the seven message columns of each row as one JSON message."""
    topic.publish(encode_messages(df))


def publish_responses(responses_df: DataFrame, topic: Topic) -> None:
    """Publish one message per video listed in raw responses. Failed and malformed responses are skipped."""
    publish_messages(flatten_items(explode_response_items(responses_df)), topic)


def flatten_saved_polls(folder: str, table: AnyTable) -> None:
    """Overwrite `table` with one typed row per chart position from a folder of JSON polls."""
    items_df = scan_poll_items(table.spark, folder)
    flattened_df = flatten_items(
        items_df, keep=["poll_id", "chart_position", "chart_id", "fetched_at"]
    )
    table.overwrite(cast_to_silver_types(flattened_df).drop("ingested_at"))


def load_response_files(
    folder: str, items_table: AnyTable, rejects_table: AnyTable
) -> None:
    """Load raw API response files; see `read_bodies` for the supported file layouts.

    Args:
        items_table: Overwritten with one row per listed video, including its chart position. Duplicate and invalid
            items are kept.
        rejects_table: Overwritten with the source file and raw text of each body that is not a complete JSON object.
    """
    bodies_df = read_bodies(items_table.spark, folder)
    rejects_table.overwrite(bodies_df.filter(~is_json_object(F.col("response_body"))))
    items_table.overwrite(
        select_item_fields(explode_body_items(bodies_df), ["chart_position"])
    )
