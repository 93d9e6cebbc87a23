"""Serialization and deserialization of observation messages, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.columns import expand_struct
from trendlake.functions.json import encode_json, parse_message
from trendlake.schemas import MESSAGE


def encode_messages(df: DataFrame, schema: str = MESSAGE) -> DataFrame:
    """Serialize each row to a JSON `msg_value` with every field of `schema`, using the schema's casing for keys."""
    fields = (
        F.col(field_name.lower()).alias(field_name)
        for field_name in StructType.fromDDL(schema).names
    )
    return df.select(encode_json(*fields).alias("msg_value"))


def decode_messages(
    messages: DataFrame, schema: str = MESSAGE, keep: Sequence[str] = ()
) -> DataFrame:
    """Deserialize each message into a row with the envelope columns in `keep` and the fields of `schema`.

    No messages are dropped. Malformed messages have null in every `schema` field.
    """
    return expand_struct(
        messages.select(*keep, parse_message("msg_value", schema).alias("message")),
        "message",
    )
