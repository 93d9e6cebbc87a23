"""Recover invalid messages that can be repaired unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import evaluate_once, expand_struct
from trendlake.functions.counters import cast_counter
from trendlake.functions.json import decode_utf8, parse_object, quote_decimals
from trendlake.functions.times import format_ingested_at
from trendlake.monitoring.topic import first_field_error, validate_messages
from trendlake.schemas import MESSAGE_COLUMNS, POSITION_COLUMNS

_ZONED_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def _get_field_ignore_case(name: str) -> Column:
    """Return the string value of the first key in `fields` that matches `name` case-insensitively."""
    return F.get(
        F.map_values(F.map_filter("fields", lambda key, _: F.lower(key) == name)), 0
    )


def _repair_counter(text: Column) -> Column:
    return cast_counter(F.regexp_replace(text, r"(?<=\d)\.0+\z", ""))


def _repair_published_at(text: Column) -> Column:
    utc_text = format_ingested_at(
        F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    )
    return F.concat(F.translate(utc_text, " ", "T"), F.lit("Z"))


_FIELD_REPAIRS = {
    "published_at": _repair_published_at,
    "viewcount": _repair_counter,
    "likecount": _repair_counter,
    "ingested_at": lambda text: F.translate(text, "T", " "),
}


def recovered_messages(messages: DataFrame) -> DataFrame:
    """Return the rejected messages that pass validation after repair, with their original rejection `reason`.

    Repairs cover incorrectly cased keys, integer counters that are quoted or written like 5.0, `published_at` values
    with fractional seconds or a UTC offset, and `ingested_at` values with a "T" separator. Missing values are never
    imputed and counters are never rounded. Accepts topic messages or the quarantine table.
    """
    repaired_fields = (
        _FIELD_REPAIRS.get(name, lambda text: text)(_get_field_ignore_case(name)).alias(
            name
        )
        for name in MESSAGE_COLUMNS
    )
    recovered_df = (
        validate_messages(messages)
        .withColumn("reason", evaluate_once(F.col("reason")))
        .filter(F.col("reason").isNotNull())
        .withColumn(
            "fields",
            parse_object(
                quote_decimals(decode_utf8("msg_value")), "MAP<STRING, STRING>"
            ),
        )
        .select(
            *POSITION_COLUMNS,
            "reason",
            evaluate_once(F.struct(*repaired_fields)).alias("message")
        )
        .filter(first_field_error(F.col("message")).isNull())
    )
    return expand_struct(recovered_df, "message")
