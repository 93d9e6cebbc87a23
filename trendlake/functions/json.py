"""Encoding and strict decoding of JSON objects."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from trendlake.functions.columns import ColumnOrName, to_column, bind_once
from trendlake.schemas import MESSAGE

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}

# Captures a JSON string and its closing quote. Unterminated strings also match, to avoid rescanning the input.
_STRING_PATTERN = r'("(?:[^"\\]++|\\.)*+)("?)'

# Captures the text before the next decimal (a number with a fraction or exponent), then the decimal itself.
# Numbers inside strings or in key position do not count.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)
# Cheap prefilter that rules out nearly all inputs without a decimal.
_DECIMAL_PREFILTER_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"

# Randomly generated per process so that input data cannot spoof it.
_SENTINEL = f"Q{secrets.token_hex(8)}"


def encode_json(*fields: ColumnOrName) -> Column:
    """Encode the fields as a UTF-8 JSON object. Null fields are included, so every object has the same keys."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def decode_utf8(value: ColumnOrName) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(to_column(value).cast("string"))


def quote_decimals(text: Column, marker: str = "") -> Column:
    """Convert JSON numbers with a fraction or exponent to strings, with `marker` on both sides of the value."""

    def quote(json_text: Column) -> Column:
        replaced = F.regexp_replace(
            json_text, _NEXT_DECIMAL_PATTERN, f'$1"{marker}$2{marker}"'
        )
        return F.when(json_text.rlike(_DECIMAL_PREFILTER_PATTERN), replaced).otherwise(
            json_text
        )

    return bind_once(text, quote)


def _parse_with_sentinel(text: Column, element_type: DataType) -> Column:
    """Parse `[<text>, <sentinel object>]` into a struct of that array and the corrupt-record field `faulty`."""
    if isinstance(element_type, StructType):
        element_type = StructType([*element_type, StructField(_SENTINEL, StringType())])
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    return F.from_json(
        wrapped,
        StructType().add(_SENTINEL, ArrayType(element_type)).add("faulty", "string"),
        _STRICT_JSON,
    )


def parse_object(text: ColumnOrName, data_type: str) -> Column:
    """Parse exactly one JSON object into a struct or a map of strings, returning null for any other input.

    `from_json` alone ignores trailing content, and its result for malformed JSON looks like that for `{}`. Parsing an
    array of the text and a sentinel detects both in the same pass: the sentinel is the second element only if the text
    was a single, complete value. When parsing into a struct, the last value of a duplicate key is kept.
    """
    text, element_type = to_column(text), DataType.fromDDL(data_type)

    def extract_object(result: Column) -> Column:
        value, sentinel = (F.get(result[_SENTINEL], index) for index in (0, 1))
        # Spark skips values with a type mismatch, but also some with invalid syntax. To tell them apart, reparse only
        # the corrupt records with an empty schema, which can fail only on syntax errors.
        is_well_formed = result["faulty"].isNull() | bind_once(
            _parse_with_sentinel(text, StructType()),
            lambda reparsed: reparsed["faulty"].isNull(),
        )
        payload = (
            value.dropFields(_SENTINEL)
            if isinstance(element_type, StructType)
            else value
        )
        return F.when(sentinel[_SENTINEL].isNotNull() & is_well_formed, payload)

    return bind_once(_parse_with_sentinel(text, element_type), extract_object)


def parse_message(value: ColumnOrName, schema: str = MESSAGE) -> Column:
    """Parse message bytes into a struct of strings and integers, or null if they are not a UTF-8 JSON object.

    Keys outside `schema` are ignored. A missing key or type mismatch nulls only that field. Non-string values in a
    string field are kept as JSON text. Spark would round any decimals in that text, so they pass through the parser as
    sentinel-wrapped strings.
    """

    def restore_decimals(message: Column) -> Column:
        def strip_sentinel(field: StructField) -> Column:
            field_value = message[field.name]
            return (
                F.regexp_replace(field_value, f'"?{_SENTINEL}"?', "")
                if field.dataType == StringType()
                else field_value
            )

        return F.struct(
            *(
                strip_sentinel(field).alias(field.name)
                for field in StructType.fromDDL(schema)
            )
        )

    def parse(text: Column) -> Column:
        return bind_once(
            parse_object(text, f"STRUCT<{schema}>"),
            lambda message: F.when(
                message.isNotNull() & text.contains(_SENTINEL),
                restore_decimals(message),
            ).otherwise(message),
        )

    return bind_once(quote_decimals(decode_utf8(value), _SENTINEL), parse)


def _infer_json_type(padded_value: Column) -> Column:
    return (
        F.when(padded_value.isNull(), "null")
        .when(padded_value.endswith(" "), "string")
        .when(padded_value.startswith("{"), "object")
        .when(padded_value.startswith("["), "array")
        .when(padded_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def infer_field_types(text: ColumnOrName) -> Column:
    """Return the `json_key` and `json_type` of each top-level field, or null if the text is not a JSON object.

    Spark parses both 12 and "12" to the same string. To tell them apart, JSON strings are first padded with a trailing
    space.
    """
    padded_text = F.regexp_replace(text, _STRING_PATTERN, "$1 $2")

    def describe_field(field: Column) -> Column:
        key = F.left(field["key"], F.length(field["key"]) - 1)
        return F.struct(
            key.alias("json_key"), _infer_json_type(field["value"]).alias("json_type")
        )

    return F.transform(
        F.map_entries(parse_object(padded_text, "MAP<STRING, STRING>")), describe_field
    )
