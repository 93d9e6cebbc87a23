"""Helpers for building the DataFrames used by the operators."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from trendlake.sources.scratch import materialize


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan. Unlike `createDataFrame`, it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id`, cast to long, and the sanitised `text`."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitise_text().alias("text")
    )


def pack_documents(docs_df: DataFrame, **derived: Column) -> DataFrame:
    """Pack all columns into a `document` struct and add the `derived` columns. Unpack with `select("document.*")`.

    Nesting prevents name collisions between the caller's columns and an operator's intermediate columns.
    """
    return docs_df.select(
        F.struct("*").alias("document"),
        *(column.alias(name) for name, column in derived.items())
    )


def with_row_ids(docs_df: DataFrame) -> DataFrame:
    """Return packed documents with sanitised `text` and a unique `row` id ordered by `doc_id` (nulls last), then text.

    If `doc_id` is unique and non-null, it is used as the row id. Otherwise the rows have no unique key, so they are
    sorted, assigned ids and materialized.
    """
    ambiguous_ids_df = (
        docs_df.groupBy("doc_id")
        .count()
        .filter((F.col("count") > 1) | F.col("doc_id").isNull())
    )
    if ambiguous_ids_df.isEmpty():
        return pack_documents(
            docs_df, row=F.col("doc_id").cast("long"), text=sanitise_text()
        )
    sorted_df = docs_df.orderBy(F.asc_nulls_last("doc_id"), "text")
    materialized_df = materialize(
        pack_documents(sorted_df, row=F.monotonically_increasing_id())
    )
    return materialized_df.withColumn("text", sanitise_text("document.text"))
