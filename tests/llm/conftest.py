"""Fixtures for the corpus operators."""

from importlib import resources

import duckdb
import pytest

from tests.comparing import assert_rows


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )


@pytest.fixture(scope="session")
def sample_corpus(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture
def assert_matches_statement(sample_corpus):
    """Return a function that checks a result against a SQL file run on the sample, using only the query's columns."""

    def assert_matches(result_df, query_name):
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS FROM '{sample_corpus}/documents.parquet'"
            )
            expected = connection.execute(
                resources.files("trendlake.llm")
                .joinpath(f"{query_name}.sql")
                .read_text()
            )
            assert_rows(
                result_df.select(*(column for column, *_ in expected.description)),
                expected.fetchall(),
            )

    return assert_matches
