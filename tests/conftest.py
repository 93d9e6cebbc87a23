"""Shared fixtures: the Spark session, temporary lakes and input exports."""

import os
from pathlib import Path

import pytest
from pyspark.find_spark_home import _find_spark_home

from tests.odd_export import write_edge_case_export
from trendlake import FolderTopic, Lake, build_session
from trendlake.sources.delta import DELTA_SETTINGS


@pytest.fixture(scope="session")
def spark():
    # A half-hour UTC offset and a DST transition on 10 March 2024 expose any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    if any(Path(_find_spark_home(), "jars").glob("delta-spark*.jar")):
        settings |= DELTA_SETTINGS
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_values = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), key_buckets=4)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"), "charts")


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample exports")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_export(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_export(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("odd_export")
    write_edge_case_export(export_dir)
    return str(export_dir)
