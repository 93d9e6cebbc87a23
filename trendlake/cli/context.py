"""Resolve CLI options into the tables, topics and parameters that a job takes."""

import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from trendlake.schemas import BRONZE, COMMIT, POLL, RESPONSE, SILVER
from trendlake.sources.lake import AnyTable, Lake
from trendlake.sources.tables import Table
from trendlake.sources.topics import Topic, open_topic

# Parsers for `--set` values, keyed by the parameter's type annotation. Numbers and lists are parsed as JSON.
_VALUE_PARSERS = {
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    date: date.fromisoformat,
    str: str,
}


class UsageError(ValueError):
    """Raised when a job's CLI options are missing or invalid."""


def _parse_value(parameter: inspect.Parameter, text: str) -> Any:
    try:
        return _VALUE_PARSERS.get(parameter.annotation, json.loads)(text)
    except ValueError as error:
        raise UsageError(f"Cannot read {parameter.name}={text}: {error}") from error


@dataclass(frozen=True)
class Context:
    """The Spark session and parsed arguments of the running command."""

    spark: SparkSession
    args: Namespace

    @property
    def lake(self) -> Lake:
        """The lake under `--base`."""
        return Lake(self.spark, self.args.base, self.args.dataset, self.args.format)

    @property
    def topic(self) -> Topic:
        """The topic `--topic` at `--source`."""
        return open_topic(self.spark, self._required("source"), self.args.topic)

    @property
    def responses(self) -> Table:
        """The raw API responses at `--responses`."""
        return Table(self.spark, self._required("responses"))

    @property
    def commits(self) -> AnyTable:
        """The committed offsets of the topic's consumer groups."""
        return self.lake.table("state", "consumer_commits")

    def batch_inputs(self) -> dict[str, Callable[[], Any]]:
        """Return lazy loaders for report inputs, keyed by parameter name."""
        return {
            "bronze": lambda: self.lake.bronze.read(BRONZE),
            "silver": lambda: self.lake.silver.read(SILVER),
            "messages": lambda: self.topic.read(),
            "commits": lambda: self.commits.read(COMMIT),
            "responses": lambda: self.responses.read(RESPONSE),
            "polls": lambda: Table(self.spark, self._required("polls")).read(POLL),
            "sketches": lambda: self.lake.gold("daily_video_sketches").read(),
        }

    def stream_inputs(self) -> dict[str, Callable[[], Any]]:
        """Return lazy loaders for streaming job inputs, keyed by parameter name."""
        layers = (self.lake.bronze, self.lake.silver)
        return {
            "bronze": lambda: self.lake.bronze.stream(BRONZE),
            "responses": lambda: self.responses.stream(RESPONSE),
            "known": lambda: [
                table.read("video_id STRING") for table in layers if table.exists()
            ],
            "topic": lambda: self.topic,
            "lake": lambda: self.lake,
            "every": lambda: self.args.every,
        }

    def call(self, job: Callable, inputs: Mapping[str, Callable[[], Any]]) -> Any:
        """Call a job, injecting `inputs` by parameter name and taking the remaining arguments from `--set`."""
        parameters = inspect.signature(job).parameters
        settable = [name for name in parameters if name not in inputs]
        provided = dict(self.args.set)
        required = {
            name
            for name in settable
            if parameters[name].default is inspect.Parameter.empty
        }
        if not required <= set(provided) <= set(settable):
            raise UsageError(
                f"With --set, this job needs {sorted(required)} and accepts {settable}"
            )
        values = {
            name: _parse_value(parameters[name], text)
            for name, text in provided.items()
        }
        return job(
            **{name: inputs[name]() for name in parameters if name in inputs}, **values
        )

    def _required(self, option: str) -> str:
        if (value := getattr(self.args, option)) is None:
            raise UsageError(f"This job needs --{option}")
        return value
