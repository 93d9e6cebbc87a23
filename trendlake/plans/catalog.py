"""Registry of all runs on an export, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans.channels import runs as channels
from trendlake.plans.charts import runs as charts
from trendlake.plans.estimates import runs as estimates
from trendlake.plans.health import runs as health
from trendlake.plans.ingestion import runs as ingestion
from trendlake.plans.refinement import runs as refinement
from trendlake.plans.steps import runs as steps
from trendlake.plans.streams import runs as streams
from trendlake.plans.videos import runs as videos

Run = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a run.
RUNS: dict[str, Run] = {
    name: function
    for module in (
        ingestion,
        refinement,
        videos,
        channels,
        charts,
        health,
        streams,
        estimates,
        steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
