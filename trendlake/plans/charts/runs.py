"""Chart reports for an export."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.analytics import charts
from trendlake.sources.export import Export


def chart_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries, exits and position changes between a chart's polls."""
    return charts.chart_movements(Export(spark, folder).polls)


def chart_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each video's tenure and ranking on each chart."""
    return charts.chart_tenure(Export(spark, folder).polls)


def chart_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Report which charts list videos first and the lag until they appear on other charts."""
    return charts.chart_spread(Export(spark, folder).polls)


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's share of chart slots per day, with totals."""
    return charts.category_share(Export(spark, folder).polls)


def category_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most common tags in each category."""
    return charts.category_top_tags(Export(spark, folder).polls)


def chart_position_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median next-hour view growth for each chart position."""
    return charts.chart_position_growth(Export(spark, folder).polls)
