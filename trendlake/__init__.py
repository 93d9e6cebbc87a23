"""Bronze, Silver and Gold tables for streams of trending-video observations, on Apache Spark."""

from trendlake.session import build_session
from trendlake.sources.lake import Lake
from trendlake.sources.tables import Table
from trendlake.sources.topics import FolderTopic, KafkaTopic

__all__ = ["FolderTopic", "KafkaTopic", "Lake", "Table", "build_session"]
