"""Data sources and sinks: topics, saved API responses and tables."""
