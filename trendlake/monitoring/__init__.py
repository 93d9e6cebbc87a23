"""Health reports for the pollers, the topic and the tables."""
