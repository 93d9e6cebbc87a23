"""Runs and reference SQL for ingesting API responses into the topic and Bronze."""
