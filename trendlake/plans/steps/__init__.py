"""Runs and reference SQL for individual pipeline steps."""
