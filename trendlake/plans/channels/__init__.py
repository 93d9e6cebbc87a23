"""Runs and reference SQL for channel reports."""
