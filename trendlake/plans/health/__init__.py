"""Runs and reference SQL for health reports."""
