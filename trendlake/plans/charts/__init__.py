"""Runs and reference SQL for chart reports."""
