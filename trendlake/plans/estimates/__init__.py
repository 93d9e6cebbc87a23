"""Runs and reference SQL for models and sketches."""
