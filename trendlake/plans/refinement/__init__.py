"""Runs and reference SQL for refining Bronze into Silver and Gold."""
