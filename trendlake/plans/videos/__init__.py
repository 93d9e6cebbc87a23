"""Runners for the video reports, and their equivalent SQL queries."""
