"""Runners for the live tables, and their equivalent SQL queries."""
