"""Forecasting, estimation and clustering models trained on the observation history."""
