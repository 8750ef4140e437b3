"""Forecasting and prediction models, trained with joins and aggregations and stored as tables."""
