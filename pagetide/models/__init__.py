"""Forecasting, prediction and clustering models.

Each model first aggregates the records to sufficient statistics, so fitting never rescans them.
"""
