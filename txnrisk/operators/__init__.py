"""Reusable DataFrame transformations: running aggregates, cleaning, splits, resampling and metrics."""
