"""Runnable queries: each takes ``(spark, path)`` and returns a DataFrame."""
