"""Structured Streaming jobs for live alerting and metrics."""
