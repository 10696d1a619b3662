"""Reusable column expressions and per-entity sequence helpers."""
