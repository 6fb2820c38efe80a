"""Reusable DataFrame operators: keep-first dedup, month spines, windows, encoders, metrics."""
