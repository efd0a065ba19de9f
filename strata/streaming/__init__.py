"""Structured Streaming pickup of daily files into bronze Parquet tables, and summaries
kept up to date from those tables one micro-batch at a time."""

__all__ = [
]
