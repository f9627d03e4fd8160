"""Structured Streaming jobs that keep the clean series, results and battery balances current."""

__all__ = []
