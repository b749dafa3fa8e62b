"""Structured Streaming loads: each newly landed file processed once."""
