"""Reusable DataFrame operators: dedup rules, ranking, profiling, data quality,
sketches and graph algorithms."""
