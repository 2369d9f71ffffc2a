"""Shared DataFrame operators that remain exact and parallel on skewed data."""
