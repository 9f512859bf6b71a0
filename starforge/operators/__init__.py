"""Keyed loads, surrogate keys, joins, windows, OLAP and quality checks."""
