"""Helpers shared by the tests."""

from __future__ import annotations


def rows(df):
    """Collected rows as plain tuples, sorted for order-free comparison."""
    got = [tuple(r) for r in df.collect()]
    return sorted(got, key=lambda r: tuple((x is None, str(x)) for x in r))
