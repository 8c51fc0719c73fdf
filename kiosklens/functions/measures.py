"""Aggregate expressions shared by all reports. Nulls are ignored and an empty sum is 0."""

from __future__ import annotations


def total(value: str, where: str | None = None) -> str:
    """Sum ``value``, optionally filtered by ``where``; 0 if there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({value}){filter_clause}, 0)"


def seconds_to_micros(seconds: str) -> str:
    """Convert fractional ``seconds`` to whole microseconds, as a decimal so sums cannot overflow."""
    return f"CAST(bigint(rint({seconds} * 1e6)) AS DECIMAL(28, 0))"


def total_seconds(seconds: str) -> str:
    """Sum durations in seconds; 0 if there are no values.

    The sum uses whole microseconds to stay deterministic. A floating-point sum depends on row
    order, which is enough to change a rounded report value or a split in a forest model.
    """
    return f"({total(seconds_to_micros(seconds))} / 1e6)"


def mean_seconds(seconds: str) -> str:
    """Average durations in seconds, independently of row order; null if there are no values."""
    return f"try_divide({total_seconds(seconds)}, count({seconds}))"
