"""Helpers that render Python values as SQL literals and predicates for string-based expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date


def literal(value: str | float | date | None) -> str:
    """Format a value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value}D" if isinstance(value, float) else str(value)


def in_predicate(column: str, values: Iterable[str | float | date]) -> str:
    """Build a ``column IN (...)`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def or_predicate(predicates: Iterable[str]) -> str:
    """Combine ``predicates`` with ``OR``, or return ``false`` if there are none."""
    return (
        " OR ".join(
            f"({predicate})" for predicate in predicates if predicate != "false"
        )
        or "false"
    )


def not_null_predicate(columns: Iterable[str]) -> str:
    """Build a predicate requiring all ``columns`` to be non-null. Unlike ``dropna``, it supports pushdown to a scan."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)
