"""Helpers for safely building Spark SQL expression strings."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | int | float | date) -> str:
    """Render a Python value as a SQL literal, escaping strings to prevent SQL injection."""
    if isinstance(value, str):
        # Also escape the brace in `${`, which would trigger Spark's variable substitution.
        return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL constant for {value!r}")


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate for `value`, or `false` if `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def matches(text: str, pattern: str) -> str:
    """Build an RLIKE predicate that searches `text` for `pattern`. Null input yields null."""
    return f"({text} RLIKE {literal(pattern)})"


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for `select`, `groupBy` and `agg` from `alias="expression"` pairs."""
    return [F.expr(f"{expr} AS `{alias}`") for alias, expr in expressions.items()]
