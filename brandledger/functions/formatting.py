"""Number formatting for the scorecard."""

from __future__ import annotations

from brandledger.functions.amounts import growth_rate


def format_whole_number(amount: str) -> str:
    """Format `amount` like `-1,235`, rounding half away from zero and preserving nulls.

    Rounding to six places first prevents floating-point error from affecting ties.
    """
    return f"format_number(round(CAST({amount} AS decimal(38, 6))), 0)"


def format_percent_change(current: str, prior: str) -> str:
    """Format the percent change like `12%`: `0%` if unchanged, null if `prior` is null or 0."""
    return f"concat({format_whole_number('100 * ' + growth_rate(current, prior))}, '%')"
