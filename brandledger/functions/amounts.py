"""Arithmetic on money and units. Sums stay exact; only the final division is floating point."""

from __future__ import annotations


def cast_to_money(amount: str) -> str:
    """Cast `amount` to the decimal type used for monetary totals."""
    return f"CAST({amount} AS decimal(38, 2))"


def rate(amount: str) -> str:
    """Cast `amount` to the decimal type used for forecast and plan unit totals."""
    return f"CAST({amount} AS decimal(38, 4))"


def total(amount: str, where: str | None = None) -> str:
    """Sum `amount` over the rows matching `where`, returning 0 if there are no non-null values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({amount}){filter_clause}, 0)"


def safe_divide(dividend: str, divisor: str | int) -> str:
    """Divide as doubles, returning null for a zero divisor and normalising -0.0 to 0.0."""
    return f"(try_divide(double({dividend}), double({divisor})) + 0D)"


def growth_rate(current: str, prior: str) -> str:
    """Return the change as a fraction of `prior`, or null if `prior` is null or 0."""
    return safe_divide(f"{current} - {prior}", prior)


def divide_to_cents(amount: str, count: str) -> str:
    """Divide a monetary amount by a positive integer, rounding to cents, half away from zero.

    Decimal division rounds to six places first, so a value just under half a cent could be
    rounded up. Integer division avoids this double rounding.
    """
    cents = f"(abs({amount}) * 200 + {count}) div (2 * {count})"
    return cast_to_money(f"if({amount} < 0, -0.01, 0.01) * ({cents})")
