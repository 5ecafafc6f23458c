"""Date expressions. Timestamps are UTC TIMESTAMP_NTZ, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date

from brandledger.functions.expressions import literal, matches

# Accepted date formats for plan month labels, each with a regex the label must match in full.
MONTH_LABEL_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy-MM": r"\d{4}-\d\d",
    "yyyyMM": r"\d{6}",
    "MMM-yyyy": r"[A-Za-z]{3}-\d{4}",
    "MMM yyyy": r"[A-Za-z]{3} \d{4}",
}


def truncate_to_day(timestamp: str) -> str:
    """Return the calendar date of `timestamp`."""
    return f"CAST({timestamp} AS date)"


def week_of(timestamp: str, start_weekday: str) -> str:
    """Return the latest `start_weekday`, such as Sunday, on or before `timestamp`."""
    return (
        f"next_day(date_sub({truncate_to_day(timestamp)}, 7), {literal(start_weekday)})"
    )


def truncate_to_month(timestamp: str) -> str:
    """Return the first day of the month containing `timestamp`."""
    return f"trunc({truncate_to_day(timestamp)}, 'month')"


def truncate_to_period(timestamp: str, unit: str) -> str:
    """Truncate `timestamp` to the start date of its `day`, `week` (Monday) or `month`."""
    return (
        truncate_to_day(timestamp)
        if unit == "day"
        else f"trunc({truncate_to_day(timestamp)}, {literal(unit)})"
    )


def is_leap_day(timestamp: str) -> str:
    """Check whether `timestamp` falls on 29 February, which has no equivalent in the next year."""
    return f"(month({timestamp}) = 2 AND day({timestamp}) = 29)"


def to_local_date(utc_timestamp: str, time_zone: str) -> str:
    """Convert a UTC timestamp to its local date in `time_zone`, accounting for daylight saving."""
    return truncate_to_day(
        f"convert_timezone('UTC', {literal(time_zone)}, {utc_timestamp})"
    )


def local_midnight_in_utc(day: date, time_zone: str) -> str:
    """Return the start of `day` in `time_zone` as a UTC constant, allowing predicate pushdown."""
    return f"convert_timezone({literal(time_zone)}, 'UTC', CAST({literal(day)} AS timestamp_ntz))"


def parse_month_label(label: str) -> str:
    """Parse a manually entered month label to the first day of that month, or null if invalid.

    Leading and trailing spaces are ignored, as is any text after a full date.
    """
    trimmed = f"substr(trim({label}), 1, 10)"
    branches = " ".join(
        f"WHEN {matches(trimmed, rf'^{regex}\z')} THEN try_to_date({trimmed}, {literal(date_format)})"
        for date_format, regex in MONTH_LABEL_FORMATS.items()
    )
    # Reject year 0000, which Spark accepts even though it is not a valid calendar year.
    is_year_zero = matches(trimmed, r"\b0000")
    return truncate_to_month(f"CASE WHEN {is_year_zero} THEN NULL {branches} END")
