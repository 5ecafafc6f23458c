"""Immutable business configuration shared by all jobs."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from datetime import date
from pathlib import Path

from brandledger.functions.periods import ReportingCalendar

# Marketplaces included in the reported demand forecast. Names must match the planning system's.
ALLOWED_MARKETPLACES = (
    "Zembrio-US",
    "Zembrio-CA",
    "Zembrio-MX",
    "Zembrio-BR",
    "Galvomart-US",
    "Galvomart-CA",
    "Bidrook",
    "Korvel's",
    "Grovanta",
    "Marlquist",
    "Feirazul",
    "Cartwisp",
    "Tindro+",
    "Clipvio",
)


@dataclass(frozen=True)
class Settings:
    """Report parameters. Jobs never read the system clock, so runs are reproducible."""

    # The reporting date, from which every period is derived.
    as_of: date = date(2026, 2, 11)
    # Start date of the daily sell-through, cancellation, anomaly and reconciliation reports.
    start_day: date = date(2025, 11, 1)
    # The date for which raw order lines are extracted.
    extract_day: date = date(2025, 6, 9)

    # Scorecards use reporting weeks; forecasts and sell-through use planning weeks.
    week_starts_on: str = "Sunday"
    planning_week_starts_on: str = "Monday"
    run_rate_weeks: int = 6
    horizon_weeks: int = 13
    sell_through_weeks: int = 7
    backtest_weeks: int = 12
    stock_calendar_days: int = 56

    # Brand names starting with one of these prefixes are normalized to that prefix.
    brand_rules: tuple[str, ...] = ("Quolvane", "Ortrenza")

    # Scorecard filters, which differ by source.
    countries: tuple[str, ...] = ("US", "CA", "MX", "BR")
    regions: tuple[str, ...] = ("US", "CA")
    allowed_marketplaces: tuple[str, ...] = ALLOWED_MARKETPLACES
    plan_scenario: str = "operating"
    estimate_scenario: str = "estimate"

    # Sell-through report filters.
    home_country: str = "US"
    marketplace_group: str = "Zembrio"
    main_marketplace_id: int = 1

    # Cancellations report filters.
    channel: str = "Zembrio-US"
    time_zone: str = "America/Los_Angeles"
    excluded_brands: tuple[str, ...] = ("Brindlequay", "TORVAXEN")

    # Merges and streams rewrite each "month", "week" or "day" partition a batch touches. Finer
    # partitions mean less rewriting but more files; a table's granularity is fixed at creation.
    merge_period: str = "month"
    # Number of buckets for per-item or per-listing state. Orders are range-partitioned by ID: the
    # first batch is split into this many ranges, subject to a minimum of `order_run_ids` IDs each.
    key_buckets: int = 32
    order_run_ids: int = 100
    # Approximate size of a streaming micro-batch. Each batch includes at least one new file.
    stream_batch_bytes: int = 256 * 2**30

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            expected = type(field.default)
            if type(value) is not expected:
                raise TypeError(
                    f"setting {field.name} must be a {expected.__name__}: {value!r}"
                )
            if (
                field.name.endswith(("_weeks", "_days", "_bytes", "_buckets", "_ids"))
                and value < 1
            ):
                raise ValueError(f"setting {field.name} must be positive: {value}")
        if self.merge_period not in ("month", "week", "day"):
            raise ValueError(f"setting merge_period can't be {self.merge_period!r}")

    @property
    def calendar(self) -> ReportingCalendar:
        """The reporting calendar as of the reporting date."""
        return ReportingCalendar(
            self.as_of,
            self.run_rate_weeks,
            self.horizon_weeks,
            self.week_starts_on,
            self.planning_week_starts_on,
        )

    @classmethod
    def from_toml(cls, path: str | Path, **defaults: object) -> Settings:
        """Load settings from a TOML file's top-level keys, using defaults for missing keys."""
        values = defaults | tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = values.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        return cls(
            **{key: tuple(v) if isinstance(v, list) else v for key, v in values.items()}
        )


DEFAULTS = Settings()
