"""Reporting periods. Bounds are passed to Spark as literals to enable scan pruning."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from brandledger.functions import dates
from brandledger.functions.expressions import literal

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKS_PER_YEAR = 52
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def add_months(day: date, months: int) -> date:
    """Add `months` to `day`, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    @classmethod
    def weeks_from(cls, first: date, weeks: int) -> Period:
        """Create a period of `weeks` weeks starting on `first`."""
        return cls(first, first + weeks * WEEK - DAY)

    @classmethod
    def weeks_before(cls, end: date, weeks: int) -> Period:
        """Create a period of `weeks` weeks ending the day before `end`."""
        return cls(end - weeks * WEEK, end - DAY)

    @classmethod
    def days_through(cls, last: date, days: int) -> Period:
        """Create a period of `days` days ending on `last`."""
        return cls(last - (days - 1) * DAY, last)

    @classmethod
    def since(cls, first: date) -> Period:
        """Create a period starting on `first`, with no upper bound."""
        return cls(first, date.max)

    @classmethod
    def through(cls, last: date) -> Period:
        """Create a period ending on `last`, with no lower bound."""
        return cls(date.min, last)

    @property
    def end(self) -> date:
        """The exclusive end date: the first day after the period."""
        return self.last + DAY

    @property
    def week_count(self) -> int:
        """The number of whole weeks in the period."""
        return (self.end - self.first) // WEEK

    def weeks_earlier(self, weeks: int = WEEKS_PER_YEAR) -> Period:
        """Shift the period back by `weeks` weeks (364 days by default), preserving weekdays."""
        return Period(self.first - weeks * WEEK, self.last - weeks * WEEK)

    def year_earlier(self) -> Period:
        """Shift the period back one calendar year, mapping 29 February to the 28th."""
        return Period(add_months(self.first, -12), add_months(self.last, -12))

    def whole_months(self) -> Period:
        """Expand the period to calendar month boundaries."""
        return Period(
            self.first.replace(day=1), add_months(self.last.replace(day=1), 1) - DAY
        )

    def months(self) -> list[Period]:
        """Return a full-month period for each calendar month that overlaps this period."""
        count = (
            12 * (self.last.year - self.first.year)
            + self.last.month
            - self.first.month
            + 1
        )
        month_dates = [add_months(self.first, offset) for offset in range(count)]
        return [Period(day, day).whole_months() for day in month_dates]

    def week_starts(self) -> list[date]:
        """Return the start date of each whole week, counting from the period's first day."""
        return [self.first + weeks * WEEK for weeks in range(self.week_count)]

    def contains(self, timestamp: str) -> str:
        """Build a predicate that checks whether a date or timestamp column is in the period."""
        lower_bound = (
            f"{timestamp} >= {literal(self.first)}" if self.first > date.min else "true"
        )
        upper_bound = (
            f"{timestamp} < {literal(self.end)}" if self.last < date.max else "true"
        )
        return f"({lower_bound} AND {upper_bound})"

    def every(self, unit: str) -> str:
        """Build a date array expression from `first` to `last`, stepping by day, week or month."""
        return (
            f"sequence({literal(self.first)}, {literal(self.last)}, INTERVAL 1 {unit})"
        )


def span_start(timestamp: str, periods: Iterable[Period]) -> str:
    """Build an expression for the start date of the span containing `timestamp`.

    The boundaries of `periods` split the timeline into disjoint spans. Grouping by span start keeps
    every sum over these periods exact, with a few groups per key instead of one per day. Null
    timestamps and those before all periods yield null.
    """
    boundaries = sorted(
        {day for period in periods for day in (period.first, period.end)}
    )
    starts = ["NULL", *map(literal, boundaries)]
    branches = " ".join(
        f"WHEN {timestamp} < {literal(end)} THEN {start}"
        for end, start in zip(boundaries, starts)
    )
    return f"CASE {branches} WHEN {timestamp} IS NOT NULL THEN {starts[-1]} END"


@dataclass(frozen=True)
class ReportingCalendar:
    """The comparison periods used by reports, relative to an as-of date.

    The current week is excluded from both the actuals and the horizon.
    """

    as_of: date
    run_rate_weeks: int
    horizon_weeks: int
    week_starts_on: str
    planning_week_starts_on: str

    def __post_init__(self) -> None:
        for weekday in (self.week_starts_on, self.planning_week_starts_on):
            if weekday not in WEEKDAYS:
                raise ValueError(
                    f"a week must start on one of {WEEKDAYS}, not on {weekday!r}"
                )

    def week_of(self, timestamp: str) -> str:
        """Build an expression for the start date of the reporting week containing `timestamp`."""
        return dates.week_of(timestamp, self.week_starts_on)

    def planning_week_of(self, timestamp: str) -> str:
        """Build an expression for the start date of the planning week containing `timestamp`."""
        return dates.week_of(timestamp, self.planning_week_starts_on)

    def complete_weeks(self, weeks: int) -> Period:
        """Return the last `weeks` complete reporting weeks."""
        return Period.weeks_before(self._latest(self.week_starts_on), weeks)

    def complete_planning_weeks(self, weeks: int) -> Period:
        """Return the last `weeks` complete planning weeks."""
        return Period.weeks_before(self._latest(self.planning_week_starts_on), weeks)

    def complete_weeks_since(self, start_date: date) -> Period:
        """Return the complete reporting weeks that began on or after `start_date`."""
        return self.complete_weeks(Period(start_date, self.last_week.last).week_count)

    @property
    def last_week(self) -> Period:
        """The last complete reporting week."""
        return self.complete_weeks(1)

    @property
    def trailing(self) -> Period:
        """The trailing weeks averaged to compute the run rate."""
        return self.complete_weeks(self.run_rate_weeks)

    @property
    def ytd(self) -> Period:
        """The year to date through last week. Rolls over only once a week ends in the new year."""
        last_day = self.last_week.last
        return Period(date(last_day.year, 1, 1), last_day)

    @property
    def horizon(self) -> Period:
        """The window for forecast and plan totals, starting after the current week."""
        return Period.weeks_from(self.last_week.end + WEEK, self.horizon_weeks)

    @property
    def plan_months(self) -> Period:
        """The horizon expanded to calendar month boundaries."""
        return self.horizon.whole_months()

    @property
    def prior_plan_months(self) -> Period:
        """The plan months one year earlier, including any leap day."""
        return self.plan_months.year_earlier().whole_months()

    def month(self, offset: int = 0) -> Period:
        """Return the calendar month `offset` months after the as-of month."""
        day = add_months(self.as_of, offset)
        return Period(day, day).whole_months()

    def compared_periods(self) -> dict[str, tuple[Period, Period]]:
        """Return (current, prior-year) period pairs by name.

        Week-based periods shift back 364 days; the others shift back one calendar year.
        """
        return {
            "last_week": (self.last_week, self.last_week.weeks_earlier()),
            "trailing": (self.trailing, self.trailing.weeks_earlier()),
            "ytd": (self.ytd, self.ytd.year_earlier()),
            "horizon": (self.horizon, self.horizon.weeks_earlier()),
            "plan_months": (self.plan_months, self.prior_plan_months),
        }

    def _latest(self, weekday: str) -> date:
        return self.as_of - (self.as_of.weekday() - WEEKDAYS.index(weekday)) % 7 * DAY
