"""Date configuration for a churn study: snapshot calendar, chronological splits and label horizon."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from holdfast.functions.sql import literal


def month_number(day: date) -> int:
    """Return the number of calendar months from January 1970 to the month of ``day``."""
    return (day.year - 1970) * 12 + day.month - 1


def month_start(number: int) -> date:
    """Return the first day of the month with the given :func:`month_number`."""
    years, month = divmod(number, 12)
    return date(1970 + years, month + 1, 1)


def shift_month(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` months and return the first day of the resulting month."""
    return month_start(month_number(day) + months)


@dataclass(frozen=True)
class Period:
    """An inclusive range of snapshot dates."""

    first: date
    last: date

    @property
    def months(self) -> range:
        """The month numbers that the period spans."""
        return range(month_number(self.first), month_number(self.last) + 1)

    def holds(self, column: str = "snapshot_date") -> str:
        """Return a SQL predicate that checks ``column`` is within the period. Supports predicate pushdown."""
        return (
            f"({column} >= {literal(self.first)} AND {column} <= {literal(self.last)})"
        )


@dataclass(frozen=True)
class Timeline:
    """The snapshot calendar, train/validation/test splits and label horizon.

    ``maturity_cutoff`` is the date through which event data is assumed complete. Labels whose horizon ends
    after it are immature.
    """

    calendar: Period = Period(date(2023, 8, 1), date(2026, 8, 1))
    train: Period = Period(date(2024, 9, 1), date(2025, 8, 1))
    validation: Period = Period(date(2025, 9, 1), date(2026, 2, 1))
    test: Period = Period(date(2026, 3, 1), date(2026, 6, 1))
    maturity_cutoff: date = date(2026, 7, 1)
    horizon_days: int = 30

    def __post_init__(self) -> None:
        if not (
            self.train.last < self.validation.first
            and self.validation.last < self.test.first
        ):
            raise ValueError(
                "train, validation and test must follow each other without overlap"
            )
        if self.horizon_days < 1:
            raise ValueError("the label horizon must be at least one day")
        if any(
            period.first.day != 1 or period.last.day != 1
            for period in (self.calendar, *self.splits.values())
        ):
            raise ValueError(
                "the calendar and the splits must start and end on the first day of a month"
            )

    @classmethod
    def from_file(cls, path: str) -> Timeline:
        """Load a timeline from a TOML file. All fields are optional, and each period is a pair of dates."""
        fields = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{
                name: Period(*value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )

    @property
    def splits(self) -> dict[str, Period]:
        """The three splits keyed by name, in chronological order."""
        return {"train": self.train, "validation": self.validation, "test": self.test}

    def covers(self, *split_names: str) -> str:
        """Return a SQL predicate that checks ``snapshot_date`` is in any of the named splits (default: all)."""
        return " OR ".join(
            self.splits[name].holds() for name in split_names or self.splits
        )

    @property
    def history(self) -> Period:
        """The event history period: the calendar plus a one-month lookback for the first snapshot."""
        return Period(shift_month(self.calendar.first, -1), self.calendar.last)


DEFAULT_TIMELINE = Timeline()
