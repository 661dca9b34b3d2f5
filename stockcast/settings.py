"""Planning configuration: calendar, sheet headers, smoothing weights and stock policy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

MONTHS_PER_YEAR = 12
# File name suffixes that upload tools use while an upload is in progress.
IN_PROGRESS_SUFFIXES = (".part", "._COPYING_")


@dataclass(frozen=True)
class Calendar:
    """Analysis window in whole years. The last year is the test year; the following one is the plan year."""

    first_year: int = 2016
    last_year: int = 2020

    def __post_init__(self) -> None:
        if self.last_year < self.first_year:
            raise ValueError(f"The calendar ends before it starts: {self}")

    @property
    def years(self) -> int:
        return self.last_year - self.first_year + 1

    @property
    def months(self) -> int:
        return self.years * MONTHS_PER_YEAR

    @property
    def first_month(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_month(self) -> date:
        return date(self.last_year, MONTHS_PER_YEAR, 1)

    @property
    def test_start(self) -> date:
        return date(self.last_year, 1, 1)

    @property
    def plan_year(self) -> int:
        return self.last_year + 1

    @property
    def plan_months(self) -> list[date]:
        return [
            date(self.plan_year, month, 1) for month in range(1, MONTHS_PER_YEAR + 1)
        ]

    def through_plan_year(self) -> Calendar:
        """Return a calendar extended to include the plan year."""
        return Calendar(self.first_year, self.plan_year)


@dataclass(frozen=True)
class HeaderConfig:
    """The three column headers that identify a ledger's layout, and how many rows to scan for them."""

    date: str = "DATE"
    description: str = "ITEM DESCRIPTION"
    department: str = "DEPARTMENT"
    probe_rows: int = 12


@dataclass(frozen=True)
class SmoothingWeights:
    """Holt-Winters smoothing parameters for level (alpha), trend (beta) and seasonality (gamma)."""

    alpha: float = 0.3
    beta: float = 0.1
    gamma: float = 0.2

    def __post_init__(self) -> None:
        if not all(0 <= weight <= 1 for weight in (self.alpha, self.beta, self.gamma)):
            raise ValueError(f"Smoothing weights must lie between 0 and 1: {self}")


@dataclass(frozen=True)
class StockPolicy:
    """Working days, costs and days of cover used to compute order quantities and reorder points.

    ``holding_rate`` is the annual holding cost per unit, as a fraction of its price. The cost per order
    is ``order_fee`` if set, and otherwise ``order_rate`` times the item's annual revenue.
    """

    weekdays: int = 261
    holidays: int = 15
    holding_rate: float = 0.3
    order_rate: float = 0.05
    order_fee: float | None = None
    lead_days: float = 30.0
    safety_days: float = 1.5


@dataclass(frozen=True)
class Settings:
    """Configuration for a monthly run.

    * ``strict`` fails the run on the first invalid file or malformed row instead of quarantining it.
    * ``keep_ids`` reuses item ids from earlier runs that also had it enabled, instead of reassigning them.
    * ``in_sample`` makes the published reports evaluate the seasonal model used for the plan, whose
      training data includes the test year. Otherwise, all models are compared on a holdout year.
    * ``exclude_above_zero_pct`` excludes items from the forecast if their percentage of zero-sales
      months exceeds this threshold, in addition to those on the manual exclusion list.
    * ``unfinished_endings`` lists the suffixes of in-progress uploads. All other files are read.
    """

    calendar: Calendar = Calendar()
    headings: HeaderConfig = HeaderConfig()
    policy: StockPolicy = StockPolicy()
    strict: bool = False
    keep_ids: bool = False
    in_sample: bool = True
    exclude_above_zero_pct: float | None = None
    unfinished_endings: Sequence[str] = IN_PROGRESS_SUFFIXES

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a nested mapping, such as parsed TOML. Missing keys use their defaults."""
        sections = {
            "calendar": Calendar,
            "headings": HeaderConfig,
            "policy": StockPolicy,
        }
        parsed = {
            name: section_cls(**config.get(name, {}))
            for name, section_cls in sections.items()
        }
        return cls(**{**config, **parsed})
