"""The filters that a dashboard user can set."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date, timedelta

from demandyard.functions.dates import month_end


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def last_days(cls, today: date, days: int) -> Period:
        """Return the period starting ``days`` days before ``today``. It also includes future-dated facts."""
        return cls(first=today - timedelta(days=days))

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        return cls(day.replace(day=1), month_end(day))

    def spanning(self, other: Period) -> Period:
        """Return the shortest period that covers both periods."""
        start = self.first and other.first and min(self.first, other.first)
        return Period(start, self.last and other.last and max(self.last, other.last))

    def within(self, other: Period) -> Period:
        """Return the intersection of the two periods."""
        starts = filter(None, (self.first, other.first))
        ends = filter(None, (self.last, other.last))
        return Period(max(starts, default=None), min(ends, default=None))

    def condition(self) -> str:
        """Build a SQL predicate on the fact table, including ``month_start`` to enable partition pruning."""
        predicates = []
        if self.first:
            predicates += [
                f"demand_date >= DATE '{self.first}'",
                f"month_start >= DATE '{self.first.replace(day=1)}'",
            ]
        if self.last:
            predicates += [
                f"demand_date <= DATE '{self.last}'",
                f"month_start <= DATE '{self.last}'",
            ]
        return " AND ".join(predicates) or "true"


# The allowed values for a slicer on a product or retailer column.
Members = Sequence[str | int | None]


@dataclass(frozen=True)
class Slicers:
    """Optional filters, each named after its column.

    A fact must match one of the selected values of every active slicer. Strings are compared exactly. Nulls,
    including those from a missing dimension row, match only if ``None`` is selected.
    """

    demand_date: Period | None = None
    promotion_flag: bool | None = None
    us_region: Members | None = None
    channel: Members | None = None
    retailer_id: Members | None = None
    account_status: Members | None = None
    category: Members | None = None
    brand: Members | None = None
    sku: Members | None = None
    pack_type: Members | None = None
    segment: Members | None = None
    shelf_life_days: Members | None = None
    customer_name: Members | None = None

    def __post_init__(self) -> None:
        for name, value in self.chosen().items():
            if not isinstance(value, (Period, bool)):
                object.__setattr__(
                    self,
                    name,
                    (value,) if isinstance(value, (str, int)) else tuple(value),
                )

    def chosen(self) -> dict[str, Period | bool | Members]:
        """Return the active slicers, keyed by column name."""
        field_values = {field.name: getattr(self, field.name) for field in fields(self)}
        return {
            name: value for name, value in field_values.items() if value is not None
        }

    def without(self, columns: Collection[str]) -> Slicers:
        """Return a copy with the slicers on ``columns`` cleared."""
        return replace(
            self, **{name: None for name in self.chosen() if name in columns}
        )

    def narrowed(self, other: Slicers) -> Slicers:
        """Return the intersection of these slicers and ``other``."""
        left, right = self.chosen(), other.chosen()
        merged = left | right
        for name in left.keys() & right.keys() - {"promotion_flag"}:
            is_period = name == "demand_date"
            merged[name] = (
                left[name].within(right[name])
                if is_period
                else [v for v in left[name] if v in right[name]]
            )
        if {self.promotion_flag, other.promotion_flag} == {True, False}:
            merged["demand_date"] = Period(date.max, date.min)
        return Slicers(**merged)
