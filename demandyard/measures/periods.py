"""Prior-period revenue, computed by shifting the selected dates back by whole months."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.functions.dates import add_months, month_end
from demandyard.operators.aggregates import Sum, merge_partials
from demandyard.operators.slicers import Period
from demandyard.operators.star import CALENDAR, DATE_COLUMNS, Star


def earlier_revenue(star: Star, by: Sequence[str], months: int, name: str) -> DataFrame:
    """Return each group's revenue from ``months`` months earlier, in the column ``name``.

    Periods are matched by calendar offset, so months without facts are never skipped. If ``by`` has no date
    column, the selected period ends at the date slicer's end date, or at the latest fact date if there is none.
    """
    aggregates = {name: Sum("revenue")}
    non_date_cols = [column for column in by if column not in DATE_COLUMNS]
    selected_period = star.slicers.demand_date or Period()
    prior_star = star.sliced(
        replace(star.slicers, demand_date=_shift_period_back(selected_period, months))
    )

    if len(non_date_cols) == len(by):
        if selected_period.last is None:
            prior_end_date = star.fact_demand.agg(
                _shift_period_end(F.max("demand_date"), -months)
            )
            prior_star = prior_star.where(
                F.col("demand_date") <= prior_end_date.scalar()
            )
        return prior_star.totals(by, aggregates)

    grain = "demand_date" if "demand_date" in by else "month_start"
    target_date = (
        _explode_comparison_dates(F.col(grain), months)
        if grain == "demand_date"
        else F.add_months(grain, months)
    )
    shifted = (
        prior_star.totals([*non_date_cols, grain], aggregates)
        .select(*non_date_cols, name, target_date.alias("demand_date"))
        .withColumns({column: F.expr(sql) for column, sql in CALENDAR.items()})
    )
    return (
        shifted.select(*by, name)
        if grain in by
        else merge_partials(shifted, by, aggregates)
    )


def _shift_period_back(period: Period, months: int) -> Period:
    """Shift ``period`` back by ``months`` months. An end date at month end stays at month end."""
    start = period.first and add_months(period.first, -months)
    end = period.last and add_months(period.last, -months)
    return Period(
        start, month_end(end) if end and period.last == month_end(period.last) else end
    )


def _shift_period_end(end_date: Column, months: int) -> Column:
    shifted = F.add_months(end_date, months)
    return F.when(end_date == F.last_day(end_date), F.last_day(shifted)).otherwise(
        shifted
    )


def _explode_comparison_dates(prior_date: Column, months: int) -> Column:
    """Explode into one row per date that maps back to ``prior_date``, e.g. 28-31 March all map to 28 February."""
    candidates = F.sequence(
        F.add_months(prior_date, months), _shift_period_end(prior_date, months)
    )
    return F.explode(
        F.filter(
            candidates, lambda candidate: F.add_months(candidate, -months) == prior_date
        )
    )
