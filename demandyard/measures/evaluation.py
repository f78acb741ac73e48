"""Evaluate named measures at a given grain."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.functions.dates import utc_now
from demandyard.measures.catalog import MEASURES
from demandyard.measures.kinds import Dataflow, Formula, Measure, Total
from demandyard.operators.aggregates import Aggregate, Count, Distinct, merge_partials
from demandyard.operators.joins import attach_totals
from demandyard.operators.slicers import Slicers
from demandyard.operators.star import Star, dimension_columns

Catalog = Mapping[str, Measure]


def evaluate_measures(
    star: Star,
    measure_names: Sequence[str],
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
    today: date | None = None,
    catalog: Catalog = MEASURES,
) -> DataFrame:
    """Return one row per ``by`` group, with one column per measure in ``measure_names``.

    Groups come from the facts that match ``slicers``. If all measures and grouping columns belong to one
    dimension, groups come from that dimension instead, so members without facts are included.

    Measures with the same slicers and grouping columns share one aggregation. Measures that ignore some of them
    are aggregated separately and joined back. To add measures, pass a ``catalog`` that extends ``MEASURES``.
    """
    star = star if slicers is None else star.sliced(slicers)
    today = today or utc_now().date()
    base_measures = _resolve_base_measures(measure_names, catalog)

    aggs_by_scope: dict[tuple, dict[str, Aggregate]] = defaultdict(dict)
    for name, measure in base_measures.items():
        if isinstance(measure, Total):
            keys = tuple(column for column in by if column not in measure.ignores)
            aggs_by_scope[keys, star.slicers.without(measure.ignores)][name] = (
                measure.on(today)
            )

    default_aggs = aggs_by_scope.pop((tuple(by), star.slicers), None)
    result = (
        star.totals(by, default_aggs)
        if default_aggs
        else _distinct_groups(star, by, base_measures.values())
    )
    for (keys, scope_slicers), aggregates in aggs_by_scope.items():
        predicate = " OR ".join(
            f"({aggregate.where})" for aggregate in aggregates.values()
        )
        result = attach_totals(
            result,
            star.sliced(scope_slicers).where(predicate).totals(keys, aggregates),
            keys,
        )
        result = result.fillna(
            0,
            [
                name
                for name, agg in aggregates.items()
                if isinstance(agg, (Count, Distinct))
            ],
        )
    for dataflow in dict.fromkeys(
        measure for measure in base_measures.values() if isinstance(measure, Dataflow)
    ):
        result = dataflow.add(result, star, by)
    return result.select(
        *by, *(_measure_expression(name, catalog).alias(name) for name in measure_names)
    )


def required_aggregates(
    measure_names: Sequence[str], today: date, catalog: Catalog = MEASURES
) -> dict[str, Aggregate]:
    """Return the aggregates, keyed by column name, that ``roll_up`` needs in a summary table for these measures."""
    base_measures = _resolve_base_measures(measure_names, catalog)
    for name, measure in base_measures.items():
        if isinstance(measure, Dataflow) or isinstance(measure.aggregate, Distinct):
            raise ValueError(f"{name} cannot be rolled up from a summary")
    return {name: measure.on(today) for name, measure in base_measures.items()}


def roll_up(
    summary: DataFrame,
    measure_names: Sequence[str],
    by: Sequence[str],
    today: date,
    catalog: Catalog = MEASURES,
) -> DataFrame:
    """Compute measures at a coarser grain from a summary table, without rescanning the fact table."""
    for name, measure in _resolve_base_measures(measure_names, catalog).items():
        if isinstance(measure, Total) and set(by) & set(measure.ignores):
            raise ValueError(
                f"{name} ignores one of the grouping columns; use evaluate_measures"
            )
    totals = merge_partials(
        summary, by, required_aggregates(measure_names, today, catalog)
    )
    return totals.select(
        *by, *(_measure_expression(name, catalog).alias(name) for name in measure_names)
    )


def _resolve_base_measures(
    names: Iterable[str], catalog: Catalog
) -> dict[str, Total | Dataflow]:
    """Recursively resolve formulas to the base measures that must be computed from data."""
    resolved: dict[str, Total | Dataflow] = {}
    for name in names:
        if name not in catalog:
            raise KeyError(f"there is no measure named {name!r}")
        measure = catalog[name]
        resolved |= (
            _resolve_base_measures(measure.inputs, catalog)
            if isinstance(measure, Formula)
            else {name: measure}
        )
    return resolved


def _measure_expression(name: str, catalog: Catalog) -> Column:
    measure = catalog[name]
    if isinstance(measure, Formula):
        return measure.compute(
            *(_measure_expression(input_name, catalog) for input_name in measure.inputs)
        )
    return F.col(name)


def _distinct_groups(
    star: Star, by: Sequence[str], measures: Iterable[Total | Dataflow]
) -> DataFrame:
    if not by:
        return star.spark.sql("SELECT 1 AS whole")
    dimensions = {
        measure.dimension if isinstance(measure, Dataflow) else None
        for measure in measures
    }
    dimension = dimensions.pop() if len(dimensions) == 1 else None
    if dimension and set(by) <= set(dimension_columns(dimension)):
        return star.members(dimension).select(*by).distinct()
    return star.totals(by, {"facts": Count()})
