"""Measure definition types: ``Total``, ``Formula`` and ``Dataflow``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame

from demandyard.operators.aggregates import Aggregate
from demandyard.operators.star import Star
from demandyard.schemas import Dimension


@dataclass(frozen=True)
class Total:
    """A measure defined by a single aggregate over the fact table.

    Slicers and grouping columns listed in ``ignores`` do not apply to it. ``relative_to_today`` builds an
    additional SQL predicate on the facts from the reporting date.
    """

    aggregate: Aggregate
    ignores: tuple[str, ...] = ()
    relative_to_today: Callable[[date], str] | None = None

    def on(self, today: date) -> Aggregate:
        """Return the aggregate with any relative date filter applied as of ``today``."""
        if self.relative_to_today is None:
            return self.aggregate
        return replace(
            self.aggregate,
            where=f"({self.aggregate.where}) AND ({self.relative_to_today(today)})",
        )


@dataclass(frozen=True)
class Formula:
    """A measure derived from other measures, which are passed to ``compute`` in the order of ``inputs``."""

    compute: Callable[..., Column]
    inputs: tuple[str, ...]


@dataclass(frozen=True)
class Dataflow:
    """One or more measures that require multiple aggregations.

    ``add(groups, star, by)`` returns ``groups`` with the measure columns added. ``dimension`` is set if the
    measures are defined for that dimension's members even when they have no facts.
    """

    add: Callable[[DataFrame, Star, Sequence[str]], DataFrame]
    dimension: Dimension | None = None


Measure = Total | Formula | Dataflow
