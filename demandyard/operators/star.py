"""The demand star schema: a fact table with product and retailer dimensions, filtered by slicers."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandyard.operators.aggregates import (
    BITMAP_COLUMNS,
    Aggregates,
    partial_aggregate,
    aggregate_rows,
    distinct_count_columns,
    merge_partials,
)
from demandyard.operators.joins import SkewDetector, fits_broadcast, lookup_join
from demandyard.operators.slicers import Members, Period, Slicers
from demandyard.schemas import (
    DIMENSIONS,
    FACT_GRAIN,
    PRODUCTS,
    RETAILERS,
    STAR_TABLES,
    TABLES,
    Dimension,
)

# Grouping columns derived from the fact date.
CALENDAR = {
    "month_start": "trunc(demand_date, 'month')",
    "quarter_start": "trunc(demand_date, 'quarter')",
    "sales_year": "year(demand_date)",
}
DATE_COLUMNS = ("demand_date", *CALENDAR)
_BOUNDED_COLUMNS = {*DATE_COLUMNS, "promotion_flag"}

# Aliases for dimension columns whose names collide with fact columns.
_COLUMN_ALIASES = {
    PRODUCTS: {
        "avg_price": "list_price",
        "avg_delivery_days": "list_delivery_days",
        "load_date": "sku_load_date",
    },
    RETAILERS: {"load_date": "retailer_load_date"},
}


def dimension_columns(dimension: Dimension) -> list[str]:
    """Return a dimension's column names as exposed by the star, including its key.

    The last, ``in_dim_sku`` or ``in_dim_retailer``, is true for every dimension row and null for an orphan fact.
    """
    return [
        *(
            _COLUMN_ALIASES[dimension].get(name, name)
            for name in TABLES[dimension.table]
        ),
        f"in_{dimension.table}",
    ]


def dimension_for_column(column: str) -> Dimension | None:
    """Return the dimension to join for ``column``, or ``None`` for a fact column."""
    return next(
        (
            dim
            for dim in DIMENSIONS
            if column != dim.key and column in dimension_columns(dim)
        ),
        None,
    )


@dataclass(frozen=True, eq=False)
class Star:
    """The fact table, its two dimensions and the active slicers.

    Queries specify the columns they need, and only the dimensions that supply those columns are joined. A fact with
    no matching dimension row gets null attributes, and is excluded only if those fail a slicer or the dimension is
    ``required``.
    """

    fact_demand: DataFrame
    dim_sku: DataFrame
    dim_retailer: DataFrame
    slicers: Slicers = Slicers()
    required: frozenset[Dimension] = frozenset()
    _probes: dict[int, SkewDetector] = field(default_factory=dict, repr=False)

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self.fact_demand.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return the three tables by name, with their declared columns and no slicers applied."""
        return {name: getattr(self, name).select(*TABLES[name]) for name in STAR_TABLES}

    def create_views(self) -> None:
        """Register the three tables as temporary views for ``spark.sql``, with no slicers applied."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def sliced(self, slicers: Slicers) -> Star:
        """Return a copy with the slicers replaced."""
        return replace(self, slicers=slicers)

    def ignoring(self, columns: Collection[str]) -> Star:
        """Return a copy with the slicers on ``columns`` cleared."""
        return self.sliced(self.slicers.without(columns))

    def requiring(self, dimension: Dimension) -> Star:
        """Return a copy that excludes facts with no match in ``dimension``."""
        return replace(self, required=self.required | {dimension})

    def where(self, condition: Column | str) -> Star:
        """Return a copy with the facts filtered by ``condition``, independently of the slicers."""
        return replace(self, fact_demand=self._dated_facts().where(condition))

    def during(self, period: Period) -> Star:
        """Return a copy with the facts filtered to ``period``."""
        return self.where(period.condition())

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the rows of a dimension that match its own slicers, whether or not they have facts."""
        return self._all_members(dimension).where(self._passes_slicers(dimension))

    def rows(self, *columns: str) -> DataFrame:
        """Return one row per filtered fact, with the requested fact, calendar and dimension columns."""
        facts_df = self._sliced_facts()
        return self._joined(facts_df, self._lookups(columns), facts_df).select(*columns)

    def totals(self, group_cols: Sequence[str], aggregates: Aggregates) -> DataFrame:
        """Group the filtered facts by ``group_cols`` and compute ``aggregates``.

        Dimensions within the broadcast threshold are joined directly to the facts. Otherwise the facts are
        pre-aggregated by foreign key, so the join shuffles partial aggregates and a skewed key is reduced to a
        few rows. Pre-aggregation is skipped when it would preserve the fact grain and so not reduce the row count.
        """
        facts_df = self._sliced_facts()
        columns = [*group_cols, *distinct_count_columns(aggregates)]
        lookups = self._lookups(columns)
        join_keys = {dimension.key for dimension in lookups}
        grain = join_keys | {
            name for name in columns if dimension_for_column(name) is None
        }
        if grain.issuperset(FACT_GRAIN) or all(map(fits_broadcast, lookups.values())):
            return aggregate_rows(
                self._joined(facts_df, lookups, facts_df), group_cols, aggregates
            )

        bitmap_only_cols = BITMAP_COLUMNS.keys() - {*group_cols, *join_keys}
        partials_df = partial_aggregate(
            facts_df, sorted(grain - bitmap_only_cols), aggregates
        )
        if len(grain - _BOUNDED_COLUMNS) > 1:
            return merge_partials(
                self._joined(partials_df, lookups, facts_df), group_cols, aggregates
            )
        # The number of calendar days bounds the partial aggregates per key, so no salting is needed.
        [(dimension, lookup_df)] = lookups.items()
        joined_df = partials_df.join(
            lookup_df, dimension.key, self._join_type(dimension)
        )
        return merge_partials(_drop_excluded_rows(joined_df), group_cols, aggregates)

    def _dated_facts(self) -> DataFrame:
        calendar_exprs = [
            f"{sql} AS {name}"
            for name, sql in CALENDAR.items()
            if name not in self.fact_demand.columns
        ]
        return self.fact_demand.selectExpr("*", *calendar_exprs)

    def _sliced_facts(self) -> DataFrame:
        facts_df = self._dated_facts()
        if self.slicers.demand_date is not None:
            facts_df = facts_df.where(self.slicers.demand_date.condition())
        if self.slicers.promotion_flag is not None:
            facts_df = facts_df.where(
                F.col("promotion_flag") == self.slicers.promotion_flag
            )
        return facts_df

    def _all_members(self, dimension: Dimension) -> DataFrame:
        dimension_df = getattr(self, dimension.table).withColumnsRenamed(
            _COLUMN_ALIASES[dimension]
        )
        return dimension_df.withColumn(f"in_{dimension.table}", F.lit(True))

    def _slicers_on(self, dimension: Dimension) -> dict[str, Members]:
        return {
            name: values
            for name, values in self.slicers.chosen().items()
            if dimension_for_column(name) == dimension
        }

    def _passes_slicers(self, dimension: Dimension) -> Column:
        condition = F.lit(True)
        for name, values in self._slicers_on(dimension).items():
            is_selected = F.col(name).isin(
                [value for value in values if value is not None]
            )
            condition &= is_selected | F.isnull(name) if None in values else is_selected
        return condition

    def _join_type(self, dimension: Dimension) -> str:
        allows_orphans = all(
            None in values for values in self._slicers_on(dimension).values()
        )
        return "left" if allows_orphans and dimension not in self.required else "inner"

    def _lookups(self, columns: Sequence[str]) -> dict[Dimension, DataFrame]:
        """Return the dimensions that supply any of ``columns`` or filter the facts, pruned to what the join needs.

        When the slicers allow orphan facts, non-matching dimension rows are retained and flagged as ``sliced_out``,
        so that their facts can be distinguished from orphans.
        """
        lookups = {}
        for dimension in DIMENSIONS:
            requested_cols = [
                name
                for name in dict.fromkeys(columns)
                if dimension_for_column(name) == dimension
            ]
            if self._join_type(dimension) == "left" and self._slicers_on(dimension):
                is_excluded = (~self._passes_slicers(dimension).eqNullSafe(True)).alias(
                    "sliced_out"
                )
                lookups[dimension] = self._all_members(dimension).select(
                    dimension.key, *requested_cols, is_excluded
                )
            elif requested_cols or self._join_type(dimension) == "inner":
                lookups[dimension] = self.members(dimension).select(
                    dimension.key, *requested_cols
                )
        return lookups

    def _joined(
        self, df: DataFrame, lookups: Mapping[Dimension, DataFrame], facts_df: DataFrame
    ) -> DataFrame:
        """Join ``df`` to the dimensions in ``lookups``. All joins on the same ``facts_df`` share one skew detector."""
        detector = self._probes.setdefault(
            facts_df.semanticHash(),
            SkewDetector(facts_df, *([dim.key] for dim in DIMENSIONS)),
        )
        for dimension, lookup_df in lookups.items():
            df = _drop_excluded_rows(
                lookup_join(
                    df, lookup_df, [dimension.key], self._join_type(dimension), detector
                )
            )
        return df


def _drop_excluded_rows(df: DataFrame) -> DataFrame:
    return (
        df.where("sliced_out IS NOT TRUE").drop("sliced_out")
        if "sliced_out" in df.columns
        else df
    )
