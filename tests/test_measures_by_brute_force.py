"""Tests for measures across slicers and grains, against a brute-force reference implementation on edge-case data."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import date

import pytest

from demandyard import Period, Slicers, evaluate_measures, read_star
from tests.extracts import make_arrow_table, generate_edge_case_rows

TODAY = date(2025, 6, 16)
PRODUCT_COLUMNS = {"sku_key", "sku", "pack_type", "brand", "category"}
RETAILER_COLUMNS = {
    "retailer_key",
    "retailer_id",
    "customer_name",
    "us_region",
    "channel",
    "account_status",
}
DATE_COLUMNS = {"demand_date", "month_start", "sales_year"}

SKUS, RETAILERS, BARE_FACTS = (
    make_arrow_table(name, rows).to_pylist()
    for name, rows in generate_edge_case_rows().items()
    if name in ("dim_sku", "dim_retailer", "fact_demand")
)


def with_attributes(fact: dict) -> dict:
    product = next((row for row in SKUS if row["sku_key"] == fact["sku_key"]), {})
    retailer = next(
        (row for row in RETAILERS if row["retailer_key"] == fact["retailer_key"]), {}
    )
    return {
        **{name: product.get(name) for name in PRODUCT_COLUMNS},
        **{name: retailer.get(name) for name in RETAILER_COLUMNS},
        **fact,
        "month_start": fact["demand_date"].replace(day=1),
        "sales_year": fact["demand_date"].year,
    }


FACTS = [with_attributes(fact) for fact in BARE_FACTS]


def sum_revenue_by(facts: list[dict], column: str) -> dict:
    totals = defaultdict(int)
    for fact in facts:
        if fact["revenue"] is not None:
            totals[fact.get(column)] += fact["revenue"]
    return dict(totals)


def revenue(facts: list[dict]):
    return sum_revenue_by(facts, "nothing").get(None)


@dataclass
class Cell:
    """Filter context for one result row: the slicers plus the row's grouping values."""

    slicers: Slicers
    group: dict

    def visible(
        self, rows: list[dict], should_filter=lambda column: True
    ) -> list[dict]:
        def matches_filter(value, selection):
            if isinstance(selection, Period):
                return (
                    (selection.first or date.min)
                    <= value
                    <= (selection.last or date.max)
                )
            return (
                value is selection
                if isinstance(selection, bool)
                else value in selection
            )

        filters = [
            *self.slicers.chosen().items(),
            *((column, [value]) for column, value in self.group.items()),
        ]
        for column, selection in filters:
            rows = (
                [row for row in rows if matches_filter(row[column], selection)]
                if should_filter(column)
                else rows
            )
        return rows

    def facts(self, ignored_columns=()) -> list[dict]:
        return self.visible(FACTS, lambda column: column not in ignored_columns)

    def leader(self, column: str) -> tuple:
        totals = sum_revenue_by(self.facts(), column)
        return max(
            ((total, name) for name, total in totals.items() if name is not None),
            default=(None, None),
        )

    def revenue_of_last(
        self, column: str, dimension_rows: list[dict], dimension_columns: set[str]
    ):
        names = {
            row[column]
            for row in self.visible(dimension_rows, dimension_columns.__contains__)
        } - {None}
        return (
            sum_revenue_by(self.facts(dimension_columns), column).get(max(names))
            if names
            else None
        )

    def measures(self) -> dict:
        facts = self.facts()
        retailers = self.visible(RETAILERS, RETAILER_COLUMNS.__contains__)
        active_retailer_keys = {
            fact["retailer_key"] for fact in facts if (fact["units_sold"] or 0) > 0
        }
        revenue_by_retailer = sum_revenue_by(facts, "retailer_key")
        amounts = [
            revenue_by_retailer.get(retailer["retailer_key"], 0)
            for retailer in retailers
        ]
        top_decile = [
            amount
            for amount in amounts
            if sum(other > amount for other in amounts) < max(1, len(amounts) // 10)
        ]
        facts_any_date = self.facts(DATE_COLUMNS)
        facts_any_promo = self.facts({"promotion_flag"})
        return {
            "total_revenue": revenue(facts),
            "unique_days": len({fact["demand_date"] for fact in facts}),
            "unique_skus": len({fact["sku_key"] for fact in facts}),
            "days_with_revenue": len(sum_revenue_by(facts, "demand_date")),
            "non_promo_revenue": revenue(
                [fact for fact in facts_any_promo if not fact["promotion_flag"]]
            ),
            "revenue_last_month": sum_revenue_by(facts_any_date, "month_start").get(
                date(2025, 5, 1)
            ),
            "revenue_last_7_days": revenue(
                [
                    fact
                    for fact in facts_any_date
                    if fact["demand_date"] >= date(2025, 6, 9)
                ]
            ),
            "channel_diversity": len({retailer["channel"] for retailer in retailers}),
            "inactive_retailers": sum(
                retailer["retailer_key"] not in active_retailer_keys
                for retailer in retailers
            ),
            "revenue_concentration": sum(top_decile),
            "top_category_name": self.leader("category")[1],
            "top_retailer_revenue": self.leader("customer_name")[0],
            "revenue_by_category_top": self.revenue_of_last(
                "category", SKUS, PRODUCT_COLUMNS
            ),
            "channel_revenue": self.revenue_of_last(
                "channel", RETAILERS, RETAILER_COLUMNS
            ),
        }

    def revenue_rank(self) -> int | None:
        revenue_by_sku = sum_revenue_by(self.facts(PRODUCT_COLUMNS), "sku_key")
        amounts = {
            row["sku_key"]: revenue_by_sku.get(row["sku_key"], 0) for row in SKUS
        }
        sku_revenue = amounts.get(self.group["sku_key"])
        return (
            None
            if sku_revenue is None
            else 1 + sum(other > sku_revenue for other in amounts.values())
        )


def collect_cells(
    result_df, group_by: list[str], slicers: Slicers
) -> list[tuple[Cell, dict]]:
    """Assert that the result has exactly one row per group with facts, then return (cell, measures) pairs."""
    rows = result_df.toArrow().to_pylist()
    expected_groups = {
        tuple(fact[column] for column in group_by) for fact in Cell(slicers, {}).facts()
    }
    assert (
        len(rows) == len(expected_groups) > 0
        and {tuple(row[column] for column in group_by) for row in rows}
        == expected_groups
    )
    return [
        (Cell(slicers, {column: row.pop(column) for column in group_by}), row)
        for row in rows
    ]


@pytest.mark.parametrize(
    ("session", "by", "slicers"),
    [
        (
            "spark",
            ["brand", "us_region"],
            Slicers(Period(first=date(2025, 4, 1)), category=["Coffee", "Bakery"]),
        ),
        (
            "spark",
            ["sales_year", "promotion_flag", "retailer_key"],
            Slicers(pack_type="Each"),
        ),
        (
            "shuffling_spark",
            ["channel"],
            Slicers(promotion_flag=True, account_status="Active", brand="Alder"),
        ),
        (
            "shuffling_spark",
            ["month_start", "category"],
            Slicers(us_region=["Lakelands", "Pine Belt"]),
        ),
    ],
    ids=["both dimensions", "fact columns", "one dimension", "calendar"],
)
def test_measures_match_reference_implementation(
    request, awkward_dir, session, by, slicers
):
    star = read_star(request.getfixturevalue(session), awkward_dir)
    result_df = evaluate_measures(
        star, list(Cell(slicers, {}).measures()), by, slicers, TODAY
    )
    for cell, measures in collect_cells(result_df, by, slicers):
        assert measures == cell.measures(), cell.group


def test_revenue_rank_is_computed_across_all_products(spark, awkward_dir):
    group_by = ["channel", "brand", "sku_key"]
    slicers = Slicers(promotion_flag=False)
    result_df = evaluate_measures(
        read_star(spark, awkward_dir), ["revenue_rank"], group_by, slicers
    )
    for cell, measures in collect_cells(result_df, group_by, slicers):
        assert measures["revenue_rank"] == cell.revenue_rank(), cell.group
