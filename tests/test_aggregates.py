"""Test that direct aggregation matches merged partial aggregates and that distinct counts are exact."""

import random
from datetime import date, timedelta

import pytest

from demandyard.operators.aggregates import (
    Count,
    Distinct,
    Max,
    Min,
    Sum,
    partial_aggregate,
    aggregate_rows,
    merge_partials,
)
from demandyard.operators.frames import literal_dataframe
from tests.comparing import assert_same_rows

AGGREGATES = {
    "days": (Distinct("demand_date"), "count(DISTINCT demand_date)"),
    "good_days": (
        Distinct("demand_date", where="units > 3"),
        "count(DISTINCT if(units > 3, demand_date, NULL))",
    ),
    "keys": (Distinct("sku_key"), "count(DISTINCT sku_key)"),
    "names": (Distinct("name"), "count(DISTINCT name)"),
    "total": (Sum("units"), "sum(units)"),
    "large": (Count(where="units > 3"), "count_if(units > 3)"),
    "highest": (Max("units"), "max(units)"),
    "lowest": (Min("units"), "min(units)"),
}


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    keys = [*range(-70, 70), 2**63 - 1, -(2**63), None]
    dates = [date(1970, 1, 1) + timedelta(days=offset) for offset in range(-130, 130)]
    column_values = (
        ["a", "b", None],
        dates,
        keys,
        ["x", "y", "X", None],
        [-2, 0, 4, 9, None],
    )
    data = [tuple(map(rng.choice, column_values)) for _ in range(700)]
    return literal_dataframe(
        spark,
        data,
        "kind string, demand_date date, sku_key bigint, name string, units int",
    )


@pytest.mark.parametrize("by", [[], ["kind"], ["sku_key"]], ids=str)
@pytest.mark.parametrize(
    "names",
    [list(AGGREGATES), ["days", "total"], ["names"], ["large", "lowest"]],
    ids=len,
)
def test_aggregates_match_reference_sql(rows, by, names):
    aggregates = {name: AGGREGATES[name][0] for name in names}
    select_list = ", ".join(
        [*by, *(f"{AGGREGATES[name][1]} AS {name}" for name in names)]
    )
    expected = rows.sparkSession.sql(
        f"SELECT {select_list} FROM {{rows}} GROUP BY ALL", rows=rows
    ).toArrow()
    assert_same_rows(aggregate_rows(rows, by, aggregates), expected)
    assert_same_rows(
        merge_partials(
            partial_aggregate(rows, [*by, "name"], aggregates), by, aggregates
        ),
        expected,
    )


def test_empty_input_returns_zero_for_counts_and_null_otherwise(rows):
    aggregates = {name: aggregate for name, (aggregate, _) in AGGREGATES.items()}
    assert aggregate_rows(rows.limit(0), [], aggregates).first() == (
        0,
        0,
        0,
        0,
        None,
        0,
        None,
        None,
    )
