"""Warehouse table constraints. Parquet does not enforce them, so violations are counted instead."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.functions.arithmetic import zero_if_null
from demandyard.functions.keys import normalize_key
from demandyard.operators.frames import labelled_union, union_all
from demandyard.schemas import PRODUCTS, RETAILERS

Key = tuple[str, ...]


@dataclass(frozen=True)
class TableConstraints:
    """A table's not-null, maximum length and unique constraints, and its foreign keys by referenced table."""

    not_null: tuple[str, ...]
    max_length: Mapping[str, int] = field(default_factory=dict)
    unique: tuple[Key, ...] = ()
    foreign_keys: Mapping[str, Key] = field(default_factory=dict)


# Maximum string length per column, in characters and excluding trailing spaces.
PRODUCT_MAX_LENGTHS = {
    "sku": 50,
    "pack_type": 100,
    "brand": 200,
    "segment": 200,
    "category": 200,
}
RETAILER_MAX_LENGTHS = {
    "retailer_id": 50,
    "customer_id": 50,
    "customer_name": 300,
    "us_region": 100,
    "channel": 100,
    "account_status": 50,
}

STAGING_CONSTRAINTS = {
    "stg_skus": TableConstraints(
        PRODUCTS.natural_key, PRODUCT_MAX_LENGTHS, unique=(PRODUCTS.natural_key,)
    ),
    "stg_retailers": TableConstraints(
        RETAILERS.natural_key, RETAILER_MAX_LENGTHS, unique=(RETAILERS.natural_key,)
    ),
    "stg_demand": TableConstraints(
        ("demand_date",),
        foreign_keys={
            "dim_sku": PRODUCTS.natural_key,
            "dim_retailer": RETAILERS.natural_key,
        },
    ),
}

STAR_CONSTRAINTS = {
    "dim_sku": TableConstraints(
        ("sku_key", "sku", "pack_type"),
        PRODUCT_MAX_LENGTHS,
        unique=(("sku_key",), PRODUCTS.natural_key),
    ),
    "dim_retailer": TableConstraints(
        ("retailer_key", "retailer_id"),
        RETAILER_MAX_LENGTHS,
        unique=(("retailer_key",), RETAILERS.natural_key),
    ),
    "fact_demand": TableConstraints(
        ("fact_key", "demand_date", "sku_key", "retailer_key"),
        unique=(("fact_key",),),
        foreign_keys={"dim_sku": ("sku_key",), "dim_retailer": ("retailer_key",)},
    ),
}


def count_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableConstraints]
) -> DataFrame:
    """Return the number of violating rows for each table and rule.

    ``tables`` must include the tables referenced by foreign keys. Key constraints are reported under the key's first
    column, normalize strings like natural keys and skip keys containing a null. Keys are aggregated before the
    lookup, so a hot key contributes only one row to the join.
    """
    return labelled_union(
        "table_name",
        {
            name: _count_table_violations(tables[name], rules[name], tables)
            for name in rules
        },
    )


def _count_table_violations(
    df: DataFrame, rules: TableConstraints, tables: Mapping[str, DataFrame]
) -> DataFrame:
    checks = {("not_null", name): F.isnull(name) for name in rules.not_null}
    checks |= {
        ("max_length", name): F.length(F.rtrim(name)) > max_len
        for name, max_len in rules.max_length.items()
    }
    results = [
        _aggregate_rule_counts(
            df,
            {rule: F.count_if(is_violation) for rule, is_violation in checks.items()},
        )
    ]
    for key in rules.unique:
        results.append(
            _aggregate_rule_counts(
                _key_counts(df, key),
                {("unique", key[0]): zero_if_null(F.sum(F.col("count") - 1))},
            )
        )
    for parent_table, key in rules.foreign_keys.items():
        orphan_keys = _key_counts(df, key).join(
            _key_counts(tables[parent_table], key), list(key), "left_anti"
        )
        results.append(
            _aggregate_rule_counts(
                orphan_keys, {("foreign_key", key[0]): zero_if_null(F.sum("count"))}
            )
        )
    return union_all(results)


def _key_counts(df: DataFrame, key: Key) -> DataFrame:
    keys = df.select(*key).dropna()
    group_cols = [
        normalize_key(name).alias(name) if data_type == "string" else name
        for name, data_type in keys.dtypes
    ]
    return keys.groupBy(*group_cols).count()


def _aggregate_rule_counts(
    df: DataFrame, count_exprs: Mapping[tuple[str, str], Column]
) -> DataFrame:
    results = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.lit(column).alias("column_name"),
            count_expr.alias("violations"),
        )
        for (rule, column), count_expr in count_exprs.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
