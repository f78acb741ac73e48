"""DuckDB reference SQL for the fact queries."""

from demandyard.plans.dimensions_sql import (
    LOAD_TIME,
    CANONICAL_PACK_TYPE,
    normalized_key,
)
from demandyard.schemas import FACT_GRAIN, MEASURE_COLUMNS, PRODUCTS, RETAILERS

_CONTENT_COLUMNS = ", ".join([*FACT_GRAIN, *MEASURE_COLUMNS])
_CONTENT_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in (*FACT_GRAIN, *MEASURE_COLUMNS)
)
_IS_LOADABLE = (
    "demand_date IS NOT NULL AND sku_key IS NOT NULL AND retailer_key IS NOT NULL"
)
_MONTH = "date_trunc('month', demand_date)::DATE"
_MAX_FACT_KEY = "(SELECT coalesce(max(fact_key), 0) FROM fact_demand)"


def _resolve_keys(
    staged: str = "stg_demand", skus: str = "dim_sku", retailers: str = "dim_retailer"
) -> str:
    return f"""
    SELECT * EXCLUDE (product, retailer)
    FROM (SELECT *, {normalized_key(PRODUCTS)} AS product, {normalized_key(RETAILERS)} AS retailer FROM {staged})
    LEFT JOIN (
        SELECT {normalized_key(PRODUCTS)} AS product, min(sku_key) AS sku_key FROM {skus} GROUP BY 1
    ) USING (product)
    LEFT JOIN (
        SELECT {normalized_key(RETAILERS)} AS retailer, min(retailer_key) AS retailer_key FROM {retailers} GROUP BY 1
    ) USING (retailer)"""


def loadable(
    staged: str = "stg_demand", skus: str = "dim_sku", retailers: str = "dim_retailer"
) -> str:
    """Build SQL that selects the date, surrogate keys and measures of the loadable staged rows."""
    return f"SELECT {_CONTENT_COLUMNS} FROM ({_resolve_keys(staged, skus, retailers)}) WHERE {_IS_LOADABLE}"


def _new_facts(source_query: str, key_expr: str = "NULL::BIGINT") -> str:
    return f"SELECT {key_expr} AS fact_key, *, {LOAD_TIME} AS load_date FROM ({source_query})"


RESOLVE_FACT_KEYS = loadable()

REJECTED_FACTS = f"""
    SELECT * EXCLUDE (sku_key, retailer_key), demand_date IS NULL AS missing_date,
        sku_key IS NULL AS missing_sku, retailer_key IS NULL AS missing_retailer
    FROM ({_resolve_keys()})
    WHERE NOT ({_IS_LOADABLE})"""

LOAD_RECONCILIATION = f"""
    SELECT {_MONTH} AS month_start, count(*) AS staged_rows,
        count(*) FILTER (ok) AS loadable_rows, count(*) FILTER (NOT ok) AS rejected_rows,
        coalesce(sum(revenue), 0)::DECIMAL(28,4) AS staged_revenue,
        coalesce(sum(revenue) FILTER (ok), 0)::DECIMAL(28,4) AS loadable_revenue,
        coalesce(sum(revenue) FILTER (NOT ok), 0)::DECIMAL(28,4) AS rejected_revenue
    FROM (SELECT *, {_IS_LOADABLE} AS ok FROM ({_resolve_keys()}))
    GROUP BY 1"""

ASSIGN_SURROGATE_KEYS = f"""
    SELECT {_MAX_FACT_KEY} + row_number() OVER (ORDER BY demand_date, sku_key, retailer_key, revenue NULLS FIRST)
        AS fact_key, demand_date, sku_key, retailer_key, revenue
    FROM ({loadable()})"""

CLEANSED_DEMAND_LOAD = f"""
    WITH repaired AS (
        SELECT * REPLACE (
            trim(sku, ' ') AS sku, {CANONICAL_PACK_TYPE} AS pack_type, trim(retailer_id, ' ') AS retailer_id)
        FROM stg_demand)
    SELECT DISTINCT * FROM ({loadable("repaired")})"""

RELOAD_FACTS = _new_facts(loadable(), f"row_number() OVER (ORDER BY {_CONTENT_ORDER})")

# The next three queries leave fact_key null for new facts, because its value depends on the task that writes the row.
FACTS_AFTER_APPEND = f"SELECT * FROM fact_demand UNION ALL {_new_facts(loadable())}"

NEWER_FACTS = _new_facts(
    f"{loadable()} AND coalesce(demand_date > (SELECT max(demand_date) FROM fact_demand), true)"
)

FACTS_AFTER_MERGE = f"""
    WITH delivered AS ({loadable()})
    SELECT * FROM fact_demand ANTI JOIN delivered USING (demand_date, sku_key, retailer_key)
    UNION ALL
    SELECT * FROM fact_demand f SEMI JOIN delivered d
        ON {" AND ".join(f"f.{name} IS NOT DISTINCT FROM d.{name}" for name in (*FACT_GRAIN, *MEASURE_COLUMNS))}
    UNION ALL
    {_new_facts(f"SELECT * FROM delivered EXCEPT SELECT {_CONTENT_COLUMNS} FROM fact_demand")}"""

REFRESH_FACT_MONTHS = f"""
    WITH batch AS (
        SELECT {_MONTH} AS month_start, true AS refreshed, units_sold, revenue
        FROM ({loadable()}) WHERE demand_date >= DATE '2025-06-01'),
    stored AS (SELECT {_MONTH} AS month_start, false AS refreshed, units_sold, revenue FROM fact_demand)
    SELECT month_start, refreshed, count(*) AS fact_rows, sum(units_sold)::BIGINT AS units,
        sum(revenue)::DECIMAL(28,4) AS revenue
    FROM (SELECT * FROM batch UNION ALL SELECT * FROM stored ANTI JOIN batch USING (month_start))
    GROUP BY ALL"""

ARCHIVE_OLD_FACTS = f"""
    SELECT CASE WHEN demand_date < DATE '2023-06-16' THEN 'archive' ELSE 'current' END AS location,
        {_MONTH} AS month_start, count(*) AS fact_rows, sum(units_sold)::BIGINT AS units,
        sum(revenue)::DECIMAL(28,4) AS revenue, min(demand_date) AS first_date, max(demand_date) AS last_date
    FROM fact_demand
    GROUP BY 1, 2"""
