"""DuckDB SQL equivalents of the data quality queries."""

from demandyard.plans.dimensions_sql import normalized_key
from demandyard.schemas import (
    MEASURE_COLUMNS,
    PRODUCTS,
    RETAILERS,
    STAGING_TABLES,
    STAR_TABLES,
    Dimension,
)


def _violation_query(table: str, rule: str, column: str, count_expr: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, '{column}' AS column_name, {count_expr} AS violations
    FROM {table}"""


def _not_null_checks(table: str, *columns: str) -> list[str]:
    return [
        _violation_query(table, "not_null", name, f"count(*) - count({name})")
        for name in columns
    ]


def _max_length_checks(table: str, **max_lengths: int) -> list[str]:
    return [
        _violation_query(
            table,
            "max_length",
            name,
            f"count(*) FILTER (length(rtrim({name}, ' ')) > {max_length})",
        )
        for name, max_length in max_lengths.items()
    ]


def _staging_key_checks(dimension: Dimension) -> list[str]:
    key = normalized_key(dimension)
    column = dimension.natural_key[0]
    existing_keys_sql = f"SELECT {key} FROM {dimension.table} WHERE {key} IS NOT NULL"
    return [
        _violation_query(
            dimension.staging, "unique", column, f"count({key}) - count(DISTINCT {key})"
        ),
        _violation_query(
            "stg_demand",
            "foreign_key",
            column,
            f"count({key}) FILTER ({key} NOT IN ({existing_keys_sql}))",
        ),
    ]


def _warehouse_key_checks(dimension: Dimension) -> list[str]:
    natural_key = normalized_key(dimension)
    key = dimension.key
    return [
        _violation_query(
            dimension.table, "unique", key, f"count({key}) - count(DISTINCT {key})"
        ),
        _violation_query(
            dimension.table,
            "unique",
            dimension.natural_key[0],
            f"count(*) - count(DISTINCT {natural_key})",
        ),
        _violation_query("fact_demand", "foreign_key", key, "count(*)")
        + f" ANTI JOIN {dimension.table} USING ({key})",
    ]


def _row_counts(tables: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in tables
    )


ORPHAN_FACTS = """
    SELECT fact_key, demand_date, sku_key, retailer_key, revenue,
        sku_key NOT IN (SELECT sku_key FROM dim_sku) AS missing_sku,
        retailer_key NOT IN (SELECT retailer_key FROM dim_retailer) AS missing_retailer
    FROM fact_demand
    WHERE sku_key NOT IN (SELECT sku_key FROM dim_sku) OR retailer_key NOT IN (SELECT retailer_key FROM dim_retailer)"""

PRICE_MISMATCH = """
    SELECT fact_key, f.avg_price AS fact_price, d.avg_price AS dim_price,
        abs(f.avg_price::DECIMAL(38,6) - d.avg_price)::DOUBLE / d.avg_price::DOUBLE AS pct_diff
    FROM fact_demand f JOIN dim_sku d USING (sku_key)
    WHERE d.avg_price > 0 AND 2 * abs(f.avg_price::DECIMAL(38,6) - d.avg_price) > d.avg_price"""

QUALITY_CHECK_REPORT = f"""
    SELECT (SELECT count(*) FROM dim_sku) AS dim_sku_rows,
        (SELECT count(*) FROM dim_retailer) AS dim_retailer_rows,
        (SELECT count(*) FROM fact_demand) AS fact_rows,
        (SELECT count(*) FROM dim_sku WHERE sku IS NULL OR trim(sku, ' ') = '') AS missing_sku,
        (SELECT count(*) FROM dim_retailer WHERE retailer_id IS NULL OR trim(retailer_id, ' ') = '')
            AS missing_retailer_id,
        (SELECT count(*) FROM (SELECT 1 FROM dim_sku GROUP BY {normalized_key(PRODUCTS)} HAVING count(*) > 1))
            AS duplicate_sku_keys,
        (SELECT count(*) FROM ({ORPHAN_FACTS})) AS orphan_facts,
        (SELECT count(*) FROM fact_demand WHERE units_sold < 0) AS negative_units,
        (SELECT count(*) FROM ({PRICE_MISMATCH})) AS price_mismatches,
        (SELECT max(demand_date) FROM fact_demand) AS max_fact_date"""

_COUNTS = f"""
    UNPIVOT (SELECT * EXCLUDE (max_fact_date, duplicate_sku_keys) FROM ({QUALITY_CHECK_REPORT}))
    ON COLUMNS(*) INTO NAME check_name VALUE observed"""

QUALITY_GATES = f"""
    SELECT *, bool_and(status <> 'Failed') OVER () AS run_succeeded
    FROM (
        SELECT check_name, observed,
            CASE WHEN check_name LIKE '%rows' AND observed = 0 THEN 'Failed'
                 WHEN check_name = 'orphan_facts' AND observed > 0 THEN 'Failed'
                 WHEN check_name = 'negative_units' AND observed > 0 THEN 'Warning'
                 ELSE 'Success' END AS status
        FROM ({_COUNTS})
        WHERE check_name LIKE '%rows' OR check_name IN ('orphan_facts', 'negative_units'))"""

QUALITY_ALERTS = f"""
    SELECT check_name, observed,
        CASE WHEN check_name LIKE '%rows' OR check_name = 'orphan_facts' THEN 'Critical' ELSE 'Warning' END AS severity,
        'DW Alert: ' || severity AS subject,
        concat_ws(chr(10), 'Data Quality Alert', 'Time: 2025-06-16 03:00:00', 'Severity: ' || severity,
            'Issue: ' || check_name || ' is ' || observed) AS body
    FROM ({_COUNTS})
    WHERE (check_name LIKE '%rows') = (observed = 0)"""

STAGING_ROW_COUNTS = _row_counts(STAGING_TABLES)

WAREHOUSE_ROW_COUNTS = _row_counts(STAR_TABLES)

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    [
        *_not_null_checks("stg_skus", "sku", "pack_type"),
        *_not_null_checks("stg_retailers", "retailer_id"),
        *_not_null_checks("stg_demand", "demand_date"),
        *_max_length_checks(
            "stg_skus", sku=50, pack_type=100, brand=200, segment=200, category=200
        ),
        *_max_length_checks(
            "stg_retailers", retailer_id=50, customer_id=50, customer_name=300
        ),
        *_max_length_checks(
            "stg_retailers", us_region=100, channel=100, account_status=50
        ),
        *_staging_key_checks(PRODUCTS),
        *_staging_key_checks(RETAILERS),
    ]
)

WAREHOUSE_CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    [
        *_not_null_checks("dim_sku", "sku_key", "sku", "pack_type"),
        *_not_null_checks("dim_retailer", "retailer_key", "retailer_id"),
        *_not_null_checks(
            "fact_demand", "fact_key", "demand_date", "sku_key", "retailer_key"
        ),
        *_max_length_checks(
            "dim_sku", sku=50, pack_type=100, brand=200, segment=200, category=200
        ),
        *_max_length_checks(
            "dim_retailer", retailer_id=50, customer_id=50, customer_name=300
        ),
        *_max_length_checks(
            "dim_retailer", us_region=100, channel=100, account_status=50
        ),
        _violation_query(
            "fact_demand",
            "unique",
            "fact_key",
            "count(fact_key) - count(DISTINCT fact_key)",
        ),
        *_warehouse_key_checks(PRODUCTS),
        *_warehouse_key_checks(RETAILERS),
    ]
)

DUPLICATE_NATURAL_KEYS = """
    SELECT table_name, upper(rtrim(id, ' ')) AS natural_id, upper(rtrim(pack, ' ')) AS pack_type, count(*) AS cnt
    FROM (
        SELECT 'stg_skus' AS table_name, sku AS id, pack_type AS pack FROM stg_skus
        UNION ALL SELECT 'dim_sku', sku, pack_type FROM dim_sku
        UNION ALL SELECT 'stg_retailers', retailer_id, NULL FROM stg_retailers
        UNION ALL SELECT 'dim_retailer', retailer_id, NULL FROM dim_retailer)
    GROUP BY ALL
    HAVING count(*) > 1"""

DUPLICATE_FACT_GRAIN = f"""
    SELECT demand_date, sku_key, retailer_key, count(*) AS copies,
        count(DISTINCT ({", ".join(MEASURE_COLUMNS)})) AS versions, min(fact_key) AS first_fact_key,
        coalesce(sum(revenue) FILTER (place > 1), 0)::DECIMAL(28,4) AS surplus_revenue
    FROM (
        SELECT *, row_number() OVER (PARTITION BY demand_date, sku_key, retailer_key ORDER BY fact_key) AS place
        FROM fact_demand)
    GROUP BY ALL
    HAVING count(*) > 1"""
