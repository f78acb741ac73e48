"""DuckDB SQL equivalents of the end-to-end loads."""

from demandyard.plans.dimensions_sql import accepted_rows, merged_dimension
from demandyard.plans.facts_sql import loadable
from demandyard.plans.ingestion_sql import (
    INGEST_DEMAND,
    INGEST_RETAILERS,
    INGEST_SKUS,
    INGEST_TO_STAGING,
)
from demandyard.schemas import PRODUCTS, RETAILERS

# Excludes fact keys because they depend on which task wrote the row.
INITIAL_FACTS = f"""
    WITH skus AS ({merged_dimension(PRODUCTS, "(FROM dim_sku WHERE false)", "stg_skus")}),
    retailers AS ({merged_dimension(RETAILERS, "(FROM dim_retailer WHERE false)", "stg_retailers")})
    SELECT sku_key, retailer_key, demand_date, upper(rtrim(sku, ' ')) AS sku,
        upper(rtrim(pack_type, ' ')) AS pack_type, upper(rtrim(retailer_id, ' ')) AS retailer_id,
        category, us_region, units_sold, revenue
    FROM ({loadable("stg_demand", "skus", "retailers")}) f
    JOIN skus USING (sku_key)
    JOIN retailers USING (retailer_key)"""

# The star schema after loading the landing lines, as CTEs skus, retailers and facts. New facts have a null fact_key.
STAR_AFTER_LOAD = f"""
    WITH new_skus AS ({INGEST_SKUS}),
    new_retailers AS ({INGEST_RETAILERS}),
    new_demand AS ({INGEST_DEMAND}),
    skus AS ({merged_dimension(PRODUCTS, "dim_sku", "new_skus")}),
    retailers AS ({merged_dimension(RETAILERS, "dim_retailer", "new_retailers")}),
    added AS ({loadable("new_demand", "skus", "retailers")}),
    facts AS (SELECT * FROM fact_demand UNION ALL BY NAME SELECT * FROM added)"""

NIGHTLY_WAREHOUSE_LOAD = f"""
    {STAR_AFTER_LOAD}
    SELECT table_name, row_count, rejected_rows,
        CASE WHEN table_name = 'stg_demand' THEN (SELECT sum(revenue) FROM new_demand) END::DECIMAL(28,4) AS revenue,
        'Success' AS status
    FROM ({INGEST_TO_STAGING})
    UNION ALL
    SELECT 'dim_sku', count(*),
        (SELECT count(*) FROM new_skus) - (SELECT count(*) FROM ({accepted_rows(PRODUCTS, "new_skus")})),
        NULL, CASE WHEN count(*) = 0 THEN 'Failed' ELSE 'Success' END
    FROM skus
    UNION ALL
    SELECT 'dim_retailer', count(*),
        (SELECT count(*) FROM new_retailers) - (SELECT count(*) FROM ({accepted_rows(RETAILERS, "new_retailers")})),
        NULL, CASE WHEN count(*) = 0 THEN 'Failed' ELSE 'Success' END
    FROM retailers
    UNION ALL
    SELECT 'fact_demand', count(*), (SELECT count(*) FROM new_demand) - (SELECT count(*) FROM added),
        sum(revenue)::DECIMAL(28,4),
        CASE WHEN count(*) = 0 OR bool_or(s.sku_key IS NULL OR r.retailer_key IS NULL) THEN 'Failed'
             WHEN bool_or(units_sold < 0) THEN 'Warning'
             ELSE 'Success' END
    FROM facts f
    LEFT JOIN skus s ON f.sku_key = s.sku_key
    LEFT JOIN retailers r ON f.retailer_key = r.retailer_key"""

# Excludes the execution start and end times because they are wall-clock timestamps.
RESUMED_STEPS = f"""
    WITH skus AS ({merged_dimension(PRODUCTS, "dim_sku", "stg_skus")}),
    retailers AS ({merged_dimension(RETAILERS, "dim_retailer", "stg_retailers")})
    SELECT 'upsert_dim_sku' AS step_name, 1 AS attempt, 'Success' AS status,
        count(*) FILTER (action <> 'untouched') AS row_count, count(*) AS table_rows
    FROM skus
    UNION ALL
    SELECT 'upsert_dim_retailer', 1, 'Success', count(*) FILTER (action <> 'untouched'), count(*) FROM retailers
    UNION ALL
    SELECT 'load_facts', 2, 'Success', count(*), count(*) + (SELECT count(*) FROM fact_demand)
    FROM ({loadable("stg_demand", "skus", "retailers")})"""
