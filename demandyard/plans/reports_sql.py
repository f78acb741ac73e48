"""DuckDB reference queries for the reports and summaries."""

from demandyard.plans.facts_sql import FACTS_AFTER_MERGE
from demandyard.plans.measures_sql import STAR

_TOTALS = "count(*) AS fact_rows, sum(units_sold)::BIGINT AS units, sum(revenue)::DECIMAL(28,4) AS revenue"

SALES_SUMMARY_BY_SKU = """
    SELECT sku, pack_type, brand, category, count(DISTINCT demand_date) AS trading_days,
        sum(units_sold)::BIGINT AS total_units, sum(revenue)::DECIMAL(28,4) AS total_revenue,
        avg(f.avg_price) AS avg_price_per_unit, sum(delivered_qty)::BIGINT AS total_delivered,
        (sum(stock_available) // count(stock_available))::BIGINT AS avg_stock
    FROM fact_demand f JOIN dim_sku USING (sku_key)
    GROUP BY ALL
    ORDER BY total_revenue DESC NULLS LAST"""

REGIONAL_PERFORMANCE = """
    SELECT us_region, channel, count(DISTINCT retailer_id) AS retailer_count, sum(units_sold)::BIGINT AS total_units,
        sum(revenue)::DECIMAL(28,4) AS total_revenue, avg(avg_delivery_days) AS avg_delivery_days,
        sum(CASE WHEN promotion_flag THEN revenue ELSE 0 END)::DECIMAL(28,4) AS promo_revenue,
        count(DISTINCT demand_date) AS trading_days
    FROM fact_demand JOIN dim_retailer USING (retailer_key)
    GROUP BY ALL
    ORDER BY total_revenue DESC NULLS LAST"""

CATEGORY_TRENDS = """
    SELECT demand_date, category, sum(units_sold)::BIGINT AS units, sum(revenue)::DECIMAL(28,4) AS revenue,
        count(DISTINCT sku) AS sku_count
    FROM fact_demand JOIN dim_sku USING (sku_key)
    WHERE demand_date >= DATE '2025-05-17'
    GROUP BY ALL
    ORDER BY demand_date, category NULLS FIRST"""

DAILY_AGGREGATE = f"""
    SELECT demand_date, category, us_region, count(*) AS fact_rows, sum(units_sold)::BIGINT AS units,
        sum(delivered_qty)::BIGINT AS delivered, sum(pallets_shipped)::BIGINT AS pallets,
        sum(weight_lbs_shipped)::DECIMAL(28,2) AS weight_lbs, sum(revenue)::DECIMAL(28,4) AS revenue,
        sum(revenue) FILTER (promotion_flag)::DECIMAL(28,4) AS promo_revenue
    FROM {STAR}
    GROUP BY ALL"""

INCREMENTAL_SUMMARY_REFRESH = f"""
    WITH merged AS MATERIALIZED ({FACTS_AFTER_MERGE}),
    changed AS (
        SELECT date_trunc('month', coalesce(m.demand_date, f.demand_date))
        FROM merged m FULL JOIN fact_demand f ON m.fact_key = f.fact_key
        WHERE m.fact_key IS NULL)
    SELECT *, if(date_trunc('month', demand_date) IN (FROM changed),
        TIMESTAMP '2025-10-01 03:00:00', TIMESTAMP '2025-06-16 03:00:00') AS refreshed_at
    FROM (WITH fact_demand AS (FROM merged) {DAILY_AGGREGATE})"""

SALES_CUBE = f"""
    SELECT grouping(sales_year, category, us_region, channel)::INT AS rolled_up,
        sales_year, category, us_region, channel, {_TOTALS}
    FROM (SELECT *, year(demand_date)::INT AS sales_year FROM {STAR})
    GROUP BY CUBE (sales_year, category, us_region, channel)
    HAVING count(*) > 0"""

DATE_DRILLDOWN = f"""
    SELECT period_level, date_trunc(period_level, demand_date)::DATE AS period_start, {_TOTALS}
    FROM (SELECT *, unnest(['year', 'quarter', 'month', 'day']) AS period_level FROM fact_demand)
    GROUP BY ALL
    UNION ALL
    SELECT 'total', NULL, {_TOTALS} FROM fact_demand HAVING count(*) > 0"""

# The exact distinct counts that the sketches estimate.
EXACT_DISTINCT_ROLLUP = f"""
    SELECT category, period_level, date_trunc(period_level, demand_date)::DATE AS period_start,
        count(*) AS fact_rows, count(DISTINCT retailer_key) AS retailers, count(DISTINCT sku_key) AS skus
    FROM (SELECT *, unnest(['year', 'quarter', 'month']) AS period_level FROM {STAR})
    GROUP BY ALL"""
