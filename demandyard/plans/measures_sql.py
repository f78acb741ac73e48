"""DuckDB SQL equivalents of the measure queries."""

# All facts with their month and dimension attributes. Attributes are null when no dimension row matches.
STAR = """(
    SELECT f.*, date_trunc('month', demand_date)::DATE AS month_start,
        s.sku, s.pack_type, s.brand, s.segment, s.category, s.shelf_life_days,
        r.retailer_id, r.customer_name, r.us_region, r.channel, r.account_status
    FROM fact_demand f
    LEFT JOIN dim_sku s ON f.sku_key = s.sku_key
    LEFT JOIN dim_retailer r ON f.retailer_key = r.retailer_key)"""


def ratio(numerator: str, denominator: str) -> str:
    """Build a safe division expression that yields 0 when the denominator is 0 or null."""
    return f"CASE WHEN coalesce({denominator}, 0) = 0 THEN 0 ELSE ({numerator})::DOUBLE / ({denominator})::DOUBLE END"


def _top_member_query(group_by: str, column: str, label: str) -> str:
    return f"""
    SELECT {group_by}, {column} AS top_{label}_name, sum(revenue)::DECIMAL(28,4) AS top_{label}_revenue
    FROM {STAR}
    WHERE {column} IS NOT NULL AND revenue IS NOT NULL
    GROUP BY {group_by}, {column}
    QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY sum(revenue) DESC, {column} DESC) = 1"""


def _growth_query(
    group_by: str, months: int, previous_alias: str, growth_alias: str
) -> str:
    return f"""
    WITH monthly AS (SELECT {group_by}, month_start, sum(revenue)::DECIMAL(28,4) AS total FROM {STAR} GROUP BY ALL)
    SELECT m.{group_by}, m.month_start, m.total AS total_revenue, e.total AS {previous_alias},
        100 * {ratio("coalesce(m.total, 0) - e.total", "e.total")} AS {growth_alias}
    FROM monthly m
    LEFT JOIN monthly e
        ON m.{group_by} IS NOT DISTINCT FROM e.{group_by} AND e.month_start = m.month_start - INTERVAL {months} MONTH"""


FULFILLMENT_RATE = ratio(
    "100 * sum(delivered_qty)",
    "coalesce(sum(delivered_qty), 0) + coalesce(sum(units_sold), 0)",
)

SLICE_STAR = f"""
    SELECT fact_key, demand_date, sku, pack_type, brand, category, retailer_id, us_region, channel, units_sold, revenue
    FROM {STAR}
    WHERE year(demand_date) = 2024 AND promotion_flag AND account_status = 'Active'
        AND us_region IN ('Lakelands', 'Saltmarsh Coast', 'High Prairie') AND channel IN ('Supermarket', 'Online')
        AND category IN ('Bakery', 'Coffee', 'Cheese') AND pack_type IN ('Case', 'Tray')"""

EVALUATE_MEASURES = f"""
    WITH cells AS (
        SELECT channel, category,
            sum(revenue) FILTER (in_quarter AND NOT promotion_flag)::DECIMAL(28,4) AS total_revenue,
            count(DISTINCT sku_key) FILTER (in_quarter AND NOT promotion_flag) AS unique_skus,
            sum(revenue) FILTER (in_quarter AND promotion_flag)::DECIMAL(28,4) AS promo_revenue,
            sum(revenue) FILTER (demand_date >= DATE '2025-05-17' AND NOT promotion_flag)::DECIMAL(28,4)
                AS revenue_last_30_days
        FROM (SELECT *, demand_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AS in_quarter FROM {STAR})
        WHERE us_region IN ('Lakelands', 'Saltmarsh Coast')
        GROUP BY ALL)
    SELECT *, 100 * {ratio("promo_revenue", "total_revenue")} AS promo_revenue_percent,
        (SELECT max(stock_available) FROM fact_demand) AS max_stock_level,
        (SELECT count(DISTINCT us_region) FROM dim_retailer r
         WHERE r.channel IS NOT DISTINCT FROM cells.channel AND us_region IN ('Lakelands', 'Saltmarsh Coast'))
            AS regional_diversity
    FROM cells
    WHERE unique_skus > 0"""

BASIC_MEASURES = f"""
    SELECT month_start, category, sum(revenue)::DECIMAL(28,4) AS total_revenue,
        sum(units_sold)::BIGINT AS total_units_sold, sum(pallets_shipped)::BIGINT AS total_pallets_shipped,
        sum(weight_lbs_shipped)::DECIMAL(28,2) AS total_weight_shipped, avg(avg_price) AS avg_price_per_unit,
        count(*) AS transaction_count, count(DISTINCT demand_date) AS unique_days,
        count(DISTINCT sku_key) AS unique_skus, count(DISTINCT retailer_key) AS unique_retailers
    FROM {STAR}
    GROUP BY ALL"""

SALES_RATIO_MEASURES = f"""
    WITH days AS (SELECT brand, us_region, demand_date, sum(revenue) AS total FROM {STAR} GROUP BY ALL),
    daily_means AS (SELECT brand, us_region, avg(total) AS avg_daily_revenue FROM days GROUP BY ALL),
    ratios AS (
        SELECT brand, us_region,
            sum(revenue)::DOUBLE / count(DISTINCT sku_key) AS revenue_per_sku,
            sum(revenue)::DOUBLE / count(DISTINCT retailer_key) AS revenue_per_retailer,
            sum(revenue)::DOUBLE / count(DISTINCT demand_date) AS avg_revenue_per_day,
            sum(revenue)::DOUBLE / count(*) AS avg_revenue_per_transaction,
            sum(units_sold)::DOUBLE / count(*) AS avg_units_per_transaction
        FROM {STAR}
        GROUP BY ALL)
    SELECT r.*, avg_daily_revenue
    FROM ratios r
    JOIN daily_means d ON r.brand IS NOT DISTINCT FROM d.brand AND r.us_region IS NOT DISTINCT FROM d.us_region"""

PROMOTION_MEASURES = f"""
    SELECT * EXCLUDE (total), 100 * {ratio("promo_revenue", "total")} AS promo_revenue_percent,
        100 * {ratio("promo_revenue", "non_promo_revenue")} AS promo_impact
    FROM (
        SELECT brand, channel, sum(revenue) FILTER (promotion_flag)::DECIMAL(28,4) AS promo_revenue,
            sum(units_sold) FILTER (promotion_flag)::BIGINT AS promo_units,
            sum(revenue) FILTER (NOT coalesce(promotion_flag, false))::DECIMAL(28,4) AS non_promo_revenue,
            sum(revenue) AS total
        FROM {STAR}
        GROUP BY ALL)"""

INVENTORY_MEASURES = f"""
    SELECT sku_key, sum(delivered_qty)::BIGINT AS total_delivered, {FULFILLMENT_RATE} AS fulfillment_rate,
        avg(stock_available) AS avg_stock_available, avg(avg_delivery_days) AS avg_delivery_days,
        {ratio("avg(stock_available)", "sum(units_sold) / count(DISTINCT demand_date)")} AS days_inventory_outstanding,
        max(max(stock_available)) OVER () AS max_stock_level, min(min(stock_available)) OVER () AS min_stock_level
    FROM fact_demand
    GROUP BY sku_key"""

DATA_QUALITY_SCORE = """
    SELECT retailer_key, count(*) AS transaction_count, count(*) FILTER (units_sold < 0) AS negative_units_count,
        count(*) FILTER (stock_available = 0 OR stock_available IS NULL) AS zero_stock_days_count,
        count(*) FILTER (avg_delivery_days > 5) AS high_delivery_days_count,
        100 * (1 - (negative_units_count + zero_stock_days_count) / transaction_count) AS data_quality_score
    FROM fact_demand
    GROUP BY retailer_key"""

RECENT_REVENUE_MEASURES = f"""
    SELECT retailer_key,
        sum(revenue) FILTER (month_start = DATE '2025-06-01')::DECIMAL(28,4) AS revenue_this_month,
        sum(revenue) FILTER (month_start = DATE '2025-05-01')::DECIMAL(28,4) AS revenue_last_month,
        100 * {ratio("coalesce(revenue_this_month, 0) - revenue_last_month", "revenue_last_month")}
            AS mom_growth_percent,
        sum(revenue) FILTER (demand_date >= DATE '2025-06-09')::DECIMAL(28,4) AS revenue_last_7_days,
        sum(revenue) FILTER (demand_date >= DATE '2025-05-17')::DECIMAL(28,4) AS revenue_last_30_days
    FROM {STAR}
    GROUP BY retailer_key"""

YOY_REVENUE_GROWTH = _growth_query(
    "retailer_key", 12, "revenue_last_year", "yoy_growth_percent"
)

MOM_REVENUE_GROWTH = _growth_query("category", 1, "previous_revenue", "growth_percent")

MEMBER_REVENUE_MEASURES = f"""
    WITH star AS MATERIALIZED {STAR},
    cells AS (SELECT brand, account_status, sum(revenue)::DECIMAL(28,4) AS revenue_by_cat FROM star GROUP BY ALL),
    named AS (
        SELECT *,
            (SELECT max(category) FROM dim_sku WHERE brand IS NOT DISTINCT FROM c.brand) AS last_category,
            (SELECT max(channel) FROM dim_retailer WHERE account_status IS NOT DISTINCT FROM c.account_status)
                AS last_channel,
            (SELECT max(us_region) FROM dim_retailer WHERE account_status IS NOT DISTINCT FROM c.account_status)
                AS last_region
        FROM cells c)
    SELECT brand, account_status, revenue_by_cat, last_category,
        (SELECT sum(revenue)::DECIMAL(28,4) FROM star
         WHERE category = last_category AND account_status IS NOT DISTINCT FROM n.account_status) AS category_revenue,
        last_channel,
        (SELECT sum(revenue)::DECIMAL(28,4) FROM star
         WHERE channel = last_channel AND brand IS NOT DISTINCT FROM n.brand) AS channel_revenue,
        last_region,
        (SELECT sum(revenue)::DECIMAL(28,4) FROM star
         WHERE us_region = last_region AND brand IS NOT DISTINCT FROM n.brand) AS region_revenue
    FROM named n"""

TOP_CATEGORY_PER_REGION = _top_member_query(
    "us_region, month_start", "category", "category"
)

TOP_SKU_PER_RETAILER = _top_member_query("retailer_key", "sku", "sku")

TOP_RETAILER_PER_SKU = _top_member_query("sku", "customer_name", "retailer")

RETAILER_ACTIVITY = f"""
    WITH sellers AS (SELECT DISTINCT month_start, retailer_key, true AS sold FROM {STAR} WHERE units_sold > 0),
    retailer_months AS (
        SELECT retailer_key, us_region, unnest((SELECT list(DISTINCT month_start) FROM {STAR})) AS month_start
        FROM dim_retailer)
    SELECT month_start, us_region, count(sold) AS active_retailers, count(*) - count(sold) AS inactive_retailers
    FROM retailer_months LEFT JOIN sellers USING (month_start, retailer_key)
    GROUP BY ALL"""

REVENUE_CONCENTRATION = """
    WITH totals AS (
        SELECT retailer_key, us_region, coalesce(sum(revenue), 0) AS total
        FROM dim_retailer LEFT JOIN fact_demand USING (retailer_key)
        GROUP BY ALL),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY us_region ORDER BY total DESC)
            <= greatest(1, count(*) OVER (PARTITION BY us_region) // 10) AS is_top
        FROM totals)
    SELECT us_region, count(*) AS retailers, count(*) FILTER (is_top) AS top_retailers,
        sum(total) FILTER (is_top)::DECIMAL(28,4) AS revenue_concentration, sum(total)::DECIMAL(28,4) AS total_revenue
    FROM ranked
    GROUP BY ALL"""

SKU_RANKS = """
    SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
        rank() OVER (ORDER BY total_units_sold DESC) AS sales_rank,
        percent_rank() OVER (ORDER BY total_revenue DESC) AS revenue_percentile
    FROM (
        SELECT sku_key, sku, pack_type, coalesce(sum(revenue), 0)::DECIMAL(28,4) AS total_revenue,
            coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold
        FROM dim_sku LEFT JOIN fact_demand USING (sku_key)
        GROUP BY ALL)"""

REGIONAL_SKU_RANKS = f"""
    WITH sold AS (
        SELECT us_region, sku_key, count(*) AS facts, sum(revenue) AS revenue, sum(units_sold) AS units
        FROM {STAR}
        GROUP BY ALL),
    offered AS (SELECT unnest((SELECT list(DISTINCT us_region) FROM sold)) AS us_region, sku_key FROM dim_sku)
    SELECT o.us_region, o.sku_key, coalesce(revenue, 0)::DECIMAL(28,4) AS total_revenue,
        coalesce(units, 0)::BIGINT AS total_units_sold,
        rank() OVER (PARTITION BY o.us_region ORDER BY total_revenue DESC) AS revenue_rank,
        rank() OVER (PARTITION BY o.us_region ORDER BY total_units_sold DESC) AS sales_rank,
        percent_rank() OVER (PARTITION BY o.us_region ORDER BY total_revenue DESC) AS revenue_percentile
    FROM offered o LEFT JOIN sold s ON o.sku_key = s.sku_key AND o.us_region IS NOT DISTINCT FROM s.us_region
    QUALIFY facts IS NOT NULL"""

TOP_DECILE_REVENUE_THRESHOLD = """
    SELECT count(revenue) AS valued_facts, quantile_cont(revenue::DOUBLE, 0.9) AS top10_revenue_threshold
    FROM fact_demand"""
