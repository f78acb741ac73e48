"""DuckDB reference SQL for the dashboard datasets."""

from demandyard.plans.measures_sql import FULFILLMENT_RATE, STAR, ratio
from demandyard.schemas import STAR_TABLES, TABLES

_REVENUE = "sum(revenue)::DECIMAL(28,4) AS total_revenue"
_UNITS = "sum(units_sold)::BIGINT AS total_units_sold"
_PRICE = "avg(avg_price) AS avg_price_per_unit"

OVERVIEW_CARDS = f"SELECT {_REVENUE}, {_UNITS}, count(DISTINCT sku_key) AS active_skus FROM fact_demand"

REVENUE_TREND = f"""
    SELECT demand_date, {_REVENUE}, {_UNITS} FROM fact_demand WHERE demand_date >= DATE '2025-05-17' GROUP BY ALL"""

TOP_SKUS = f"""
    SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST, sku NULLS LAST)::INT
        AS place, *
    FROM (SELECT category, sku, {_REVENUE} FROM fact_demand JOIN dim_sku USING (sku_key) GROUP BY ALL)
    QUALIFY place <= 5"""

REVENUE_BY_CHANNEL = f"""
    SELECT channel, {_REVENUE}, {_UNITS},
        100 * {ratio("sum(revenue)", "sum(sum(revenue)) OVER ()")} AS revenue_share_percent
    FROM {STAR}
    GROUP BY channel"""

SKU_REVENUE_MATRIX = f"""
    SELECT category,
        sum(revenue) FILTER (pack_type = 'Each')::DECIMAL(28,4) AS each_revenue,
        sum(revenue) FILTER (pack_type = 'Sleeve')::DECIMAL(28,4) AS sleeve_revenue,
        sum(revenue) FILTER (pack_type = 'Tray')::DECIMAL(28,4) AS tray_revenue,
        sum(revenue) FILTER (pack_type = 'Case')::DECIMAL(28,4) AS case_revenue,
        sum(revenue) FILTER (coalesce(pack_type, '') NOT IN ('Each', 'Sleeve', 'Tray', 'Case'))::DECIMAL(28,4)
            AS other_revenue,
        {_REVENUE}
    FROM {STAR}
    GROUP BY ALL"""

UNITS_VS_REVENUE = (
    f"SELECT sku, {_REVENUE}, {_UNITS}, {_PRICE} FROM {STAR} GROUP BY ALL"
)

TOP_PERFORMERS = f"""
    SELECT sku, brand, segment, {_REVENUE}, {_UNITS}, {_PRICE}
    FROM {STAR}
    GROUP BY ALL
    ORDER BY total_revenue DESC NULLS LAST"""

PRICE_VS_DEMAND = f"SELECT sku, avg_price, {_UNITS} FROM {STAR} GROUP BY ALL"

SHELF_LIFE_IMPACT = f"SELECT shelf_life_days, {_REVENUE} FROM {STAR} GROUP BY ALL"

PROMOTION_EFFECTIVENESS = f"""
    SELECT sku, sum(revenue) FILTER (promotion_flag)::DECIMAL(28,4) AS promo_revenue,
        sum(revenue) FILTER (NOT coalesce(promotion_flag, false))::DECIMAL(28,4) AS non_promo_revenue
    FROM {STAR}
    GROUP BY ALL"""

REVENUE_BY_REGION = f"SELECT us_region, {_REVENUE} FROM {STAR} GROUP BY ALL"

REGIONAL_TRENDS = f"""
    SELECT demand_date, us_region, {_REVENUE} FROM {STAR} WHERE demand_date >= DATE '2025-04-17' GROUP BY ALL"""

CHANNEL_DISTRIBUTION = f"SELECT channel, {_UNITS}, {_REVENUE} FROM {STAR} GROUP BY ALL"

STORES_VS_REVENUE = f"""
    SELECT retailer_key, retailer_id, customer_name, n_stores, {_REVENUE}
    FROM fact_demand JOIN dim_retailer USING (retailer_key)
    GROUP BY ALL"""

ACCOUNT_STATUS_MIX = """
    SELECT account_status, count(*) AS retailers, count(DISTINCT [channel]) AS channel_diversity,
        count(DISTINCT [us_region]) AS regional_diversity
    FROM dim_retailer
    GROUP BY ALL"""

TOP_RETAILERS = f"""
    SELECT customer_name, us_region, channel, account_status, {_REVENUE}
    FROM {STAR}
    GROUP BY ALL
    ORDER BY total_revenue DESC NULLS LAST"""

SUPPLY_CHAIN_CARDS = f"""
    SELECT days AS avg_delivery_days, days < 3 AS delivery_on_target,
        rate AS fulfillment_rate, rate > 95 AS fulfillment_on_target, stock AS avg_stock_available
    FROM (
        SELECT avg(avg_delivery_days) AS days, {FULFILLMENT_RATE} AS rate, avg(stock_available) AS stock
        FROM fact_demand)"""

PALLETS_TREND = """
    SELECT demand_date, sum(pallets_shipped)::BIGINT AS total_pallets_shipped FROM fact_demand GROUP BY ALL"""

DELIVERY_HISTOGRAM = """
    SELECT floor(avg_delivery_days)::INT AS bin_start, count(*) AS fact_rows
    FROM fact_demand
    WHERE avg_delivery_days IS NOT NULL
    GROUP BY ALL"""

STOCK_BY_CATEGORY = f"SELECT category, pack_type, sum(stock_available)::BIGINT AS total_stock FROM {STAR} GROUP BY ALL"

QUALITY_CARDS = """
    SELECT last_load_time,
        date_diff('microsecond', last_load_time, TIMESTAMP '2025-06-16 03:00:00') // 1000000 AS seconds_since_load,
        * EXCLUDE (last_load_time)
    FROM (
        SELECT (SELECT max(load_date) FROM dim_sku) AS last_load_time,
            count(*) FILTER (load_date >= TIMESTAMP '2025-06-15 00:00:00') AS records_last_24h,
            count(*) FILTER (units_sold < 0) AS negative_units_count,
            count(*) FILTER (stock_available = 0 OR stock_available IS NULL) AS zero_stock_days_count,
            count(*) FILTER (avg_delivery_days > 5) AS high_delivery_days_count
        FROM fact_demand)"""

DATA_COMPLETENESS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) * {len(TABLES[table])} AS total_cells,
        {" + ".join(f"count({name})" for name in TABLES[table])} AS filled_cells,
        100 * filled_cells / nullif(total_cells, 0) AS percent_non_null
    FROM {table}""" for table in STAR_TABLES)

_PAGES = {
    "overview": {
        "overview_cards": OVERVIEW_CARDS,
        "revenue_trend": REVENUE_TREND,
        "top_skus": TOP_SKUS,
        "revenue_by_channel": REVENUE_BY_CHANNEL,
    },
    "sku": {
        "sku_revenue_matrix": SKU_REVENUE_MATRIX,
        "units_vs_revenue": UNITS_VS_REVENUE,
        "top_performers": TOP_PERFORMERS,
        "price_vs_demand": PRICE_VS_DEMAND,
        "shelf_life_impact": SHELF_LIFE_IMPACT,
        "promotion_effectiveness": PROMOTION_EFFECTIVENESS,
    },
    "regional": {
        "revenue_by_region": REVENUE_BY_REGION,
        "regional_trends": REGIONAL_TRENDS,
        "stores_vs_revenue": STORES_VS_REVENUE,
        "account_status_mix": ACCOUNT_STATUS_MIX,
        "top_retailers": TOP_RETAILERS,
    },
    "supply": {
        "supply_chain_cards": SUPPLY_CHAIN_CARDS,
        "pallets_trend": PALLETS_TREND,
        "delivery_histogram": DELIVERY_HISTOGRAM,
        "stock_by_category": STOCK_BY_CATEGORY,
    },
    "quality": {"quality_cards": QUALITY_CARDS, "data_completeness": DATA_COMPLETENESS},
}

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, '{page}' AS page, count(*) AS row_count FROM ({sql})"
    for page, datasets in _PAGES.items()
    for name, sql in datasets.items()
)


def _on_product_page(
    name: str, query: str, flag: bool = True, clicked: bool = True
) -> str:
    return f"""
    SELECT '{name}' AS dataset, * FROM (
        WITH sliced AS MATERIALIZED (
            SELECT f.* FROM fact_demand f LEFT JOIN dim_sku s USING (sku_key)
            WHERE (category IN ('Bakery', 'Coffee', 'Soft Drinks') OR category IS NULL)
                AND pack_type IN ('Sleeve', 'Tray', 'Case')
                AND (promotion_flag OR NOT {flag})
                AND (shelf_life_days IN (6, 365, 440) OR shelf_life_days IS NULL OR NOT {clicked}))
        FROM (WITH fact_demand AS (FROM sliced) FROM ({query})))"""


_PRODUCT_PAGE = " UNION ALL BY NAME ".join(
    [
        _on_product_page("sku_revenue_matrix", SKU_REVENUE_MATRIX),
        _on_product_page("units_vs_revenue", UNITS_VS_REVENUE),
        _on_product_page("top_performers", TOP_PERFORMERS),
        _on_product_page("price_vs_demand", PRICE_VS_DEMAND),
        _on_product_page("shelf_life_impact", SHELF_LIFE_IMPACT, clicked=False),
        _on_product_page(
            "promotion_effectiveness", PROMOTION_EFFECTIVENESS, flag=False
        ),
    ]
)

SLICED_DASHBOARD_REFRESH = f"""
    SELECT dataset, category, sku, brand, segment, avg_price, shelf_life_days, total_revenue, total_units_sold,
        avg_price_per_unit, each_revenue, sleeve_revenue, tray_revenue, case_revenue, other_revenue,
        promo_revenue, non_promo_revenue
    FROM ({_PRODUCT_PAGE})"""
