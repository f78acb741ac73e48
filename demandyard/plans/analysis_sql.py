"""DuckDB reference SQL for the analysis queries. The two ML models have no exact SQL equivalent."""

from demandyard.plans.facts_sql import FACTS_AFTER_APPEND
from demandyard.plans.measures_sql import STAR, ratio

_FACTORS = ("brand", "category", "pack_type", "channel", "us_region")

_APRIL_AND_MAY = f"(SELECT * FROM {STAR} WHERE demand_date BETWEEN DATE '2025-04-01' AND DATE '2025-05-31')"


def _unpivot_factors(facts: str, factors: tuple[str, ...] = _FACTORS) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS factor, {name}::TEXT AS member, * FROM {facts}"
        for name in factors
    )


def _revenue_changes(facts: str) -> str:
    return f"""
    SELECT factor, member,
        coalesce(sum(revenue) FILTER (month(demand_date) = 4), 0)::DECIMAL(28,4) AS revenue_before,
        coalesce(sum(revenue) FILTER (month(demand_date) = 5), 0)::DECIMAL(28,4) AS revenue_after,
        (revenue_after - revenue_before)::DECIMAL(28,4) AS revenue_change
    FROM ({_unpivot_factors(facts)})
    GROUP BY factor, member"""


def _drill_step(depth: int) -> str:
    return f"""
    choice_{depth} AS MATERIALIZED (
        SELECT {depth} AS depth, * FROM ({_revenue_changes(f"facts_{depth - 1}")})
        WHERE {" AND ".join(["true", *(f"factor <> (SELECT factor FROM choice_{level})" for level in range(1, depth))])}
        ORDER BY revenue_change, factor, member NULLS LAST
        LIMIT 1),
    facts_{depth} AS MATERIALIZED (
        SELECT * EXCLUDE (factor, member)
        FROM ({_unpivot_factors(f"facts_{depth - 1}")}) m
        SEMI JOIN choice_{depth} c ON m.factor = c.factor AND m.member IS NOT DISTINCT FROM c.member)"""


KPI_STATUS = f"""
    WITH days AS (
        SELECT us_region, demand_date, sum(revenue) AS revenue, sum(units_sold) AS units,
            avg(avg_delivery_days) AS delivery, avg(stock_available) AS stock,
            coalesce(sum(delivered_qty), 0) AS delivered, coalesce(sum(revenue) FILTER (promotion_flag), 0) AS promoted
        FROM {STAR}
        GROUP BY ALL),
    compared AS (
        SELECT *, sum(revenue) OVER earlier AS revenue_sum, count(revenue) OVER earlier AS revenue_days,
            sum(units) OVER earlier AS units_sum, count(units) OVER earlier AS units_days,
            {ratio("100 * delivered", "delivered + coalesce(units, 0)")} AS fulfillment,
            {ratio("(1000000 * promoted)::HUGEINT", "(10000 * revenue)::HUGEINT")} AS promo_share
        FROM days
        WINDOW earlier AS (
            PARTITION BY us_region ORDER BY demand_date
            RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
    SELECT us_region, demand_date, 'revenue' AS kpi, revenue::DOUBLE AS kpi_value,
        revenue_sum::DOUBLE / nullif(revenue_days, 0) AS baseline,
        CASE WHEN revenue IS NULL OR revenue_sum IS NULL THEN NULL
             WHEN revenue * revenue_days <= 0.90 * revenue_sum THEN 'critical'
             WHEN revenue * revenue_days <= 0.95 * revenue_sum THEN 'warning'
             WHEN revenue * revenue_days >= 1.05 * revenue_sum THEN 'target'
             ELSE 'watch' END AS status
    FROM compared
    UNION ALL
    SELECT us_region, demand_date, 'units', units::DOUBLE, units_sum::DOUBLE / nullif(units_days, 0),
        CASE WHEN units IS NULL OR units_sum IS NULL THEN NULL
             WHEN 10 * units * units_days <= 8 * units_sum THEN 'critical'
             WHEN 10 * units * units_days <= 9 * units_sum THEN 'warning'
             WHEN units * units_days >= units_sum THEN 'target'
             ELSE 'watch' END
    FROM compared
    UNION ALL
    SELECT us_region, demand_date, 'delivery_days', delivery, NULL,
        CASE WHEN delivery > 5 THEN 'critical' WHEN delivery >= 4 THEN 'warning'
             WHEN delivery < 3 THEN 'target' WHEN delivery >= 3 THEN 'watch' END
    FROM compared
    UNION ALL
    SELECT us_region, demand_date, 'stock', stock, NULL,
        CASE WHEN stock < 50 THEN 'critical' WHEN stock <= 80 THEN 'warning' WHEN stock > 80 THEN 'target' END
    FROM compared
    UNION ALL
    SELECT us_region, demand_date, 'fulfillment', fulfillment, NULL,
        CASE WHEN fulfillment < 90 THEN 'critical' WHEN fulfillment <= 95 THEN 'warning' ELSE 'target' END
    FROM compared
    UNION ALL
    SELECT us_region, demand_date, 'promo_share', promo_share, NULL,
        CASE WHEN promo_share < 15 THEN 'critical' WHEN promo_share < 20 THEN 'warning'
             WHEN promo_share <= 30 THEN 'target' ELSE 'watch' END
    FROM compared"""

KPI_ALERTS = f"""
    WITH appended AS MATERIALIZED ({FACTS_AFTER_APPEND}),
    latest AS MATERIALIZED (WITH fact_demand AS (FROM appended) FROM ({KPI_STATUS})),
    raised AS (
        SELECT *, if(status = 'critical', 'Critical', 'Warning') AS severity
        FROM (
            SELECT *, TIMESTAMP '2025-06-16 03:00:00' AS raised_at FROM ({KPI_STATUS})
            UNION ALL
            SELECT *, TIMESTAMP '2025-10-01 03:00:00' FROM latest)
        WHERE status IN ('critical', 'warning')
        QUALIFY raised_at = min(raised_at) OVER (PARTITION BY us_region, demand_date, kpi, status))
    SELECT r.us_region, r.demand_date, r.kpi, severity, r.kpi_value, r.baseline, raised_at,
        'DW Alert: ' || severity AS subject, l.status AS current_status
    FROM raised r
    LEFT JOIN latest l
        ON r.us_region IS NOT DISTINCT FROM l.us_region AND r.demand_date = l.demand_date AND r.kpi = l.kpi"""

KPI_HISTORY_BAND = f"""
    SELECT channel, demand_date, sum(revenue)::DECIMAL(28,4) AS daily_revenue,
        percent_rank() OVER (PARTITION BY channel ORDER BY sum(revenue)) AS history_rank,
        CASE WHEN history_rank > 0.9 THEN 'green' WHEN history_rank >= 0.7 THEN 'yellow' ELSE 'red' END AS band
    FROM {STAR}
    WHERE revenue IS NOT NULL
    GROUP BY channel, demand_date"""

DAILY_RETAILER_REVENUE = """
    SELECT retailer_key, demand_date, sum(revenue)::DECIMAL(28,4) AS daily_revenue
    FROM fact_demand
    WHERE revenue IS NOT NULL
    GROUP BY ALL"""

REVENUE_ANOMALIES = f"""
    WITH centred AS (
        SELECT *, median(daily_revenue::DECIMAL(30,6)) OVER (PARTITION BY retailer_key) AS centre
        FROM ({DAILY_RETAILER_REVENUE})),
    spread AS (SELECT *, median(abs(daily_revenue - centre)) OVER (PARTITION BY retailer_key) AS width FROM centred)
    SELECT retailer_key, demand_date, daily_revenue, centre::DOUBLE AS median_revenue, width::DOUBLE AS mad,
        0.6745 * (daily_revenue - centre)::DOUBLE / width::DOUBLE AS score
    FROM spread
    WHERE width > 0 AND 6745 * abs(daily_revenue - centre) > 35000 * width"""

REVENUE_CHANGE_DRIVERS = f"""
    SELECT *, {ratio("revenue_change", "sum(revenue_change) OVER (PARTITION BY factor)")} AS change_share,
        rank() OVER (PARTITION BY factor ORDER BY abs(revenue_change) DESC) AS driver_rank
    FROM ({_revenue_changes(_APRIL_AND_MAY)})"""

REVENUE_DECOMPOSITION_TREE = f"""
    WITH facts_0 AS MATERIALIZED {_APRIL_AND_MAY}, {", ".join(_drill_step(depth) for depth in range(1, 6))}
    {" UNION ALL ".join(f"SELECT * FROM choice_{depth}" for depth in range(1, 6))}"""

KEY_INFLUENCERS = f"""
    SELECT factor, member, count(*) AS fact_rows, avg(revenue) AS mean_revenue,
        {ratio("avg(revenue)", "(SELECT avg(revenue) FROM fact_demand)")} AS lift
    FROM ({_unpivot_factors(STAR, (*_FACTORS, "promotion_flag"))})
    WHERE revenue IS NOT NULL
    GROUP BY factor, member"""

PRICE_ELASTICITY = """
    SELECT sku_key, count(*) AS observations, regr_slope(ln(units_sold), ln(avg_price)) AS elasticity,
        regr_intercept(ln(units_sold), ln(avg_price)) AS intercept
    FROM (SELECT * FROM fact_demand WHERE units_sold > 0 AND avg_price > 0)
    GROUP BY sku_key
    HAVING count(DISTINCT avg_price) > 1 AND count(DISTINCT units_sold) > 1"""

HIGH_SALES_THRESHOLD = """
    SELECT min(revenue) FROM (
        SELECT revenue FROM fact_demand
        WHERE revenue IS NOT NULL AND demand_date < DATE '2025-01-01'
        QUALIFY 10 * count(*) OVER (ORDER BY revenue) >= 9 * count(*) OVER ())"""

# Labels for the facts scored by the high-sales model, without the predicted probabilities.
HIGH_SALES_LABELS = f"""
    SELECT * FROM (
        SELECT fact_key, revenue > ({HIGH_SALES_THRESHOLD}) AS is_high
        FROM fact_demand
        WHERE demand_date >= DATE '2025-01-01')
    WHERE is_high IS NOT NULL"""
