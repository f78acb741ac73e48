"""DuckDB reference queries for the output tables of the streaming jobs."""

from demandyard.feeds import RETAILER_FEED
from demandyard.plans.dimensions_sql import normalized_key
from demandyard.plans.facts_sql import loadable
from demandyard.plans.ingestion_sql import INGEST_DEMAND, parsed_lines
from demandyard.plans.measures_sql import STAR
from demandyard.plans.monitoring_sql import MONITORED_HISTORY
from demandyard.schemas import RETAILERS

# Excludes fact keys and load timestamps, which depend on how the input is batched.
STREAMED_FACTS = loadable(f"({INGEST_DEMAND})")

# A new retailer's surrogate key depends on how the input is batched, so it is null here.
STREAMED_RETAILERS = f"""
    WITH newest AS (
        SELECT *, {normalized_key(RETAILERS)} AS nk FROM ({parsed_lines(RETAILER_FEED)})
        WHERE reason IS NULL AND retailer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY nk ORDER BY file_name DESC, line_no DESC) = 1),
    stored AS (SELECT *, {normalized_key(RETAILERS)} AS nk FROM dim_retailer)
    SELECT retailer_key, retailer_id, {", ".join(RETAILERS.attributes)} FROM stored ANTI JOIN newest USING (nk)
    UNION ALL
    SELECT retailer_key, coalesce(s.retailer_id, n.retailer_id), n.{", n.".join(RETAILERS.attributes)}
    FROM newest n LEFT JOIN stored s USING (nk)"""

STREAM_DAILY_AGGREGATE = f"""
    SELECT demand_date, category, us_region, count(*) AS fact_rows, sum(units_sold)::BIGINT AS units,
        sum(revenue)::DECIMAL(28,4) AS revenue, count(*) FILTER (units_sold < 0) AS negative_units_count,
        count(*) FILTER (stock_available = 0 OR stock_available IS NULL) AS zero_stock_days_count
    FROM {STAR}
    GROUP BY ALL"""

STREAM_JOB_FAILURE_ALERTS = f"""
    SELECT instance_id, job_name, started_at, message AS error_message
    FROM {MONITORED_HISTORY}
    WHERE step_id = 0 AND run_status = 0"""
