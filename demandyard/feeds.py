"""Definitions of the warehouse's incoming CSV feeds. Files are named ``<feed>_<yyyymmdd>_<site>.csv``."""

from __future__ import annotations

from dataclasses import dataclass

from demandyard.schemas import TABLES, Columns


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed's schema: its columns in file order, whether they may be quoted, and which hold comma-separated lists."""

    name: str
    columns: Columns
    quoted: bool = False
    lists: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """The name of the feed's staging table."""
        return f"stg_{self.name}"

    @property
    def rejects_table(self) -> str:
        """The name of the audit table that stores the feed's rejected lines."""
        return f"rejected_{self.name}_lines"


SKU_FEED = Feed("skus", TABLES["stg_skus"])
RETAILER_FEED = Feed("retailers", TABLES["stg_retailers"])
DEMAND_FEED = Feed("demand", TABLES["stg_demand"])

CUSTOMER_EXPERIENCE_FEED = Feed(
    "customer_experience",
    {
        "order_id": "string",
        "retailer_id": "string",
        "order_date": "date",
        "order_value_usd": "decimal(18,2)",
        "payment_date": "date",
        "satisfaction_score_1_5": "int",
        "support_tickets": "int",
        "lead_time_days_actual": "int",
        "market_segment": "string",
    },
    quoted=True,
)

CUSTOMER_ROLE_FEED = Feed(
    "customer_roles",
    {
        "customer_id": "string",
        "customer_name": "string",
        "customer_type": "string",
        "credit_terms_days": "int",
        "primary_freight_type": "string",
        "account_status": "string",
        "contract_start_date": "date",
        "annual_revenue_potential": "decimal(18,2)",
        "role": "string",
        "linked_manufacturer_id": "string",
        "us_region": "string",
        "channel": "string",
    },
    quoted=True,
)

FACILITY_FEED = Feed(
    "facilities",
    {
        "facility_id": "string",
        "facility_name": "string",
        "facility_type": "string",
        "city": "string",
        "state": "string",
        "us_region": "string",
        "dc_role": "string",
        "has_refrigeration": "boolean",
        "dock_doors": "int",
        "storage_capacity_pallets": "int",
        "latitude": "double",
        "longitude": "double",
        "operating_hours": "string",
    },
    quoted=True,
)

MANUFACTURER_FEED = Feed(
    "manufacturers",
    {
        "manufacturer_id": "string",
        "manufacturer_name": "string",
        "brand": "string",
        "categories": "string",
        "country": "string",
        "hq_city": "string",
        "hq_state": "string",
        "contract_type": "string",
    },
    quoted=True,
)

REGION_MAPPING_FEED = Feed(
    "region_mapping",
    {
        "source_region": "string",
        "us_region": "string",
        "us_states": "string",
        "anchor_city": "string",
        "anchor_state": "string",
    },
    quoted=True,
    lists=("us_states",),
)

STAR_FEEDS = (SKU_FEED, RETAILER_FEED, DEMAND_FEED)
AUXILIARY_FEEDS = (
    CUSTOMER_ROLE_FEED,
    FACILITY_FEED,
    MANUFACTURER_FEED,
    REGION_MAPPING_FEED,
)
FEEDS = {
    feed.name: feed
    for feed in (*STAR_FEEDS, CUSTOMER_EXPERIENCE_FEED, *AUXILIARY_FEEDS)
}
