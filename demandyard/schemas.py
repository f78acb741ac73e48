"""Column names and types of the staging, star schema and scheduler tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]

PRODUCT_COLUMNS: Columns = {
    "sku": "string",
    "brand": "string",
    "segment": "string",
    "category": "string",
    "pack_type": "string",
    "avg_price": "decimal(18,6)",
    "avg_delivery_days": "decimal(8,3)",
    "units_per_pack": "int",
    "packs_per_pallet": "int",
    "units_per_pallet": "int",
    "weight_lbs_per_pallet": "int",
    "requires_refrigeration": "boolean",
    "shelf_life_days": "int",
}

RETAILER_COLUMNS: Columns = {
    "retailer_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "us_region": "string",
    "channel": "string",
    "n_stores": "int",
    "contract_start_date": "date",
    "annual_revenue_potential": "decimal(18,2)",
    "account_status": "string",
}

MEASURE_COLUMNS: Columns = {
    "units_sold": "int",
    "delivered_qty": "int",
    "pallets_shipped": "int",
    "weight_lbs_shipped": "decimal(18,2)",
    "stock_available": "int",
    "avg_price": "decimal(18,6)",
    "revenue": "decimal(18,4)",
    "promotion_flag": "boolean",
    "avg_delivery_days": "decimal(8,3)",
}

# Revenue has four decimal places, so multiplying by this scale factor gives an integer.
REVENUE_UNITS = 10_000

# The intended grain is one row per date, product and retailer. Uniqueness is not enforced.
FACT_GRAIN = ("demand_date", "sku_key", "retailer_key")

TABLES: Mapping[str, Columns] = {
    "landing_lines": {
        "file_name": "string",
        "feed": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "stg_skus": PRODUCT_COLUMNS,
    "stg_retailers": RETAILER_COLUMNS,
    "stg_demand": {
        "demand_date": "date",
        "sku": "string",
        "pack_type": "string",
        "retailer_id": "string",
        "us_region": "string",
        "channel": "string",
        **MEASURE_COLUMNS,
    },
    "dim_sku": {"sku_key": "bigint", **PRODUCT_COLUMNS, "load_date": "timestamp_ntz"},
    "dim_retailer": {
        "retailer_key": "bigint",
        **RETAILER_COLUMNS,
        "load_date": "timestamp_ntz",
    },
    "fact_demand": {
        "fact_key": "bigint",
        "demand_date": "date",
        "sku_key": "bigint",
        "retailer_key": "bigint",
        **MEASURE_COLUMNS,
        "load_date": "timestamp_ntz",
    },
    "etl_jobs": {
        "job_id": "bigint",
        "job_name": "string",
        "description": "string",
        "enabled": "boolean",
    },
    "job_history": {
        "instance_id": "bigint",
        "job_id": "bigint",
        "step_id": "int",
        "step_name": "string",
        "run_status": "int",
        "run_date": "int",
        "run_time": "int",
        "duration_seconds": "int",
        "message": "string",
    },
    "job_activity": {
        "job_id": "bigint",
        "session_id": "bigint",
        "run_requested_date": "timestamp_ntz",
        "start_execution_date": "timestamp_ntz",
        "stop_execution_date": "timestamp_ntz",
    },
}

STAGING_TABLES = ("stg_skus", "stg_retailers", "stg_demand")
STAR_TABLES = ("dim_sku", "dim_retailer", "fact_demand")


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension: its table, source staging table, surrogate key and natural key."""

    table: str
    staging: str
    key: str
    natural_key: tuple[str, ...]

    @property
    def attributes(self) -> list[str]:
        """The staging columns that are not part of the natural key, in schema order."""
        return [name for name in TABLES[self.staging] if name not in self.natural_key]

    @property
    def rejects_table(self) -> str:
        """Name of the audit table for rejected staging rows."""
        return f"rejected_{self.staging}"

    @property
    def match_columns(self) -> list[str]:
        """Names of the temporary columns that hold the normalized natural key."""
        return [f"{name}_match" for name in self.natural_key]


PRODUCTS = Dimension("dim_sku", "stg_skus", "sku_key", ("sku", "pack_type"))
RETAILERS = Dimension("dim_retailer", "stg_retailers", "retailer_key", ("retailer_id",))
DIMENSIONS = (PRODUCTS, RETAILERS)


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
