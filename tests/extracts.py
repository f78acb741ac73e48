"""Builders for small test tables. All names and values are synthetic, and many are deliberately invalid."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from demandyard import Star
from demandyard.feeds import FEEDS, Feed
from demandyard.schemas import MEASURE_COLUMNS, TABLES, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_SKUS = [
    "A-1",
    "A-1",
    "a-1 ",
    " A-1",
    "B-2",
    "b-2",
    "É-3",
    "é-3",
    "E-3",
    "C-4",
    "D-5",
    "",
    "  ",
    "B-2 ",
]
_PACKS = [
    "Each",
    "Each",
    "each ",
    "Case",
    "Case",
    "CASE",
    "Tray",
    "Sleeve",
    "cs",
    " EA",
    "",
]
_RETAILERS = ["R1", "R1", "r1  ", " R1", "R2", "R3", "r3", "R4", "R5", "R6", "", " "]
_DAYS = [
    *(
        date(2025, 6, 18) - timedelta(days=lag)
        for lag in (0, 2, 3, 9, 10, 17, 18, 32, 33, 48, 49, 62, 63, 78, 79)
    ),
    *(
        date(2025, 1, 1),
        date(2025, 2, 28),
        date(2024, 12, 31),
        date(2024, 6, 30),
        date(2024, 5, 2),
    ),
    *(
        date(2024, 2, 29),
        date(2024, 1, 1),
        date(2023, 6, 15),
        date(2023, 6, 16),
        date(1969, 12, 31),
    ),
    *(date.min, date.max),
]
_EXTREME_DECIMALS = [
    "99999999999999.9999",
    "-99999999999999.9999",
    "12345678901234.5677",
]
_TIMES = [
    datetime(2025, 6, 15),
    datetime(2025, 6, 14, 23, 59, 59, 999999),
    datetime(2025, 6, 16, 3, 0, 1, 500000),
]

# Candidate values for each column. Low cardinality produces many ties and duplicates.
_VALUES_BY_COLUMN = {
    "sku": _SKUS,
    "pack_type": _PACKS,
    "retailer_id": _RETAILERS,
    "brand": ["Alder", "alder", "Birch", "Żuraw", "x" * 201, "y" * 200 + "  "],
    "segment": ["Value", "Premium"],
    "category": ["Bakery", "Coffee", "Cheese", "coffee", "～Tea", "\U0001f375"],
    "customer_id": ["C1", "C2", "c" * 51],
    "customer_name": ["Acme", "Acme ", "Zed", "商店", "\U0001f6d2" * 300],
    "us_region": [
        "Lakelands",
        "Lakelands",
        "Saltmarsh Coast",
        "Lakelands ",
        "Pine Belt",
    ],
    "channel": ["Online", "Supermarket", "online", "Vending"],
    "account_status": ["Active", "Active", "Inactive"],
    "demand_date": _DAYS,
    "contract_start_date": _DAYS,
    "units_sold": [-5, 0, 1, 1, 5, 19, 20, 100, 2147483647],
    "delivered_qty": [0, 5, 19, 95, 380, -5, 2147483647],
    "stock_available": [0, -7, 3, 4, 50, 80, 200],
    "avg_price": [
        "0",
        "-1",
        "1",
        "2",
        "3",
        "3.000001",
        "10",
        "999999.999999",
        "999999999999.999999",
    ],
    "revenue": [
        "0",
        "-100",
        "100",
        "100",
        "90",
        "95",
        "105",
        "0.0001",
        "20",
        "400",
        "9999999999.9999",
        *_EXTREME_DECIMALS,
    ],
    "avg_delivery_days": ["-0.5", "2.999", "3", "3.999", "4", "5", "5.001"],
    "description": ["Loads a table", ""],
    "step_id": [-1, 0, 0, 1, 2],
    "step_name": ["Copy", "copy", "(outcome)"],
    "run_status": [0, 0, 1, 1, 2, 3, 4, 9],
    "run_date": [0, 20250230, 20250614, 20250615, 20250616, 20251301],
    "run_time": [0, 512, 30000, 30001, 235959, 60, 6000, 240000, -1],
    "duration_seconds": [-7, 0, 1, 2, 2147483647],
    "message": ["Done", "First line\nsecond line", "m" * 4000],
}
_VALUES_BY_TYPE = {
    "int": [0, 1, 12],
    "decimal": ["1", "2.5"],
    "boolean": [True, False],
    "timestamp_ntz": _TIMES,
}

_VALID_FIELDS = {
    "int": ["0", "-7", "12", "007", "2147483647", "-2147483648", "0000000000012", "-0"],
    "decimal": [
        "1",
        "-2.5",
        "3.14159265358979",
        "0.0005",
        "-0.0000005",
        "99999.9994",
        "000000000000000001.5",
    ],
    "double": ["0.0", "-0.0", "12.5", "12.50", "-117.0151"],
    "boolean": ["0", "1"],
    "date": ["2025-06-30", "2024-02-29", "2025-07-31", "2023-01-01"],
    "string": [
        "plain",
        " padded ",
        "Größe 商店",
        "tab\there",
        "back\\slash",
        "it's",
        "NULL",
        "w" * 1500,
    ],
}
_INVALID_FIELDS = {
    "int": [
        "n/a",
        "+1",
        " 1",
        "1 ",
        "1.0",
        "1e3",
        "2147483648",
        "-2147483649",
        "-",
        "٣",
    ],
    "decimal": [
        "$4.99",
        ".5",
        "5.",
        "1e2",
        "+1",
        "1 ",
        "9" * 17,
        "9" * 60,
        "NaN",
        "--1",
    ],
    "double": ["1e5", "Infinity", "NaN", ".5", "1d"],
    "boolean": ["true", "2", "01", " 1", "y"],
    "date": [
        "2025-02-30",
        "2025-02-29",
        "2025-04-31",
        "2025-1-5",
        "2025-06",
        "20250630",
        "2025-06-30 ",
        "2025-13-01",
    ],
    "string": [
        '"quoted, with a comma"',
        '"a ""doubled"" quote"',
        '""',
        'stray " quote',
        '"unclosed',
        '"a"b',
        ' "a"',
    ],
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of table ``name``. Omitted columns are null; decimals may be strings."""
    columns = {}
    for column, data_type in TABLES[name].items():
        values = [row.get(column) for row in rows]
        if data_type in _ARROW_TYPES:
            columns[column] = pa.array(values, _ARROW_TYPES[data_type])
        else:
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[column] = pa.array(
                decimals, pa.decimal128(*map(int, re.findall("[0-9]+", data_type)))
            )
    return pa.table(columns)


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(TABLES[name]))


def make_star(
    spark: SparkSession,
    facts: list[dict],
    skus: Sequence[dict] = (),
    retailers: Sequence[dict] = (),
) -> Star:
    """Build a star schema from the given fact and dimension rows."""
    dimensions = make_dataframe(spark, "dim_sku", list(skus)), make_dataframe(
        spark, "dim_retailer", list(retailers)
    )
    return Star(make_dataframe(spark, "fact_demand", facts), *dimensions)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_extract(output_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows as a Parquet extract and return its path. Unspecified tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(output_dir)


def make_landing_rows(file_name: str, *lines: str) -> list[dict]:
    """Build the ``landing_lines`` rows for one file: a header followed by ``lines``."""
    feed = re.match("[a-z_]+(?=_[0-9])", file_name).group()
    return [
        {"file_name": file_name, "feed": feed, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(["header", *lines], 1)
    ]


def generate_edge_case_lines(feed: Feed, count: int, rng: random.Random) -> list[str]:
    """Generate feed lines, about half of which are blank or have missing, extra or invalid fields."""
    lines = []
    for _ in range(count):
        dtypes = [data_type.partition("(")[0] for data_type in feed.columns.values()]
        keys = {
            "sku": _SKUS + ["NEW-1"],
            "pack_type": _PACKS,
            "retailer_id": _RETAILERS + ["N1", "n1 ", "N2", "n2"],
        }
        fields = [
            rng.choice(["", *keys.get(name, _VALID_FIELDS[dtype])])
            for name, dtype in zip(feed.columns, dtypes)
        ]
        for i in rng.sample(range(len(fields)), rng.choice([0, 0, 0, 1, 1, 2])):
            fields[i] = rng.choice(_INVALID_FIELDS[dtypes[i]])
        variants = [
            fields[:-1],
            [*fields, ""],
            [""],
            ["   "],
            ["\t"],
            list(feed.columns),
        ]
        lines.append(",".join(rng.choice(variants) if rng.random() < 0.15 else fields))
    return lines


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all tables with nulls, ties, duplicates, key variants, orphans, boundary values and retailer skew."""
    rng = random.Random(seed)

    def make_rows(table: str, count: int, non_null_columns: str = "") -> list[dict]:
        def pick_value(name: str, dtype: str) -> object:
            if name not in non_null_columns.split() and rng.random() < 0.12:
                return None
            return rng.choice(
                _VALUES_BY_COLUMN.get(name)
                or _VALUES_BY_TYPE.get(dtype.partition("(")[0], [None])
            )

        return [
            {name: pick_value(name, dtype) for name, dtype in TABLES[table].items()}
            for _ in range(count)
        ]

    def add_surrogate_keys(rows: list[dict], key_column: str) -> list[dict]:
        return [{**row, key_column: 3 * i - 4} for i, row in enumerate(rows)]

    skus = add_surrogate_keys(make_rows("dim_sku", 40, "sku pack_type"), "sku_key")
    retailers = add_surrogate_keys(
        make_rows("dim_retailer", 60, "retailer_id"), "retailer_key"
    )
    skus += [{**skus[0], "sku_key": 200, "sku": "SOLE", "pack_type": "Each"}]
    retailers += [{**retailers[0], "retailer_key": 200, "retailer_id": "SOLE"}]
    facts = [
        {
            **row,
            "sku_key": rng.choice([200, 999, *[rng.choice(skus)["sku_key"]] * 6]),
            "retailer_key": rng.choice(
                [200, 200, 200, 999, *[rng.choice(retailers[:40])["retailer_key"]] * 5]
            ),
        }
        for row in make_rows("fact_demand", 1200, "demand_date")
    ]
    redelivered_rows = [
        {
            "sku": "sole",
            "pack_type": "Each",
            "retailer_id": "SOLE ",
            **{name: fact[name] for name in copied_columns},
        }
        for copied_columns in [("demand_date", *MEASURE_COLUMNS)]
        for fact in facts[:400]
        if fact["sku_key"] == fact["retailer_key"] == 200
    ]
    new_skus = [
        {**skus[1], "sku": variant} for variant in ("new-1", "NEW-1 ", "NEW-1", "NEW-2")
    ]
    new_retailers = [
        {**retailers[1], "retailer_id": variant} for variant in ("n1", "N1 ", "N2")
    ]
    job_names = [
        "ETL",
        "ETL_a",
        "ETL-b",
        "ETLc",
        "etl_d",
        "MAINT_e",
        "ETL\n",
        " ETL_f",
        "ETL_never_run",
    ]
    return {
        "dim_sku": skus,
        "dim_retailer": retailers,
        "fact_demand": add_surrogate_keys(facts + facts[:60], "fact_key"),
        "stg_skus": make_rows("stg_skus", 25) + skus[-6:] * 2 + new_skus,
        "stg_retailers": make_rows("stg_retailers", 8)
        + retailers[-2:] * 2
        + new_retailers,
        "stg_demand": (make_rows("stg_demand", 300) + redelivered_rows) * 2
        + redelivered_rows[:1] * 300,
        "landing_lines": [
            row
            for feed in FEEDS.values()
            for day in ("20250801", "20250901", "20251001")
            for row in make_landing_rows(
                f"{feed.name}_{day}_site00.csv",
                *generate_edge_case_lines(feed, 40, rng),
            )
        ],
        "etl_jobs": [
            {**row, "job_id": i, "job_name": name}
            for i, (name, row) in enumerate(
                zip(job_names, make_rows("etl_jobs", 9, "enabled"))
            )
        ],
        "job_history": [
            {**row, "instance_id": i, "job_id": rng.choice([1, 1, 1, 99, *range(8)])}
            for i, row in enumerate(
                make_rows(
                    "job_history", 500, "step_id step_name run_status run_date run_time"
                )
            )
        ],
        "job_activity": [
            {**row, "job_id": i % 10, "session_id": i // 10}
            for i, row in enumerate(make_rows("job_activity", 300))
        ],
    }
