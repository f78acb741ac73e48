"""DuckDB reference SQL for the dimension queries."""

from demandyard.schemas import (
    DIMENSIONS,
    PRODUCT_COLUMNS,
    PRODUCTS,
    RETAILERS,
    TABLES,
    Dimension,
)

LOAD_TIME = "TIMESTAMP '2025-10-01 02:00:00'"

CANONICAL_PACK_TYPE = """
    CASE WHEN lower(trim(pack_type, ' ')) IN ('each', 'ea') THEN 'Each'
         WHEN lower(trim(pack_type, ' ')) IN ('sleeve', 'slv') THEN 'Sleeve'
         WHEN lower(trim(pack_type, ' ')) IN ('tray', 'tr') THEN 'Tray'
         WHEN lower(trim(pack_type, ' ')) IN ('case', 'cs') THEN 'Case'
         ELSE trim(pack_type, ' ') END"""


def normalized_key(dimension: Dimension) -> str:
    """Build SQL that normalizes the natural key into a single join key, which is null if any key column is null."""
    return "({})".format(
        " || chr(1) || ".join(
            f"upper(rtrim({name}, ' '))" for name in dimension.natural_key
        )
    )


def accepted_rows(dimension: Dimension, staged: str) -> str:
    """Build SQL for the staged rows accepted by an upsert, including duplicates, with their normalized key ``nk``."""
    return f"""
    SELECT * FROM (SELECT *, {normalized_key(dimension)} AS nk FROM {staged})
    WHERE nk IS NOT NULL
    QUALIFY count(DISTINCT ({", ".join(dimension.attributes)})) OVER (PARTITION BY nk) = 1"""


def merged_dimension(dimension: Dimension, target: str, staged: str) -> str:
    """Build SQL for the dimension after an upsert, with the ``action`` applied to each row."""
    surrogate_key = dimension.key
    columns = TABLES[dimension.staging]
    updated_columns = ", ".join(
        f"d.{name}" if name in dimension.natural_key else f"m.{name}"
        for name in columns
    )
    return f"""
    WITH m AS (
        SELECT * FROM ({accepted_rows(dimension, staged)})
        QUALIFY row_number() OVER (PARTITION BY nk ORDER BY {", ".join(dimension.natural_key)}) = 1),
    d AS (SELECT *, {normalized_key(dimension)} AS nk FROM {target})
    SELECT {surrogate_key}, {", ".join(columns)}, load_date, 'untouched' AS action FROM d ANTI JOIN m USING (nk)
    UNION ALL
    SELECT {surrogate_key}, {updated_columns}, {LOAD_TIME}, 'updated' FROM d JOIN m USING (nk)
    UNION ALL
    SELECT (SELECT coalesce(max({surrogate_key}), 0) FROM d) + row_number() OVER (ORDER BY nk),
        {", ".join(columns)}, {LOAD_TIME}, 'inserted'
    FROM m ANTI JOIN d USING (nk)"""


def _upsert_query(dimension: Dimension) -> str:
    return merged_dimension(dimension, dimension.table, dimension.staging)


def _change_detection_query(dimension: Dimension) -> str:
    diff_exprs = ", ".join(
        f"CASE WHEN s.{name} IS DISTINCT FROM d.{name} THEN '{name}' END"
        for name in dimension.attributes
    )
    return f"""
    SELECT '{dimension.staging}' AS table_name, s.{dimension.natural_key[0]} AS natural_id,
        {"s.pack_type" if dimension == PRODUCTS else "NULL"} AS pack_type,
        CASE WHEN s.nk IS NULL THEN 'invalid'
             WHEN d.nk IS NULL THEN 'new'
             WHEN concat_ws(',', {diff_exprs}) <> '' THEN 'changed'
             ELSE 'unchanged' END AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(',', {diff_exprs}) END AS changed_columns
    FROM (SELECT *, {normalized_key(dimension)} AS nk FROM {dimension.staging}) s
    LEFT JOIN (
        SELECT * FROM (SELECT *, {normalized_key(dimension)} AS nk FROM {dimension.table})
        QUALIFY row_number() OVER (PARTITION BY nk ORDER BY {dimension.key}) = 1) d ON s.nk = d.nk"""


NORMALIZE_PACK_TYPES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, pack_type AS raw_pack_type, {CANONICAL_PACK_TYPE} AS pack_type, row_count
    FROM (SELECT pack_type, count(*) AS row_count FROM {table} GROUP BY pack_type)"""
    for table in ("stg_skus", "stg_demand")
)

DEDUPE_STAGED_SKUS = f"""
    SELECT * EXCLUDE (nk), count(*) OVER (PARTITION BY nk) AS copies
    FROM (SELECT *, {normalized_key(PRODUCTS)} AS nk FROM stg_skus)
    WHERE nk IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY nk
        ORDER BY {" + ".join(f"({name} IS NULL)::INT" for name in PRODUCT_COLUMNS)},
            {", ".join(f"{name} NULLS LAST" for name in PRODUCT_COLUMNS)}) = 1"""

DETECT_DIMENSION_CHANGES = " UNION ALL ".join(map(_change_detection_query, DIMENSIONS))

UPSERT_DIM_SKU = f"SELECT * EXCLUDE (action) FROM ({_upsert_query(PRODUCTS)})"

UPSERT_DIM_RETAILER = f"SELECT * EXCLUDE (action) FROM ({_upsert_query(RETAILERS)})"

UPSERT_DIMENSIONS = " UNION ALL ".join(f"""
    SELECT '{dimension.table}' AS table_name,
        count(*) FILTER (action = 'inserted') AS inserted_rows,
        count(*) FILTER (action = 'updated') AS updated_rows,
        count(*) FILTER (action = 'untouched') AS untouched_rows,
        (SELECT count(*) FROM {dimension.staging})
            - (SELECT count(*) FROM ({accepted_rows(dimension, dimension.staging)})) AS rejected_rows,
        count(*) AS row_count
    FROM ({_upsert_query(dimension)})""" for dimension in DIMENSIONS)
