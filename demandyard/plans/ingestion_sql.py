"""DuckDB SQL equivalents of the ingestion queries."""

from demandyard import feeds

# Regex that a raw value must match to be cast to each type.
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": "[01]",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

_QUOTED_FIELDS = """
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN [
        CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
        FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] END"""


def _value(position: int, data_type: str) -> str:
    field_expr = f"fields[{position}]"
    if data_type == "string":
        return f"nullif({field_expr}, '')"
    pattern = _TYPE_PATTERNS[data_type.split("(")[0]]
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {data_type}) END"


def parsed_lines(feed: feeds.Feed) -> str:
    """Build a query that parses a feed's data lines into typed columns, plus ``reason`` and ``column_name``."""
    columns = [
        (position, name, dtype)
        for position, (name, dtype) in enumerate(feed.columns.items(), 1)
    ]
    cast_exprs = ", ".join(
        f"{_value(position, dtype)} AS {name}" for position, name, dtype in columns
    )
    error_cases = " ".join(
        f"WHEN fields[{pos}] <> '' AND {name} IS NULL THEN '{name}'"
        for pos, name, _ in columns
    )
    return f"""
    SELECT *,
        CASE WHEN len(fields) = {len(columns)} THEN CASE {error_cases} END END AS column_name,
        CASE WHEN fields IS NULL THEN 'bad_quoting'
             WHEN len(fields) <> {len(columns)} THEN 'field_count'
             WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
    FROM (
        SELECT *, {cast_exprs}
        FROM (
            SELECT *, {_QUOTED_FIELDS if feed.quoted else "string_split(line_text, ',')"} AS fields
            FROM landing_lines
            WHERE feed = '{feed.name}' AND line_no <> 1 AND trim(line_text, ' ') <> ''))"""


def _typed_rows(feed: feeds.Feed) -> str:
    return f"SELECT {', '.join(feed.columns)} FROM ({parsed_lines(feed)}) WHERE reason IS NULL"


def _line_counts(feed: feeds.Feed) -> str:
    return f"""
    SELECT count(*) FILTER (reason IS NULL) AS row_count, count(reason) AS rejected_rows
    FROM ({parsed_lines(feed)})"""


def _column_profile(feed: feeds.Feed, column: str) -> str:
    value_expr = (
        f"unnest(string_split({column}, ','))" if column in feed.lists else column
    )
    return f"""
    SELECT '{feed.name}' AS feed, '{column}' AS column_name,
        (SELECT count(*) FROM {feed.name} WHERE reason IS NULL) AS row_count,
        (SELECT count(reason) FROM {feed.name}) AS rejected_rows,
        count(value) AS filled_values, count(DISTINCT value) AS distinct_values
    FROM (SELECT {value_expr} AS value FROM {feed.name} WHERE reason IS NULL)"""


INGEST_SKUS = _typed_rows(feeds.SKU_FEED)
INGEST_RETAILERS = _typed_rows(feeds.RETAILER_FEED)
INGEST_DEMAND = _typed_rows(feeds.DEMAND_FEED)
INGEST_CUSTOMER_EXPERIENCE = _typed_rows(feeds.CUSTOMER_EXPERIENCE_FEED)

CONVERSION_ERRORS = " UNION ALL ".join(
    f"""
    SELECT file_name, line_no, feed, reason, column_name, line_text
    FROM ({parsed_lines(feed)}) WHERE reason IS NOT NULL""" for feed in feeds.STAR_FEEDS
)

INGEST_TO_STAGING = " UNION ALL ".join(f"""
    SELECT '{feed.table}' AS table_name,
        (SELECT count(DISTINCT file_name) FROM landing_lines WHERE feed = '{feed.name}') AS file_count, *
    FROM ({_line_counts(feed)})""" for feed in feeds.STAR_FEEDS)

INGEST_AUXILIARY_FILES = "WITH {} {}".format(
    ", ".join(
        f"{feed.name} AS MATERIALIZED ({parsed_lines(feed)})"
        for feed in feeds.AUXILIARY_FEEDS
    ),
    " UNION ALL ".join(
        _column_profile(feed, column)
        for feed in feeds.AUXILIARY_FEEDS
        for column in feed.columns
    ),
)
