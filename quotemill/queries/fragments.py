"""Shared SQL subqueries and predicates."""

from quotemill.schema import (
    COMMON_PRODUCE,
    PRICE_COLUMNS,
    QUOTE_COLUMNS,
    QUOTE_KEY,
    QUOTE_VALUES,
)

COLUMNS = ", ".join(QUOTE_COLUMNS)
KEY = ", ".join(QUOTE_KEY)
SERIES_WINDOW = "PARTITION BY name_original, location ORDER BY date"
MONTH = "date_trunc('month', date)::DATE"
YEAR = "year(date)::INTEGER"
DAILY_MEANS = (
    "avg(average) AS avg_price, avg(maximum) AS avg_max, avg(minimum) AS avg_min"
)
CALENDAR = (
    f"{YEAR} AS year, month(date)::INTEGER AS month_num, monthname(date) AS month"
)
IS_PRODUCE = (
    "("
    + " OR ".join(
        f"contains(lower(name), '{keyword.lower()}')" for keyword in COMMON_PRODUCE
    )
    + ")"
)


def mean(column: str) -> str:
    """Build a mean expression that ignores null and NaN values."""
    return f"avg({column}) FILTER (NOT isnan({column}))"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def null_safe_equals(left: str, right: str, columns=QUOTE_KEY) -> str:
    """Build a null-safe equality join condition on `columns`."""
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}" for column in columns
    )


def valid_prices_sql(*columns: str, table: str = "master_quotes") -> str:
    """Build a subquery for rows with a finite, positive average and no nulls in `date` or `columns`.

    The average is also exposed as the double column `price`.
    """
    not_null_filters = "".join(
        f" AND {column} IS NOT NULL" for column in ("date", *columns)
    )
    return f"(SELECT *, average::DOUBLE AS price FROM {table} WHERE isfinite(average) AND average > 0{not_null_filters})"


def cleaned_quotes_sql(source: str) -> str:
    """Build a subquery that deduplicates labelled rows by key, keeping the first in ascending value order."""
    order_by = ", ".join(f"{column} NULLS LAST" for column in QUOTE_VALUES)
    return f"""(
        SELECT {COLUMNS} FROM {source} WHERE name_original IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}) = 1)"""


def latest_messages_sql(messages: str = "quote_feed") -> str:
    """Build a subquery for the latest labelled message per key."""
    return f"""(
        SELECT * FROM {messages} WHERE name_original IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY received_at DESC, message_id DESC) = 1)"""


def upsert_master_sql(messages: str) -> str:
    """Build a subquery for the master table after upserting the latest message per key."""
    return f"""(
        SELECT {COLUMNS}, message_id, received_at FROM {latest_messages_sql(messages)}
        UNION ALL
        SELECT {COLUMNS}, NULL, NULL FROM master_quotes m ANTI JOIN {latest_messages_sql(messages)} s ON {null_safe_equals("m", "s")})"""


def query_tables_sql(quotes: str, table_name_column: str) -> str:
    """Build a query that unions the three query tables derived from cleaned quotes."""
    return f"""
        SELECT 'prices_by_date' AS {table_name_column}, date, name, {DAILY_MEANS} FROM {quotes} GROUP BY date, name
        UNION ALL BY NAME
        SELECT 'prices_by_location' AS {table_name_column}, location, name, avg(average) AS avg_price
        FROM {quotes} GROUP BY location, name
        UNION ALL BY NAME
        SELECT DISTINCT 'metadata' AS {table_name_column}, name_original, name, type, color, unit FROM {quotes}"""


def cast_csv_field(column: str, field: str) -> str:
    """Build an expression that casts a CSV field to the type of the given quote column."""
    if column == "date":
        time_pattern = r"[ T]\d\d?:\d\d?(:\d\d?)?(\.\d+)?( ?[AaPp][Mm])?( ?[A-Z]{1,5})?( ?[+-]\d\d?(:?\d\d)?)?"
        date_expr = rf"regexp_extract({field}, '^ *(\d\d\d\d-\d\d?-\d\d?)({time_pattern})? *$', 1)"
        return f"try_strptime({date_expr}, '%Y-%m-%d')::DATE"
    if column in PRICE_COLUMNS:
        number_pattern = r"' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *'"
        return f"CASE WHEN regexp_full_match({field}, {number_pattern}) THEN TRY_CAST({field} AS FLOAT) END"
    return f"nullif({field}, '')"


SPLIT_LINES = """(
    SELECT *, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM csv_lines)"""

DATA_LINES = (
    f"(SELECT * FROM {SPLIT_LINES} WHERE line_no <> 1 AND trim(line_text, ' ') <> '')"
)

_POSITIONAL_COLUMNS = ", ".join(
    f"{cast_csv_field(column, f'fields[{position}]')} AS {column}"
    for position, column in enumerate(QUOTE_COLUMNS, 1)
)
SHEET_QUOTES = f"(SELECT *, {_POSITIONAL_COLUMNS} FROM {DATA_LINES})"

MERGED_MASTER = upsert_master_sql("quote_feed")

MONTHLY_PRICES = f"(SELECT name, {MONTH} AS month_start, avg(price) AS price FROM {valid_prices_sql('name')} GROUP BY ALL)"
