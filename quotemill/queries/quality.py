"""Data quality checks for CSV price sheets, raw quotes and the master table."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.fields import MARKET_FORMATS, SheetOptions
from quotemill.operators import audit, parsing, quality, repair, spelling, units
from quotemill.plans import quarantine
from quotemill.queries.fragments import (
    COLUMNS,
    DATA_LINES,
    KEY,
    MONTH,
    SERIES_WINDOW,
    SHEET_QUOTES,
    SPLIT_LINES,
    YEAR,
    valid_prices_sql,
    cast_csv_field,
)
from quotemill.schema import PRICE_COLUMNS, QUOTE_COLUMNS, QUOTE_VALUES, TEXT_COLUMNS
from quotemill.sources.tables import read_table
from quotemill.workspace import new_job_folder


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that permissive parsing would corrupt, and return them with rejection reasons."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return quarantine.screen_lines(
        lines_df, new_job_folder(spark, "screened-lines")
    ).quarantined


QUARANTINE_CSV_LINES_SQL = f"""
    SELECT file_id, line_no, line_text, concat_ws(',',
        CASE WHEN len(fields) < 10 THEN 'too_few_fields' END,
        CASE WHEN len(fields) > 10 THEN 'too_many_fields' END,
        CASE WHEN fields[1] = '' THEN 'no_label' END,
        CASE WHEN fields[6] <> '' AND date IS NULL THEN 'bad_date' END,
        CASE WHEN fields[8] <> '' AND maximum IS NULL OR fields[9] <> '' AND minimum IS NULL
               OR fields[10] <> '' AND average IS NULL THEN 'bad_price' END) AS reasons
    FROM {SHEET_QUOTES} WHERE reasons <> ''
"""


def ingest_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quotes from all CSV files by header name; files with an unknown layout are reported."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return quarantine.screen_headers(
        lines_df, new_job_folder(spark, "screened-headers")
    ).accepted


_BY_NAME = ", ".join(
    cast_csv_field(column, f"fields[list_position(names, '{column}')]")
    + f" AS {column}"
    for column in QUOTE_COLUMNS
)
INGEST_CSV_BY_HEADER_SQL = f"""
    WITH headers AS (
        SELECT file_id, [lower(trim(field, ' ')) FOR field IN fields] AS names
        FROM {SPLIT_LINES} WHERE line_no = 1)
    SELECT file_id, {_BY_NAME} FROM {DATA_LINES} JOIN headers USING (file_id)
    WHERE list_contains(names, 'name_original')
"""


def recover_csv_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV lines with nonstandard dates or prices, parsed using common market formats."""
    return parsing.recovered_values(
        read_table(spark, data_dir, "csv_lines"), SheetOptions(**MARKET_FORMATS)
    )


_TYPED = {
    column: f"fields[{QUOTE_COLUMNS.index(column) + 1}]"
    for column in ("date", *PRICE_COLUMNS)
}


def _fallback_parse_sql(column: str, field: str) -> str:
    if column == "date":
        pattern = r"\d\d?/\d\d?/\d{4}"
        parse_expr = f"try_strptime({field}, '%m/%d/%Y')::DATE"
    else:
        pattern = r"(Rs )?([^,]*|[+-]?\d{1,3}(,\d{3})+(\.\d*)?)"
        parse_expr = cast_csv_field(
            column, f"replace(regexp_replace({field}, '^Rs ', ''), ',', '')"
        )
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN {parse_expr} END AS other_{column}"


def _nonstandard_columns_sql(null_check: str) -> str:
    case_exprs = (
        f"CASE WHEN {field} <> '' AND lines.{column} IS NULL AND other_{column} {null_check} THEN '{column}' END"
        for column, field in _TYPED.items()
    )
    return f"concat_ws(',', {', '.join(case_exprs)})"


_EITHER = ", ".join(
    f"coalesce({name}, other_{name}) AS {name}" if name in _TYPED else name
    for name in QUOTE_COLUMNS
)
RECOVER_CSV_VALUES_SQL = f"""
    SELECT file_id, line_no, {_EITHER},
           {_nonstandard_columns_sql("IS NOT NULL")} AS recovered, {_nonstandard_columns_sql("IS NULL")} AS unreadable
    FROM (SELECT *, {", ".join(_fallback_parse_sql(*item) for item in _TYPED.items())} FROM {SHEET_QUOTES}) lines
    WHERE recovered <> '' OR unreadable <> ''
"""


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw quotes with missing keys or invalid prices, and return them with rejection reasons."""
    raw_df = read_table(spark, data_dir, "raw_quotes")
    return quarantine.quarantine_invalid_quotes(
        raw_df, new_job_folder(spark, "screened-quotes")
    ).quarantined


VALIDATE_QUOTES_SQL = f"""
    SELECT {COLUMNS}, concat_ws(',',
        CASE WHEN name_original IS NULL THEN 'no_label' END,
        CASE WHEN name IS NULL THEN 'no_name' END,
        CASE WHEN date IS NULL THEN 'no_date' END,
        CASE WHEN len(finite) < 3 THEN 'missing_price' END,
        CASE WHEN list_min(finite) <= 0 THEN 'not_positive' END,
        CASE WHEN isfinite(minimum) AND isfinite(maximum) AND minimum > maximum THEN 'inverted_range' END,
        CASE WHEN len(finite) = 3 AND minimum <= maximum AND average NOT BETWEEN minimum AND maximum
             THEN 'average_outside' END) AS reasons
    FROM (SELECT *, [p FOR p IN [maximum, minimum, average] IF isfinite(p)] AS finite FROM raw_quotes)
    WHERE reasons <> ''
"""


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting values in the raw quotes, and list the columns that differ."""
    return audit.find_duplicate_key_conflicts(read_table(spark, data_dir, "raw_quotes"))


_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in QUOTE_VALUES
)
DUPLICATE_KEY_CONFLICTS_SQL = f"""
    SELECT {KEY}, count(*) AS row_count, count(DISTINCT ({COLUMNS})) AS version_count,
           concat_ws(',', {_DIFFERING}) AS differing_columns,
           min(average) FILTER (isfinite(average)) AS lowest_average,
           max(average) FILTER (isfinite(average)) AS highest_average
    FROM raw_quotes WHERE name_original IS NOT NULL GROUP BY {KEY} HAVING version_count > 1
"""


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and cleaned row counts per location and month."""
    return audit.reconcile_cleaning_counts(read_table(spark, data_dir, "raw_quotes"))


CLEANING_RECONCILIATION_SQL = f"""
    SELECT location, month_start, raw_rows, raw_rows - labelled AS no_label_rows,
           labelled - versions AS repeated_rows, versions - kept_rows AS conflicting_rows, kept_rows
    FROM (
        SELECT location, {MONTH} AS month_start, count(*) AS raw_rows, count(name_original) AS labelled,
               count(DISTINCT ({COLUMNS})) FILTER (name_original IS NOT NULL) AS versions,
               count(DISTINCT ({KEY})) FILTER (name_original IS NOT NULL) AS kept_rows
        FROM raw_quotes GROUP BY ALL)
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw quote columns per year: null counts, value ranges and distinct counts."""
    return audit.profile_columns(read_table(spark, data_dir, "raw_quotes"))


def _column_profile_sql(column: str) -> str:
    text_expr = column if column in TEXT_COLUMNS else "NULL::VARCHAR"
    price_expr = column if column in PRICE_COLUMNS else "NULL::FLOAT"
    return f"""
        SELECT {YEAR} AS year, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(*) FILTER (isnan({price_expr})) AS nan_count,
               count(DISTINCT {column}) AS distinct_count, max(length({text_expr}))::INTEGER AS max_length,
               min({price_expr}) FILTER (isfinite({price_expr})) AS lowest,
               max({price_expr}) FILTER (isfinite({price_expr})) AS highest
        FROM raw_quotes GROUP BY 1"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_column_profile_sql, QUOTE_COLUMNS))


def yearly_prices_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean prices per unit of sale, flagging overall means that mix units."""
    return quality.compute_yearly_prices_by_unit(
        read_table(spark, data_dir, "master_quotes")
    )


YEARLY_PRICES_BY_UNIT_SQL = f"""
    WITH used AS (
        SELECT {YEAR} AS year, name, nullif(lower(trim(unit, ' ')), '') AS unit, average
        FROM master_quotes WHERE name IS NOT NULL AND date IS NOT NULL AND isfinite(average))
    SELECT *
    FROM (SELECT year, name, unit, count(*) AS quote_count, avg(average) AS average FROM used GROUP BY ALL)
    JOIN (SELECT year, name, avg(average) AS blended_average, count(DISTINCT unit) > 1 AS mixed
          FROM used GROUP BY ALL) USING (year, name)
"""


def standard_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prices to each commodity's most frequent unit of sale, using factors estimated from the quotes."""
    return units.convert_to_standard_units(read_table(spark, data_dir, "master_quotes"))


STANDARD_UNIT_PRICES_SQL = f"""
    WITH used AS (SELECT * REPLACE (nullif(lower(trim(unit, ' ')), '') AS unit) FROM {valid_prices_sql("name")}),
    standards AS (
        SELECT name, unit AS standard_unit FROM used WHERE unit IS NOT NULL GROUP BY name, unit
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, unit) = 1),
    monthly AS (SELECT name, name_original, {MONTH} AS month, unit, avg(price) AS price FROM used GROUP BY ALL),
    factors AS (
        SELECT name, other.unit, median(usual.price / other.price) AS ratio
        FROM monthly other JOIN monthly usual USING (name, name_original, month) JOIN standards USING (name)
        WHERE usual.unit = standard_unit GROUP BY ALL HAVING count(*) >= 3)
    SELECT name_original, name, location, date, unit, average, standard_unit,
           if(unit = standard_unit, 1, ratio) AS factor, price * factor AS standard_average
    FROM used LEFT JOIN standards USING (name) LEFT JOIN factors USING (name, unit)
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than a week per product and location."""
    return quality.find_reporting_gaps(read_table(spark, data_dir, "master_quotes"))


REPORTING_GAPS_SQL = f"""
    WITH steps AS (
        SELECT name_original, location, date AS last_date, lead(date) OVER ({SERIES_WINDOW}) AS next_date
        FROM master_quotes WHERE location IS NOT NULL AND date IS NOT NULL)
    SELECT *, (next_date - last_date - 1)::INTEGER AS missing_days FROM steps WHERE next_date - last_date > 7
    UNION ALL
    SELECT steps.*, (latest - last_date)::INTEGER FROM steps, (SELECT max(date) AS latest FROM master_quotes)
    WHERE next_date IS NULL AND latest - last_date > 7
"""


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive quotes with an identical price."""
    return quality.find_stale_price_runs(read_table(spark, data_dir, "master_quotes"))


STALE_PRICE_RUNS_SQL = f"""
    SELECT name_original, location, min(date) AS first_date, max(date) AS last_date,
           count(*) AS quote_count, average
    FROM (
        SELECT *, row_number() OVER ({SERIES_WINDOW})
                  - row_number() OVER (PARTITION BY name_original, location, average ORDER BY date) AS run
        FROM {valid_prices_sql("location")})
    GROUP BY name_original, location, average, run HAVING quote_count >= 5
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price outliers per product and month across all locations, using median absolute deviation."""
    return quality.detect_price_outliers(read_table(spark, data_dir, "master_quotes"))


PRICE_OUTLIERS_SQL = f"""
    SELECT name_original, location, date, average, median_price,
           median(abs(price - median_price)) OVER peers AS median_deviation
    FROM (SELECT *, median(price) OVER (PARTITION BY name_original, {MONTH}) AS median_price FROM {valid_prices_sql()})
    WINDOW peers AS (PARTITION BY name_original, {MONTH})
    QUALIFY count(*) OVER peers >= 10 AND median_deviation > 0
        AND abs(price - median_price) > 5 * median_deviation
"""


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a commodity name to its canonical name."""
    return spelling.group_name_variants(read_table(spark, data_dir, "master_quotes"))


def unified_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly prices per commodity, merging spelling variants without mixing units."""
    return spelling.compute_unified_yearly_trends(
        read_table(spark, data_dir, "master_quotes")
    )


def repaired_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table with obvious errors corrected, listing the repairs applied to each quote."""
    return repair.repair_quotes(read_table(spark, data_dir, "master_quotes"))


REPAIRED_QUOTES_SQL = """
    WITH usual AS (
        SELECT name_original, name AS usual_name FROM master_quotes WHERE name IS NOT NULL
        GROUP BY name_original, name
        QUALIFY row_number() OVER (PARTITION BY name_original ORDER BY count(*) DESC, name) = 1),
    checked AS (
        SELECT *, greatest(maximum, minimum) AS top, least(maximum, minimum) AS bottom,
               isfinite(maximum) AND isfinite(minimum) AND bottom > 0 AND top <= 2 * bottom AS trusted,
               coalesce(isfinite(average) AND average > 0, false) AS usable,
               CASE WHEN trusted AND NOT usable THEN ((top::DOUBLE + bottom) / 2)::FLOAT END AS filled,
               [(average::DOUBLE / 10)::FLOAT, TRY_CAST(average::DOUBLE * 10 AS FLOAT)] AS shifted
        FROM master_quotes LEFT JOIN usual USING (name_original)),
    mended AS (
        SELECT *, CASE WHEN trusted AND usable AND average NOT BETWEEN bottom AND top
                       THEN [price FOR price IN shifted IF price BETWEEN bottom AND top][1] END AS moved
        FROM checked)
    SELECT name_original, coalesce(name, usual_name) AS name, type, color, location, date, unit,
           if(trusted, top, maximum) AS maximum, if(trusted, bottom, minimum) AS minimum,
           coalesce(filled, moved, average) AS average,
           concat_ws(',',
               CASE WHEN name IS NULL AND usual_name IS NOT NULL THEN 'filled_name' END,
               CASE WHEN trusted AND minimum > maximum THEN 'swapped_range' END,
               CASE WHEN filled IS NOT NULL THEN 'filled_average' END,
               CASE WHEN moved IS NOT NULL THEN 'moved_decimal_point' END) AS repairs
    FROM mended
"""
