"""Raw data audits: column profiling, row count reconciliation and diffs against the master table.

In all comparisons, null equals only null, NaN equals only NaN, and strings must match exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    isnan,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    substr,
    trim,
    unix_date,
    when,
    xxhash64,
)

from quotemill.functions.dates import calendar_year, month_start
from quotemill.functions.prices import finite_or_null
from quotemill.functions.text import join_true_condition_names
from quotemill.operators.cleaning import clean_quotes, filter_labelled
from quotemill.operators.joins import null_safe_join, prefilter_by_keys, union_tables
from quotemill.schema import (
    PRICE_COLUMNS,
    QUOTE_COLUMNS,
    QUOTE_KEY,
    QUOTE_VALUES,
    SERIES_KEY,
    TEXT_COLUMNS,
)
from quotemill.workspace import pin

# Dates are stored as signed 32-bit day numbers, so this value cannot collide with a real date.
_NULL_DATE_SENTINEL = 2**31


def _count_row_copies(raw: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return raw.groupBy(*QUOTE_COLUMNS).agg(count("*").alias("copies"))


def find_duplicate_key_conflicts(raw: DataFrame) -> DataFrame:
    """Return keys with conflicting rows, where deduplication would lose data, and the columns that differ.

    Most keys are unique, so counting key hashes filters them out before any full rows are shuffled. False
    positives only add work and do not affect the result.
    """

    def has_conflict(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    hashed = filter_labelled(raw).withColumn("key_hash", xxhash64(*QUOTE_KEY))
    duplicate_hashes = pin(
        hashed.groupBy("key_hash").count().filter(col("count") > 1).drop("count")
    )
    candidates, _ = prefilter_by_keys(
        hashed, duplicate_hashes, ["key_hash"], duplicate_hashes.count()
    )
    key_stats = (
        _count_row_copies(candidates)
        .groupBy(*QUOTE_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            join_true_condition_names(
                {column: has_conflict(column) for column in QUOTE_VALUES}
            ).alias("differing_columns"),
            F.min(finite_or_null("average")).alias("lowest_average"),
            F.max(finite_or_null("average")).alias("highest_average"),
        )
    )
    return key_stats.filter(col("version_count") > 1)


def reconcile_cleaning_counts(raw: DataFrame) -> DataFrame:
    """Break down raw row counts per location and month into unlabelled, duplicate, conflicting and retained rows."""
    key_stats = (
        _count_row_copies(raw)
        .groupBy(*QUOTE_KEY)
        .agg(F.sum("copies").alias("rows"), count("*").alias("versions"))
    )
    has_label = col("name_original").isNotNull()
    row_count = col("rows")
    version_count = col("versions")

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(when(condition, amount).otherwise(0))

    return key_stats.groupBy("location", month_start()).agg(
        F.sum(row_count).alias("raw_rows"),
        sum_if(~has_label, row_count).alias("no_label_rows"),
        sum_if(has_label, row_count - version_count).alias("repeated_rows"),
        sum_if(has_label, version_count - 1).alias("conflicting_rows"),
        count_if(has_label).alias("kept_rows"),
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null, NaN and exact distinct counts, maximum string length and finite range per column and year.

    Columns of the same type are unpivoted and aggregated into value counts, from which all metrics are derived.
    """

    def count_values(value_column: str, *columns: str) -> DataFrame:
        unpivoted = raw.select(calendar_year(), *columns).unpivot(
            "year", list(columns), "column_name", value_column
        )
        return unpivoted.groupBy(*unpivoted.columns).count()

    columns_by_kind = {"text": TEXT_COLUMNS, "day": ["date"], "price": PRICE_COLUMNS}
    value_counts = union_tables(
        {
            kind: count_values(kind, *columns)
            for kind, columns in columns_by_kind.items()
        },
        "kind",
    )
    is_null = isnull("text") & isnull("day") & isnull("price")
    return value_counts.groupBy("year", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
        F.sum(when(isnan("price"), col("count")).otherwise(0)).alias("nan_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(length("text")).alias("max_length"),
        F.min(finite_or_null("price")).alias("lowest"),
        F.max(finite_or_null("price")).alias("highest"),
    )


def compute_reload_diff(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Return the keys that a full reload of the master table from the cleaned raw data would add, remove or change.

    Null keys are encoded first so that cleaning and the join share a single shuffle of the raw data.
    """

    def prefix_value_columns(quotes: DataFrame, prefix: str) -> DataFrame:
        value_columns = [
            col(column).alias(f"{prefix}_{column}") for column in QUOTE_VALUES
        ]
        return quotes.select(lit(True).alias(prefix), *QUOTE_KEY, *value_columns)

    existing = prefix_value_columns(_encode_null_keys(master), "old")
    incoming = prefix_value_columns(
        clean_quotes(_encode_null_keys(filter_labelled(raw))), "new"
    )
    changed_columns = join_true_condition_names(
        {
            column: ~col(f"old_{column}").eqNullSafe(col(f"new_{column}"))
            for column in QUOTE_VALUES
        }
    )
    is_matched = isnotnull("old") & isnotnull("new")
    changes = null_safe_join(existing, incoming, QUOTE_KEY, "full").filter(
        ~is_matched | (changed_columns != "")
    )
    return _decode_null_keys(changes).select(
        *QUOTE_KEY,
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("changed")
        .alias("change_type"),
        when(is_matched, changed_columns).alias("changed_columns"),
        "old_average",
        "new_average",
    )


def _encode_null_keys(quotes: DataFrame) -> DataFrame:
    """Replace nulls in key columns with sentinel values that cannot collide with other keys.

    Dates become day numbers. Null strings become empty, and empty or blank strings are escaped with an extra space.
    """

    def encode_text(text: Column) -> Column:
        return coalesce(when(trim(text) == "", concat(text, lit(" "))), text, lit(""))

    encoded = {column: encode_text(col(column)) for column in SERIES_KEY}
    return quotes.withColumns(
        encoded | {"date": coalesce(unix_date("date"), lit(_NULL_DATE_SENTINEL))}
    )


def _decode_null_keys(df: DataFrame) -> DataFrame:
    """Restore the key values encoded by `_encode_null_keys`."""

    def decode_text(text: Column) -> Column:
        return when(trim(text) != "", text).when(text != "", substr(text, lit(2)))

    decoded = {column: decode_text(col(column)) for column in SERIES_KEY}
    return df.withColumns(
        decoded
        | {
            "date": date_from_unix_date(
                nullif("date", lit(_NULL_DATE_SENTINEL)).cast("int")
            )
        }
    )
