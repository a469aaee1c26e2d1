"""Deduplicate raw quotes and feed messages to one quote per product label, day and location.

Duplicates are reduced map-side before the shuffle, however many a key has. The retained row is chosen
deterministically, regardless of input order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, struct

from quotemill.schema import ARRIVAL_ORDER, QUOTE_COLUMNS, QUOTE_KEY, QUOTE_VALUES


def filter_labelled(quotes: DataFrame) -> DataFrame:
    """Return the rows with a non-null product label."""
    return quotes.filter(col("name_original").isNotNull())


def select_master_columns(quotes: DataFrame) -> DataFrame:
    """Select the ten quote columns in schema order."""
    return quotes.select(*QUOTE_COLUMNS)


def dedupe_quotes(quotes: DataFrame) -> DataFrame:
    """Keep one input row per key, using null-safe equality for dates and locations.

    Retains the first row in ascending order of name, type, color, unit, maximum, minimum and average. NaN sorts
    after all numbers and nulls sort last, so populated values are preferred over missing ones.
    """
    # Spark applies a window group limit before the shuffle, so each task emits only its first row per key.
    row_number = F.row_number().over(
        Window.partitionBy(*QUOTE_KEY).orderBy(*map(asc_nulls_last, QUOTE_VALUES))
    )
    return select_master_columns(
        quotes.withColumn("place", row_number).filter(col("place") == 1)
    )


def clean_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Drop unlabelled rows and duplicates. Rows with other nulls or invalid prices are kept."""
    return dedupe_quotes(filter_labelled(raw_quotes))


def get_latest_messages(feed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest labelled message per key, ordered by `received_at` and then `message_id`.

    `extra_aggs` are additional aggregates computed over all of the key's messages.
    """
    return get_latest_per_key(filter_labelled(feed), *extra_aggs)


def get_latest_per_key(messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Like `get_latest_messages`, but assumes that every message has a label."""
    latest = F.max(struct(*ARRIVAL_ORDER, *QUOTE_VALUES)).alias("latest")
    return (
        messages.groupBy(*QUOTE_KEY)
        .agg(latest, *extra_aggs)
        .select("*", "latest.*")
        .drop("latest")
    )
