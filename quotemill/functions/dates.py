"""Date expressions. All are independent of the session time zone, except `as_date` on a timestamp."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    floor,
    month,
    trunc,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def as_date(col_name: str) -> Column:
    """Cast the column to a date, returning null for unparseable values."""
    return col(col_name).try_cast("date")


def month_name(date_col: Column | str = "date") -> Column:
    """Return the full English name of the month."""
    return date_format(date_col, "MMMM")


def month_start(date_col: Column | str = "date") -> Column:
    """Return the first day of the date's month."""
    return trunc(date_col, "month").alias("month_start")


def week_start(date_col: Column | str = "date") -> Column:
    """Return the Monday of the date's week."""
    return trunc(date_col, "week").alias("week_start")


def calendar_year(date_col: Column | str = "date") -> Column:
    """Return the date's year."""
    return year(date_col).alias("year")


def month_index(date_col: Column | str = "month_start") -> Column:
    """Return a sequential month number for month arithmetic and window range frames."""
    return year(date_col) * 12 + month(date_col)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
