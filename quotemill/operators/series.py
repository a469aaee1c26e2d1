"""Time series analyses of the prices in a cleaned table.

Each needs a single shuffle on the series key. A series has at most one quote per day, so even the most quoted
commodity or location is spread over many small groups. Only quotes with a date, a location and a finite,
positive average are included, and units are ignored.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    first,
    lag,
    last,
    lead,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from quotemill.functions.dates import calendar_year, week_start
from quotemill.functions.prices import usable_or_null
from quotemill.operators.selection import filter_valid_prices
from quotemill.schema import SERIES_KEY


def get_price_points(quotes: DataFrame) -> DataFrame:
    """Return the valid (name_original, location, date, average) points of all series."""
    return filter_valid_prices(quotes, *SERIES_KEY).select(
        *SERIES_KEY, "date", "average"
    )


def series_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by series and `extra_keys`, ordered by date. Range frames count calendar days."""
    return Window.partitionBy(*SERIES_KEY, *extra_keys).orderBy(unix_date("date"))


def compute_price_changes(quotes: DataFrame) -> DataFrame:
    """Compute each price's ratio to the previous price and to the latest price at least a week older."""
    window = series_window()
    previous_average = lag("average").over(window)
    week_ago_average = last("average").over(
        window.rangeBetween(Window.unboundedPreceding, -7)
    )
    return get_price_points(quotes).withColumns(
        {
            "previous_date": lag("date").over(window),
            "previous_average": previous_average,
            "price_ratio": col("average") / previous_average,
            "week_ratio": col("average") / week_ago_average,
        }
    )


def compute_moving_price_bands(quotes: DataFrame) -> DataFrame:
    """Compute each quote's trailing 7-day mean and trailing 30-day count, mean, range and standard deviation."""
    window_7d = series_window().rangeBetween(-6, 0)
    window_30d = series_window().rangeBetween(-29, 0)
    return get_price_points(quotes).select(
        *SERIES_KEY,
        "date",
        avg("average").over(window_7d).alias("mean_7d"),
        count("*").over(window_30d).cast("int").alias("count_30d"),
        avg("average").over(window_30d).alias("mean_30d"),
        F.min("average").over(window_30d).alias("low_30d"),
        F.max("average").over(window_30d).alias("high_30d"),
        stddev_samp("average").over(window_30d).alias("stddev_30d"),
    )


def forward_fill_daily_prices(quotes: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Return one row per day from each series' first quote to its last, forward-filling up to `max_age_days`."""
    days_covered = coalesce(
        datediff(lead("date").over(series_window()), "date"), lit(1)
    )
    daily = (
        get_price_points(quotes)
        .withColumn("days_covered", days_covered)
        .withColumn("age_days", explode(sequence(lit(0), col("days_covered") - 1)))
    )
    return daily.select(
        *SERIES_KEY,
        date_add("date", col("age_days")).alias("date"),
        when(col("age_days") <= max_age_days, col("average")).alias("price"),
        "age_days",
    )


def compute_weekly_price_bars(quotes: DataFrame) -> DataFrame:
    """Compute the open, high, low, close (OHLC) and mean price of each series per Monday-to-Sunday week."""
    by_week = filter_valid_prices(quotes, *SERIES_KEY).groupBy(
        *SERIES_KEY, week_start()
    )
    return by_week.agg(
        min_by("average", "date").alias("open_price"),
        max_by("average", "date").alias("close_price"),
        F.max(usable_or_null("maximum")).alias("high_price"),
        F.min(usable_or_null("minimum")).alias("low_price"),
        avg("average").alias("mean_price"),
        count("*").cast("int").alias("quote_count"),
    )


def build_latest_price_board(quotes: DataFrame) -> DataFrame:
    """Return each series' latest price, its age as of the table's last day, and its trailing-year statistics."""
    points = get_price_points(quotes)
    latest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("date"))
    with_latest = points.withColumns(
        {
            "last_date": first("date").over(latest_first),
            "last_average": first("average").over(latest_first),
        }
    )
    trailing_year = with_latest.filter(datediff("last_date", "date") < 365)
    stats = trailing_year.groupBy(*SERIES_KEY, "last_date", "last_average").agg(
        F.min("average").alias("year_low"),
        F.max(struct("average", "date")).alias("high"),
        (count_if(col("average") < col("last_average")) / count("*")).alias(
            "cheaper_share"
        ),
    )
    return stats.select(
        *SERIES_KEY,
        col("last_date").alias("date"),
        col("last_average").alias("average"),
        datediff(points.agg(F.max("date")).scalar(), "last_date").alias("age_days"),
        "year_low",
        col("high.average").alias("year_high"),
        col("high.date").alias("high_date"),
        "cheaper_share",
    )


def compute_return_volatility(quotes: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute the standard deviation of returns and the maximum run-up from an earlier low, per series and year.

    Each log return is divided by the square root of the elapsed days, which makes weekly and daily
    series comparable.
    """
    year_window = series_window("year")
    elapsed_days = datediff("date", lag("date").over(year_window))
    scaled_return = log(col("average") / lag("average").over(year_window)) / sqrt(
        elapsed_days
    )
    run_up = col("average") / F.min("average").over(year_window)
    returns = (
        get_price_points(quotes)
        .select("*", calendar_year())
        .withColumns({"move": scaled_return, "climb": run_up})
    )
    yearly = returns.groupBy(*SERIES_KEY, "year").agg(
        count("move").cast("int").alias("move_count"),
        stddev_samp("move").alias("volatility"),
        F.max("climb").alias("largest_climb"),
    )
    return yearly.filter(col("move_count") >= min_returns)
