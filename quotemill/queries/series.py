"""Time series queries over each product's prices at one location."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import series
from quotemill.queries.fragments import SERIES_WINDOW, YEAR, valid_prices_sql
from quotemill.sources.tables import read_table

_POINTS = valid_prices_sql("location")
_SAME_SERIES = "q.name_original = p.name_original AND q.location = p.location"


def quote_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's price change from the previous quote and from a week earlier."""
    return series.compute_price_changes(read_table(spark, data_dir, "master_quotes"))


QUOTE_PRICE_CHANGES_SQL = f"""
    SELECT q.name_original, q.location, q.date, q.average, q.previous_date, q.previous_average,
           q.price / q.previous_average AS price_ratio, q.price / p.price AS week_ratio
    FROM (
        SELECT *, lag(date) OVER ({SERIES_WINDOW}) AS previous_date, lag(average) OVER ({SERIES_WINDOW}) AS previous_average
        FROM {_POINTS}) q
    ASOF LEFT JOIN {_POINTS} p ON {_SAME_SERIES} AND q.date - 7 >= p.date
"""


def moving_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 30-day moving averages, with the 30-day range and standard deviation."""
    return series.compute_moving_price_bands(
        read_table(spark, data_dir, "master_quotes")
    )


MOVING_PRICE_BANDS_SQL = f"""
    SELECT q.name_original, q.location, q.date, avg(p.price) FILTER (q.date - p.date < 7) AS mean_7d,
           count(*)::INTEGER AS count_30d, avg(p.price) AS mean_30d, min(p.average) AS low_30d,
           max(p.average) AS high_30d, stddev_samp(p.price - q.price) AS stddev_30d
    FROM {_POINTS} q JOIN {_POINTS} p ON {_SAME_SERIES} AND q.date - p.date BETWEEN 0 AND 29
    GROUP BY ALL
"""


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to daily frequency, forward-filling prices for up to 7 days."""
    return series.forward_fill_daily_prices(
        read_table(spark, data_dir, "master_quotes")
    )


FILLED_DAILY_PRICES_SQL = f"""
    WITH calendar AS (
        SELECT name_original, location,
               unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM {_POINTS} GROUP BY name_original, location)
    SELECT q.*, CASE WHEN q.date - p.date <= 7 THEN p.average END AS price,
           (q.date - p.date)::INTEGER AS age_days
    FROM calendar q ASOF JOIN {_POINTS} p ON {_SAME_SERIES} AND q.date >= p.date
"""


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly open, high, low and close (OHLC) prices."""
    return series.compute_weekly_price_bars(
        read_table(spark, data_dir, "master_quotes")
    )


WEEKLY_PRICE_BARS_SQL = f"""
    SELECT name_original, location, date_trunc('week', date)::DATE AS week_start,
           first(average ORDER BY date) AS open_price, last(average ORDER BY date) AS close_price,
           max(maximum) FILTER (isfinite(maximum) AND maximum > 0) AS high_price,
           min(minimum) FILTER (isfinite(minimum) AND minimum > 0) AS low_price,
           avg(price) AS mean_price, count(*)::INTEGER AS quote_count
    FROM {_POINTS} GROUP BY ALL
"""


def latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price of each series, compared with its trailing year."""
    return series.build_latest_price_board(read_table(spark, data_dir, "master_quotes"))


LATEST_PRICE_BOARD_SQL = f"""
    WITH latest AS (
        SELECT *, (max(date) OVER () - date)::INTEGER AS age_days FROM {_POINTS}
        QUALIFY lead(date) OVER ({SERIES_WINDOW}) IS NULL)
    SELECT q.name_original, q.location, q.date, q.average, q.age_days,
           min(p.average) AS year_low, max(p.average) AS year_high,
           last(p.date ORDER BY p.average, p.date) AS high_date,
           avg((p.average < q.average)::INTEGER) AS cheaper_share
    FROM latest q JOIN {_POINTS} p ON {_SAME_SERIES} AND q.date - p.date <= 364
    GROUP BY ALL
"""


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log return volatility and the maximum run-up per series and year."""
    return series.compute_return_volatility(
        read_table(spark, data_dir, "master_quotes")
    )


RETURN_VOLATILITY_SQL = f"""
    SELECT name_original, location, {YEAR} AS year, count(step)::INTEGER AS move_count,
           stddev_samp(step) AS volatility, max(climb) AS largest_climb
    FROM (
        SELECT *, ln(price / lag(price) OVER so_far) / sqrt(date - lag(date) OVER so_far) AS step,
               price / min(price) OVER so_far AS climb
        FROM {_POINTS} WINDOW so_far AS (PARTITION BY name_original, location, year(date) ORDER BY date))
    GROUP BY ALL HAVING move_count >= 10
"""
