"""Month-over-month and year-over-year commodity price trends. Units are ignored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    log,
    month,
    row_number,
    unix_date,
    when,
)

from quotemill.functions.dates import month_index, month_start, week_start
from quotemill.functions.prices import round_for_ranking
from quotemill.operators.selection import filter_not_null, filter_valid_prices
from quotemill.schema import SERIES_KEY


def compute_monthly_prices(quotes: DataFrame, *keys: str) -> DataFrame:
    """Compute `price`, the mean of valid `average` values, grouped by name, any additional `keys` and month."""
    by_month = filter_valid_prices(quotes, "name", *keys).groupBy(
        "name", *keys, month_start()
    )
    return by_month.agg(avg("average").alias("price"))


def price_at_month_offset(offset: int, *keys: str) -> Column:
    """Return the price exactly `offset` calendar months later (earlier if negative), or null if there is none.

    Applies to the output of `compute_monthly_prices`.
    """
    return F.max("price").over(
        Window.partitionBy("name", *keys)
        .orderBy(month_index())
        .rangeBetween(offset, offset)
    )


def compute_year_over_year_inflation(quotes: DataFrame) -> DataFrame:
    """Compute like-for-like inflation per name and month, using only series also priced twelve months earlier."""
    prices = compute_monthly_prices(quotes, *SERIES_KEY).withColumn(
        "prior", price_at_month_offset(-12, *SERIES_KEY)
    )
    matched = filter_not_null(prices, "prior").groupBy("name", "month_start")
    return matched.agg(
        count("*").alias("matched_items"),
        avg("price").alias("current_price"),
        avg("prior").alias("prior_price"),
        exp(avg(log(col("price") / col("prior")))).alias("yearly_ratio"),
    )


def get_monthly_top_movers(quotes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` names by month-over-month price increase, and its `top_n` by decrease.

    Spark applies the limit map-side before the shuffle, so no single task has to rank all of a month's names.
    """
    ratios = compute_monthly_prices(quotes).withColumn(
        "price_ratio", col("price") / price_at_month_offset(-1)
    )
    ratio = round_for_ranking("price_ratio")
    movers = ratios.filter(ratio != 1).withColumn(
        "direction", when(ratio > 1, "up").otherwise("down")
    )
    sort_key = when(ratio > 1, ratio).otherwise(-ratio)
    rank_window = Window.partitionBy("month_start", "direction").orderBy(
        sort_key.desc(), "name"
    )
    top_movers = movers.withColumn("mover_rank", row_number().over(rank_window)).filter(
        col("mover_rank") <= top_n
    )
    return top_movers.select(
        "month_start", "direction", "mover_rank", "name", "price", "price_ratio"
    )


def compute_seasonally_adjusted_prices(quotes: DataFrame) -> DataFrame:
    """Seasonally adjust each name's monthly price using classical multiplicative decomposition.

    `trend` is the centred 2x12 moving average and requires all thirteen months. `seasonal_factor` is the
    mean price-to-trend ratio for that calendar month across years.
    """
    trend_window = Window.partitionBy("name").orderBy(month_index()).rangeBetween(-6, 6)
    weighted_total = (
        F.sum("price").over(trend_window)
        - (price_at_month_offset(-6) + price_at_month_offset(6)) / 2
    )
    seasonal_window = Window.partitionBy("name", month("month_start"))
    return (
        compute_monthly_prices(quotes)
        .withColumn(
            "trend", when(count("*").over(trend_window) == 13, weighted_total / 12)
        )
        .withColumn(
            "seasonal_factor", avg(col("price") / col("trend")).over(seasonal_window)
        )
        .withColumn("adjusted_price", col("price") / col("seasonal_factor"))
    )


def detect_price_shocks(
    quotes: DataFrame,
    factor: float = 1.25,
    lookback_weeks: int = 8,
    min_series: int = 3,
) -> DataFrame:
    """Find runs of consecutive weeks in which a name had a market-wide, rather than local, 'shortage' or 'glut'.

    Each series' weekly price is compared with its own baseline over the preceding `lookback_weeks`. A week is
    flagged if the name has at least `min_series` series and a majority move in the same direction by more than
    `factor`. `price_ratio` is the geometric mean of all price-to-baseline ratios in the run.
    """
    series_keys = ("name", *SERIES_KEY)
    epoch_day = unix_date("week_start")
    by_week = filter_valid_prices(quotes, *series_keys).groupBy(
        *series_keys, week_start()
    )
    lookback = (
        Window.partitionBy(*series_keys)
        .orderBy(epoch_day)
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    levels = by_week.agg(avg(log("average")).alias("level"))
    ratios = filter_not_null(
        levels.withColumn("ratio", exp(col("level") - avg("level").over(lookback))),
        "ratio",
    )

    def has_majority(condition: Column) -> Column:
        return (count("*") >= min_series) & (2 * count_if(condition) > count("*"))

    ratio = round_for_ranking("ratio")
    shock_type = when(has_majority(ratio > factor), "shortage").when(
        has_majority(ratio < 1 / factor), "glut"
    )
    weekly_stats = ratios.groupBy("name", "week_start").agg(
        shock_type.alias("kind"),
        F.sum(log("ratio")).alias("total"),
        count("*").alias("series"),
    )
    # Gaps and islands: this difference is constant across consecutive weeks.
    run_id = epoch_day - 7 * row_number().over(
        Window.partitionBy("name", "kind").orderBy("week_start")
    )
    runs = (
        filter_not_null(weekly_stats, "kind")
        .withColumn("run", run_id)
        .groupBy("name", "kind", "run")
    )
    return runs.agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.max("series").alias("series_count"),
        exp(F.sum("total") / F.sum("series")).alias("price_ratio"),
    ).drop("run")
