"""Hedonic regressions that estimate the price effects of location, variety and colour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, exp, lit, log

from quotemill.functions.dates import month_start
from quotemill.models.least_squares import FitResult, fit_effects
from quotemill.operators.selection import filter_valid_prices


def location_price_levels(
    quotes: DataFrame, max_iterations: int | None = None
) -> FitResult:
    """Estimate a `price_level` per location, controlling for differences in product mix and timing.

    Uses the country-product-dummy method: the mean log price of an item (a label in one month) at a
    location is an item effect plus a location effect. Among locations connected by shared items, levels
    have a geometric mean of 1, weighted by `cell_count`, the number of items per location.
    """
    by_cell = filter_valid_prices(quotes, "location").groupBy(
        "name_original", month_start(), "location"
    )
    cells = by_cell.agg(avg(log("average")).alias("value")).withColumn("weight", lit(1))
    fit = fit_effects(
        cells,
        ["name_original", "month_start"],
        ["location"],
        max_iterations=max_iterations,
    )
    levels = fit.rows.select("level", "weight", exp("effect")).toDF(
        "location", "cell_count", "price_level"
    )
    return fit._replace(rows=levels)


def variety_premiums(quotes: DataFrame, penalty: float = 1.0) -> FitResult:
    """Estimate a price multiplier for each variety and colour, controlling for commodity and month.

    Effects are shared by all commodities, and the ridge `penalty` shrinks the multipliers of rare levels towards 1.
    Quotes with identical regressors are aggregated to one weighted mean, which does not change the fit.
    """
    by_cell = filter_valid_prices(quotes, "name").groupBy(
        "name", month_start(), "type", "color"
    )
    cells = by_cell.agg(count("*").alias("weight"), avg(log("average")).alias("value"))
    fit = fit_effects(cells, ["name", "month_start"], ["type", "color"], penalty)
    premiums = fit.rows.select("factor", "level", "weight", exp("effect"))
    return fit._replace(
        rows=premiums.toDF("attribute", "attribute_value", "quote_count", "premium")
    )
