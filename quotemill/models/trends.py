"""Price trend and annual seasonality: log price = a + b t + c sin(2 pi t) + d cos(2 pi t), t in years.

Least squares needs only the covariances of those terms, which Spark aggregates in one pass. The small
system is then solved in column expressions, so groups of any size are fitted without leaving the JVM.
"""

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    datediff,
    exp,
    expr,
    greatest,
    hypot,
    lit,
    log,
    sin,
    sqrt,
    struct,
    try_divide,
)

from quotemill.operators.selection import filter_valid_prices
from quotemill.schema import SERIES_KEY

TIME_ORIGIN = date(2021, 1, 1)
DAYS_PER_YEAR = 365.25

# Minimum numbers of quotes and distinct months of the year needed to separate seasonality from trend.
MIN_QUOTES = 30
MIN_MONTHS = 10


def _regression_terms() -> dict[str, Column]:
    years = datediff("date", lit(TIME_ORIGIN)) / DAYS_PER_YEAR
    return {
        "growth": years,
        "sine": sin(2 * math.pi * years),
        "cosine": cos(2 * math.pi * years),
    }


def fit_price_curves(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the model to each group with enough data, returning `quote_count` and a `curve` struct.

    The struct holds `intercept`, `growth`, `sine`, `cosine` and `error`, the root mean squared error (RMSE).
    """
    terms = list(_regression_terms())
    variables = [*terms, "price"]
    pairs = list(combinations_with_replacement(variables, 2))

    def covariance(left: str, right: str) -> Column:
        return col(f"{left}_{right}" if (left, right) in pairs else f"{right}_{left}")

    def determinant(replaced_term: str | None = None) -> Column:
        columns = ["price" if term == replaced_term else term for term in terms]
        (a, b, c), (d, e, f), (g, h, i) = (
            [covariance(row, column) for column in columns] for row in terms
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    points = filter_valid_prices(quotes, *keys).withColumns(
        {**_regression_terms(), "price": log("average")}
    )
    moments = points.groupBy(*keys).agg(
        count("*").alias("quote_count"),
        bit_count(bit_or(expr("shiftleft(1, month(date))"))).alias("months"),
        *[avg(variable).alias(f"mean_{variable}") for variable in variables],
        *[covar_pop(left, right).alias(f"{left}_{right}") for left, right in pairs],
    )
    eligible_groups = moments.filter(
        (col("quote_count") >= MIN_QUOTES) & (col("months") >= MIN_MONTHS)
    )
    # Solve the normal equations with Cramer's rule.
    fitted = eligible_groups.withColumns(
        {term: try_divide(determinant(term), determinant()) for term in terms}
    )
    intercept = col("mean_price") - sum(
        col(term) * col(f"mean_{term}") for term in terms
    )
    mse = covariance("price", "price") - sum(
        col(term) * covariance(term, "price") for term in terms
    )
    curve = struct(
        intercept.alias("intercept"), *terms, sqrt(greatest(mse, lit(0))).alias("error")
    )
    return fitted.select(*keys, "quote_count", curve.alias("curve"))


def predict_log_price(curve: Column) -> Column:
    """Predict the log price on the row's `date` from a fitted curve."""
    return curve["intercept"] + sum(
        curve[name] * term for name, term in _regression_terms().items()
    )


def fit_price_trend_models(quotes: DataFrame) -> DataFrame:
    """Return each series' annual growth, seasonal amplitude and RMSE as multiplicative factors."""
    return fit_price_curves(quotes, SERIES_KEY).select(
        *SERIES_KEY,
        "quote_count",
        exp("curve.growth").alias("yearly_factor"),
        exp(hypot("curve.sine", "curve.cosine")).alias("seasonal_factor"),
        exp("curve.error").alias("error_factor"),
    )
