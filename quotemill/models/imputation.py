"""Imputation of missing average prices from neighbouring quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    datediff,
    dayofmonth,
    expr,
    get,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from quotemill.functions.dates import month_start
from quotemill.functions.prices import nan_to_null, usable_or_null
from quotemill.models.evaluation import Evaluation, evaluate
from quotemill.operators.joins import prepare_lookup
from quotemill.operators.selection import filter_not_null
from quotemill.schema import SERIES_KEY

HELD_OUT_DAY = 15

# Offsets of the neighbours relative to the imputed row, counting only known prices in the series.
NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)

# Neighbours more than this many days away are rescaled by the change in the commodity's monthly price.
NEAR_DAYS = 21


def impute_prices(quotes: DataFrame) -> Evaluation:
    """Compute an `estimate` for every null or NaN average and for held-out prices on the 15th of each month.

    The estimate is the median of the two preceding and two following known prices in the same series, which
    is robust to a single typo. A series with no known price falls back to the `baseline`: the mean price for
    its name in that month. Rows without a baseline are dropped. Held-out prices are excluded from both calculations.
    """
    price = usable_or_null("average")
    is_held_out_day = dayofmonth("date") == HELD_OUT_DAY
    observations = filter_not_null(quotes, "name", "location", "date").select(
        "name",
        *SERIES_KEY,
        "date",
        month_start(),
        when(~is_held_out_day, price).alias("known"),
        when(is_held_out_day, price).alias("actual"),
        nan_to_null("average").isNull().alias("missing"),
    )
    baselines = (
        filter_not_null(observations, "known")
        .groupBy("name", "month_start")
        .agg(avg("known").alias("baseline"))
    )
    point = when(col("known").isNotNull(), struct("date", "known", "baseline"))
    points = observations.join(
        prepare_lookup(baselines), ["name", "month_start"]
    ).withColumn("point", point)

    window_spec = f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY date"
    neighbours = array(
        *[
            expr(f"lead(point, {offset}) IGNORE NULLS OVER ({window_spec})")
            for offset in NEIGHBOUR_OFFSETS
        ]
    )
    is_held_out = col("actual").isNotNull()
    to_impute = points.withColumn("neighbours", neighbours).filter(
        is_held_out | col("missing")
    )
    candidates = to_impute.withColumn(
        "prices",
        sort_array(transform(array_compact("neighbours"), _estimate_from_neighbour)),
    )
    estimate = coalesce(_log_scale_median("prices"), "baseline")
    estimates = candidates.select(
        *SERIES_KEY,
        "date",
        is_held_out.alias("held_out"),
        "actual",
        "baseline",
        estimate.alias("estimate"),
    )
    return evaluate(estimates, "estimate")


def _estimate_from_neighbour(neighbour: Column) -> Column:
    needs_rescaling = F.abs(datediff(neighbour["date"], "date")) > NEAR_DAYS
    return neighbour["known"] * when(
        needs_rescaling, col("baseline") / neighbour["baseline"]
    ).otherwise(1.0)


def _log_scale_median(prices_column: str) -> Column:
    """Return the median of a sorted array, using the geometric mean of the middle pair, or null if it is empty."""
    lower_index, upper_index = (
        shiftright(size(prices_column) - offset, 1) for offset in (1, 0)
    )
    return sqrt(get(prices_column, lower_index) * get(prices_column, upper_index))
