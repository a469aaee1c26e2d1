"""Monthly price forecasting per commodity."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    element_at,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
)

from quotemill.functions.dates import month_index
from quotemill.models.evaluation import Evaluation, evaluate
from quotemill.operators.inflation import compute_monthly_prices
from quotemill.workspace import pin

MIN_MONTHS = 24

# Ridge penalties on the intercept, the trend, and the sine and cosine of the annual and semi-annual harmonics.
PENALTIES = (0, 1, 0.5, 0.5, 3, 3)

# Fraction of a price shock that persists from one month to the next.
PERSISTENCE = 0.6


def forecast_monthly_prices(
    quotes: DataFrame, horizon: int = 6, held_out_months: int = 3
) -> Evaluation:
    """Forecast `horizon` months from a cutoff `held_out_months` before the latest month.

    One model is fitted per name with at least two years of prices by the cutoff. Log price is modelled as a
    linear trend with two seasonal harmonics, plus the exponentially decaying last residual. Later months only
    supply the `actual` prices used to score the forecast and the `baseline` (the last observed price).
    """

    @pandas_udf("array<double>")
    def forecast_udf(months: pd.Series, prices: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _extrapolate(month, np.log(price), horizon)
                for month, price in zip(months, prices)
            ]
        )

    monthly = pin(compute_monthly_prices(quotes))
    cutoff = monthly.agg(add_months(F.max("month_start"), -held_out_months)).scalar()
    training = monthly.withColumn("cutoff", cutoff).where(
        col("month_start") <= col("cutoff")
    )
    point = struct((month_index() - month_index("cutoff")).alias("month"), "price")
    histories = training.groupBy("name", "cutoff").agg(
        sort_array(collect_list(point)).alias("points")
    )
    forecasts = histories.where(size("points") >= MIN_MONTHS).select(
        "name",
        "cutoff",
        element_at("points.price", -1).alias("baseline"),
        posexplode(forecast_udf("points.month", "points.price")).alias(
            "step", "forecast"
        ),
    )
    with_month = forecasts.withColumn(
        "month_start", add_months("cutoff", col("step") + 1)
    )
    with_actuals = with_month.join(
        monthly.withColumnRenamed("price", "actual"), ["name", "month_start"], "left"
    )
    return evaluate(
        with_actuals.select("name", "month_start", "actual", "baseline", "forecast"),
        "forecast",
    )


def _extrapolate(
    months: np.ndarray, log_prices: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast prices for months 1 to `horizon` from log prices at ascending month offsets up to 0."""
    design_matrix = _build_design_matrix(months)
    future_months = np.arange(1, horizon + 1)
    weights = np.linalg.solve(
        design_matrix.T @ design_matrix + np.diag(PENALTIES),
        design_matrix.T @ log_prices,
    )
    residual = log_prices[-1] - design_matrix[-1] @ weights
    return np.exp(
        _build_design_matrix(future_months) @ weights
        + residual * PERSISTENCE ** (future_months - months[-1])
    )


def _build_design_matrix(months: np.ndarray) -> np.ndarray:
    years = months / 12
    fourier_terms = [
        trig_fn(2 * np.pi * frequency * years)
        for frequency in (1, 2)
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack([np.ones(len(months)), years, *fourier_terms])
