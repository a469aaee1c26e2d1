"""Robust exponential smoothing of unevenly spaced price series."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    date_from_unix_date,
    inline,
    pandas_udf,
    sort_array,
    struct,
    unix_date,
)

from quotemill.operators.series import get_price_points
from quotemill.schema import SERIES_KEY


def smooth_prices(
    quotes: DataFrame, half_life_days: float = 7, clip_factor: float = 2
) -> DataFrame:
    """Return each valid quote with its series' `smoothed` price as of that date.

    The weight of past prices halves every `half_life_days`. Each new price is first clipped to within a factor
    of `clip_factor` of the smoothed price, limiting outliers such as a misplaced decimal point. Clipping makes
    the calculation recursive, which window functions cannot express, so a UDF receives whole series as arrays.
    """

    @pandas_udf("array<double>")
    def smooth_udf(days: pd.Series, prices: pd.Series) -> pd.Series:
        lengths = prices.map(len).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        flat_days = np.concatenate(days.tolist())
        flat_prices = np.concatenate(prices.tolist()).astype(float)
        smoothed = flat_prices.copy()
        # Vectorise each step across all series in the batch.
        for step in range(1, lengths.max()):
            idx = offsets[lengths > step] + step
            prev = smoothed[idx - 1]
            decay = 0.5 ** ((flat_days[idx] - flat_days[idx - 1]) / half_life_days)
            smoothed[idx] = decay * prev + (1 - decay) * np.clip(
                flat_prices[idx], prev / clip_factor, prev * clip_factor
            )
        return pd.Series(np.split(smoothed, offsets[1:]))

    point = struct(unix_date("date").alias("day"), "average")
    series = (
        get_price_points(quotes)
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list(point)).alias("point"))
    )
    smoothed = series.withColumn("smoothed", smooth_udf("point.day", "point.average"))
    return smoothed.select(*SERIES_KEY, inline(arrays_zip("point", "smoothed"))).select(
        *SERIES_KEY,
        date_from_unix_date("point.day").alias("date"),
        "point.average",
        "smoothed"
    )
