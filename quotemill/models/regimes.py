"""Changepoint detection: segmenting a price history into periods with a stable price level."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    exp,
    get,
    lit,
    log,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
)

from quotemill.functions.dates import week_start
from quotemill.operators.selection import filter_valid_prices

_SERIES_BATCH_SIZE = 256


def detect_price_regimes(quotes: DataFrame, penalty: float = 0.5) -> DataFrame:
    """Segment the weekly mean log price per name and location, returning each segment with its `price_level`.

    The segmentation minimises the squared deviations from the segment means plus `penalty` per segment. It is
    solved exactly by optimal partitioning (Jackson et al., 2005), using one value per calendar week.
    """

    @pandas_udf("array<int>")
    def changepoints_udf(histories: pd.Series) -> pd.Series:
        by_length = histories.iloc[np.argsort(histories.map(len))]
        changepoints = []
        for start in range(0, len(by_length), _SERIES_BATCH_SIZE):
            changepoints += _find_optimal_changepoints(
                by_length.iloc[start : start + _SERIES_BATCH_SIZE].tolist(), penalty
            )
        return pd.Series(changepoints, index=by_length.index).sort_index()

    by_week = filter_valid_prices(quotes, "name", "location").groupBy(
        "name", "location", week_start()
    )
    weekly = by_week.agg(avg(log("average")).alias("value"))
    histories = weekly.groupBy("name", "location").agg(
        sort_array(collect_list(struct("week_start", "value"))).alias("weeks")
    )
    with_changepoints = histories.withColumn("cuts", changepoints_udf("weeks.value"))
    start = col("start")
    end = get("cuts", col("index") + 1)
    segments = (
        with_changepoints.select("*", posexplode("cuts").alias("index", "start"))
        .where(end.isNotNull())
        .select(
            "name", "location", F.slice("weeks", start + 1, end - start).alias("weeks")
        )
    )
    log_price_sum = aggregate("weeks.value", lit(0.0), lambda acc, value: acc + value)
    return segments.select(
        "name",
        "location",
        array_min("weeks.week_start").alias("first_week"),
        array_max("weeks.week_start").alias("last_week"),
        size("weeks").alias("week_count"),
        exp(log_price_sum / size("weeks")).alias("price_level"),
    )


def _find_optimal_changepoints(
    histories: list[np.ndarray], penalty: float
) -> list[list[int]]:
    """Return the start indices of each history's optimal segments, followed by the history's length."""
    series_count = len(histories)
    max_length = max(map(len, histories))
    prefix_sums = np.zeros((series_count, max_length + 1))
    for row, values in zip(prefix_sums, histories):
        row[1 : len(values) + 1] = np.cumsum(values - values.mean())

    # The sum of squares is the same for every segmentation, so the segment cost reduces to -sum^2/length.
    min_costs = np.zeros_like(prefix_sums)
    last_start = np.zeros(prefix_sums.shape, dtype=int)
    for end in range(1, max_length + 1):
        costs = min_costs[:, :end] - (
            prefix_sums[:, [end]] - prefix_sums[:, :end]
        ) ** 2 / np.arange(end, 0, -1)
        last_start[:, end] = costs.argmin(axis=1)
        min_costs[:, end] = costs[np.arange(series_count), last_start[:, end]] + penalty

    all_changepoints = []
    for starts, values in zip(last_start, histories):
        changepoints = [len(values)]
        while changepoints[-1]:
            changepoints.append(int(starts[changepoints[-1]]))
        all_changepoints.append(changepoints[::-1])
    return all_changepoints
