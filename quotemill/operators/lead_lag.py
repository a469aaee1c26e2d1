"""Lead-lag analysis of each location's prices against those of all other locations."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from quotemill.functions.prices import magnitude_bucket
from quotemill.operators.joins import prepare_lookup
from quotemill.operators.selection import filter_valid_prices
from quotemill.settings import GROUP_ROWS, get_shuffle_partitions
from quotemill.workspace import pin

_SCHEMA = (
    "name string, location string, lag_days int, pair_count int, correlation double"
)

# Use several groups per task to balance task sizes.
_GROUPS_PER_TASK = 4


def compute_location_lead_lag(
    quotes: DataFrame, max_lag_days: int = 7, min_pairs: int = 30
) -> DataFrame:
    """Correlate each location's daily price for a name with the other locations' price `lag_days` later.

    A high correlation at a positive lag means that the location leads. It is null if either series is constant.

    The peer price is derived by subtracting the location's totals from the market's, which avoids a self-join.
    Totals are bucketed by magnitude to keep that subtraction exact.
    Group sizes are bounded: frequently quoted names are salted by location, with their daily market totals
    replicated to each salt, while rarely quoted names share a group.
    """

    def correlate_group(
        location_pdf: pd.DataFrame, market_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if location_pdf.empty:
            return pd.DataFrame()
        correlations = _compute_lag_correlations(location_pdf, market_pdf, max_lag_days)
        return correlations[correlations["pair_count"] >= min_pairs]

    spark = quotes.sparkSession
    valid_quotes = filter_valid_prices(quotes, "name", "location").withColumn(
        "day", unix_date("date")
    )
    aggs = [F.sum("average").alias("total"), count("*").alias("quotes")]
    market_totals = pin(
        valid_quotes.groupBy("name", "day", magnitude_bucket("average")).agg(*aggs)
    )
    groups_needed = ceil(F.sum("quotes") / GROUP_ROWS.get(spark))
    salt_counts = prepare_lookup(
        market_totals.groupBy("name").agg(groups_needed.alias("salts"))
    )
    num_groups = max(
        market_totals.agg(groups_needed).first()[0] or 0,
        _GROUPS_PER_TASK * get_shuffle_partitions(spark),
    )

    def group_by_salted_key(df: DataFrame, salt: Column) -> GroupedData:
        salted = df.join(salt_counts, "name").withColumn("salt", salt)
        group_id = pmod(xxhash64("name", "salt"), lit(num_groups))
        # Both sides of the cogroup share lineage, so re-alias the columns to avoid ambiguous references.
        return salted.select(
            *(col(name).alias(name) for name in df.columns), group_id.alias("group")
        ).groupBy("group")

    by_location = valid_quotes.groupBy(
        "name", "location", "day", magnitude_bucket("average")
    )
    location_groups = group_by_salted_key(
        by_location.agg(*aggs), pmod(xxhash64("location"), "salts")
    )
    market_groups = group_by_salted_key(
        market_totals, explode(sequence(lit(0), col("salts") - 1))
    )
    return location_groups.cogroup(market_groups).applyInPandas(
        correlate_group, _SCHEMA
    )


def _compute_lag_correlations(
    location_pdf: pd.DataFrame, market_pdf: pd.DataFrame, max_lag: int
) -> pd.DataFrame:
    # Two salts of the same name can hash to the same group, duplicating its market totals.
    market_pdf = market_pdf.drop_duplicates(["name", "day", "band"])
    bands = np.unique(market_pdf["band"])
    location_pdf, location_sums = _sum_by_band(
        location_pdf, ["name", "location", "day"], bands
    )
    market_pdf, market_sums = _sum_by_band(market_pdf, ["name", "day"], bands)
    names = pd.Index(market_pdf["name"].unique())
    series_ids, series_index = pd.MultiIndex.from_frame(
        location_pdf[["name", "location"]]
    ).factorize()
    location_keys = _encode_day_keys(series_ids, location_pdf)
    market_keys = _encode_day_keys(names.get_indexer(market_pdf["name"]), market_pdf)
    market_lookup_keys = _encode_day_keys(
        names.get_indexer(location_pdf["name"]), location_pdf
    )
    price = location_sums[:-1, :-1].sum(axis=1) / location_sums[:-1, -1]

    lag_results = []
    for lag in range(-max_lag, max_lag + 1):
        lagged_market_sums = market_sums[
            market_keys.get_indexer(market_lookup_keys + lag)
        ]
        peer_sums = (
            lagged_market_sums
            - location_sums[location_keys.get_indexer(location_keys + lag)]
        )
        peer_total = peer_sums[:, :-1].sum(axis=1)
        peer_count = peer_sums[:, -1]
        paired = peer_count > 0
        pair_counts = np.bincount(series_ids[paired], minlength=len(series_index))
        correlation = _compute_grouped_pearson(
            series_ids[paired],
            pair_counts,
            price[paired],
            peer_total[paired] / peer_count[paired],
        )
        series_pdf = series_index.to_frame(index=False, name=["name", "location"])
        lag_results.append(
            series_pdf.assign(
                lag_days=lag, pair_count=pair_counts, correlation=correlation
            )
        )
    return pd.concat(lag_results)


def _sum_by_band(
    pdf: pd.DataFrame, keys: list[str], bands: np.ndarray
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the distinct keys and a matrix with one row per key: its totals by band, then its quote count."""
    distinct_keys = pdf[keys].drop_duplicates()
    group_ids = pdf.groupby(keys, sort=False).ngroup().to_numpy()
    # Add a trailing row of zeros for days without quotes, for which `get_indexer` returns -1.
    sums = np.zeros((len(distinct_keys) + 1, len(bands) + 1))
    sums[group_ids, np.searchsorted(bands, pdf["band"])] = pdf["total"]
    sums[:-1, -1] = np.bincount(group_ids, pdf["quotes"])
    return distinct_keys, sums


def _encode_day_keys(ids: np.ndarray, pdf: pd.DataFrame) -> pd.Index:
    """Pack each (id, day) pair into one integer key, so that a lag can be applied by addition."""
    return pd.Index((ids << 32) + pdf["day"].to_numpy())


def _compute_grouped_pearson(
    group_ids: np.ndarray, group_sizes: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the Pearson correlation of x and y within each group, or NaN where either is constant."""

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, values, len(group_sizes))

    def demean(values: np.ndarray) -> np.ndarray:
        # Shift by one of the group's own values first, so that a constant group becomes exactly zero.
        offsets = np.zeros(len(group_sizes))
        offsets[group_ids] = values
        shifted = values - offsets[group_ids]
        return shifted - sum_by_group(shifted)[group_ids] / group_sizes[group_ids]

    x, y = demean(x), demean(y)
    with np.errstate(invalid="ignore"):
        return np.clip(
            sum_by_group(x * y) / np.sqrt(sum_by_group(x * x) * sum_by_group(y * y)),
            -1,
            1,
        )
