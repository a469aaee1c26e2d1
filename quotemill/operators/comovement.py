"""Correlate month-over-month price changes between commodities.

Quotes are first aggregated into one short vector of monthly changes per name. The correlation matrix is then
computed by block matrix multiplication: each task computes one tile of bounded size, which avoids materialising
a row per pair and month.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from quotemill.functions.dates import month_index
from quotemill.operators.graph import with_component_aggregates
from quotemill.operators.inflation import compute_monthly_prices, price_at_month_offset
from quotemill.operators.joins import repartition_for_fanout
from quotemill.settings import TILE_NAMES
from quotemill.workspace import pin

MIN_SHARED_MONTHS = 12


def compute_commodity_correlations(quotes: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of monthly log price changes for name pairs sharing at least 12 months.

    The correlation is null if either name's changes are constant over those months.
    """
    schema = "name_a string, name_b string, shared_months int, correlation double"
    return _map_tiles(_build_change_vectors(quotes), _compute_tile_correlations, schema)


def find_comoving_groups(quotes: DataFrame, min_correlation: float = 0.8) -> DataFrame:
    """Group names into connected components, with an edge wherever the correlation is at least `min_correlation`.

    Each tile emits only a name's degree and one edge that preserves connectivity, so even a large, dense
    cluster produces just one row per name and tile.
    """
    vectors = _build_change_vectors(quotes)
    edges = pin(
        _map_tiles(
            vectors,
            partial(_compute_tile_edges, min_correlation),
            "a string, b string, links int",
        )
    )
    partial_degrees = edges.select(col("a").alias("name"), "links").unionByName(
        vectors.select("name", lit(0).alias("links"))
    )
    nodes = partial_degrees.groupBy("name").agg(
        F.sum("links").cast("int").alias("link_count")
    )
    return with_component_aggregates(
        nodes, edges.select("a", "b"), F.min("name").alias("group_name")
    )


def _build_change_vectors(quotes: DataFrame) -> DataFrame:
    """Return one row per name, with arrays of its month-over-month log `changes` and their `months`."""
    log_change = log(col("price") / price_at_month_offset(-1))
    changes = compute_monthly_prices(quotes).select(
        "name", month_index().alias("month"), log_change.alias("change")
    )
    points = collect_list(when(col("change").isNotNull(), struct("month", "change")))
    vectors = changes.groupBy("name").agg(points.alias("points"))
    return pin(
        vectors.select(
            "name",
            col("points.month").alias("months"),
            col("points.change").alias("changes"),
        )
    )


def _map_tiles(vectors: DataFrame, tile_func: Callable, schema: str) -> DataFrame:
    """Call `tile_func(rows, columns)` on each tile in the upper triangle of the names-by-names matrix."""
    eligible_vectors = vectors.where(size("months") >= MIN_SHARED_MONTHS)
    num_blocks = max(
        1, math.ceil(eligible_vectors.count() / TILE_NAMES.get(vectors.sparkSession))
    )
    replicated = (
        eligible_vectors.withColumn("block", pmod(xxhash64("name"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {
                "row_block": least("block", "other"),
                "column_block": greatest("block", "other"),
            }
        )
    )

    def process_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        return tile_func(
            pdf[pdf["block"] == pdf["row_block"]],
            pdf[pdf["block"] == pdf["column_block"]],
        )

    tile_keys = ("row_block", "column_block")
    return (
        repartition_for_fanout(replicated, *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(process_tile, schema)
    )


def _compute_tile_correlations(
    rows: pd.DataFrame, columns: pd.DataFrame
) -> pd.DataFrame:
    months = np.unique(np.concatenate([*rows["months"], *columns["months"]]))
    shared_months, correlation = _pairwise_pearson(
        _pivot_by_month(rows, months), _pivot_by_month(columns, months)
    )
    valid_mask = shared_months >= MIN_SHARED_MONTHS
    row_idx, col_idx = np.nonzero(
        np.triu(valid_mask, 1) if rows.index.equals(columns.index) else valid_mask
    )
    row_names = rows["name"].to_numpy()[row_idx]
    col_names = columns["name"].to_numpy()[col_idx]
    return pd.DataFrame(
        {
            "name_a": np.minimum(row_names, col_names),
            "name_b": np.maximum(row_names, col_names),
            "shared_months": shared_months[row_idx, col_idx].astype("int32"),
            "correlation": correlation[row_idx, col_idx],
        }
    )


def _pivot_by_month(vectors: pd.DataFrame, months: np.ndarray) -> np.ndarray:
    """Pivot the changes into a names-by-months matrix, with NaN for missing values."""
    matrix = np.full((len(vectors), len(months)), np.nan)
    for row, row_months, changes in zip(matrix, vectors["months"], vectors["changes"]):
        row[np.searchsorted(months, row_months)] = changes
    return matrix


def _pairwise_pearson(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and correlation of pairwise-complete observations for every pair of left and right rows."""
    left_mask = (~np.isnan(left)).astype(float)
    right_mask = (~np.isnan(right)).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    counts = left_mask @ right_mask
    sum_x, sum_y = x @ right_mask, left_mask @ y
    scaled_sum_sq_x = counts * (x**2 @ right_mask)
    scaled_sum_sq_y = counts * (left_mask @ y**2)
    scaled_var_x = scaled_sum_sq_x - sum_x**2
    scaled_var_y = scaled_sum_sq_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (counts * (x @ y) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )
        # Catastrophic cancellation occurs when either side is (nearly) constant, so recompute those pairs directly.
        is_unstable = (scaled_var_x < 1e-6 * scaled_sum_sq_x) | (
            scaled_var_y < 1e-6 * scaled_sum_sq_y
        )
        for row_idx, col_idx in np.argwhere(
            is_unstable & (counts >= MIN_SHARED_MONTHS)
        ):
            shared_mask = ~np.isnan(left[row_idx] + right[col_idx])
            x_values, y_values = left[row_idx, shared_mask], right[col_idx, shared_mask]
            correlation[row_idx, col_idx] = np.corrcoef(
                x_values - x_values[0], y_values - y_values[0]
            )[0, 1]
    return counts, np.clip(correlation, -1, 1)


def _compute_tile_edges(
    min_correlation: float, rows: pd.DataFrame, columns: pd.DataFrame
) -> pd.DataFrame:
    """For each name `a` with an edge in the tile, return its degree and its component root `b` within that tile."""
    pairs = _compute_tile_correlations(rows, columns)
    correlated_pairs = pairs.loc[
        pairs["correlation"].round(6) >= min_correlation, ["name_a", "name_b"]
    ]
    codes, names = pd.factorize(correlated_pairs.to_numpy().ravel())
    edges = codes.reshape(-1, 2)
    roots = np.arange(len(names))
    while (roots[edges[:, 0]] != roots[edges[:, 1]]).any():
        np.minimum.at(roots, edges, roots[edges].min(axis=1, keepdims=True))
        roots = roots[roots]
    return pd.DataFrame(
        {"a": names, "b": names[roots], "links": np.bincount(codes).astype("int32")}
    )
