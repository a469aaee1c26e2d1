"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import sketches
from quotemill.sources.tables import read_table


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, median and high price percentiles per commodity and year."""
    return sketches.approx_price_percentiles(
        read_table(spark, data_dir, "master_quotes")
    )


def approx_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct series count per commodity in the raw quotes, by month, year and overall."""
    return sketches.approx_series_coverage(read_table(spark, data_dir, "raw_quotes"))


def stratified_quote_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of up to 100 quotes per commodity and year."""
    return sketches.stratified_sample(
        read_table(spark, data_dir, "master_quotes"), seed=seed
    )
