"""Queries that fit models to the price data."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import (
    anomalies,
    forecast,
    hedonic,
    imputation,
    labels,
    regimes,
    seasons,
    smoothing,
    trends,
)
from quotemill.sources.tables import read_table


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing that accounts for reporting gaps and is robust to data entry errors."""
    return smoothing.smooth_prices(read_table(spark, data_dir, "master_quotes"))


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods with a stable price level per commodity and location."""
    return regimes.detect_price_regimes(read_table(spark, data_dir, "master_quotes"))


def price_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual growth and seasonal amplitude of each series."""
    return trends.fit_price_trend_models(read_table(spark, data_dir, "master_quotes"))


def location_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a comparable price level for each location."""
    return hedonic.location_price_levels(
        read_table(spark, data_dir, "master_quotes")
    ).rows


def variety_premium_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price premium of each variety and colour."""
    return hedonic.variety_premiums(read_table(spark, data_dir, "master_quotes")).rows


def monthly_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of prices per commodity; the first three can be validated against actuals."""
    return forecast.forecast_monthly_prices(
        read_table(spark, data_dir, "master_quotes")
    ).rows


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing average prices, along with held-out known prices for validation."""
    return imputation.impute_prices(read_table(spark, data_dir, "master_quotes")).rows


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group commodities into four clusters by seasonal price profile."""
    return seasons.cluster_seasonal_profiles(
        read_table(spark, data_dir, "master_quotes")
    )


def label_name_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the commodity name for each product label in the raw quotes."""
    return labels.classify_labels(read_table(spark, data_dir, "raw_quotes")).rows


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price anomaly score for each feed message, using the master table as the baseline."""
    master_df = read_table(spark, data_dir, "master_quotes")
    feed_df = read_table(spark, data_dir, "quote_feed")
    return anomalies.compute_anomaly_scores(master_df, feed_df)
