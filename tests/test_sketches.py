"""Verify that the approximate queries stay within their documented error bounds."""

import pandas as pd
import pytest

from quotemill.operators.sketches import (
    PERCENTILES,
    approx_series_coverage,
    stratified_sample,
)
from quotemill.queries import sketches
from quotemill.schema import QUOTE_COLUMNS, QUOTE_KEY
from quotemill.sources.tables import read_table
from tests.support import assert_rows, quote, collect_rows, read_valid_quotes


def test_percentiles_are_observed_prices_within_one_percent_rank_error(spark, data_dir):
    groups = read_valid_quotes(data_dir, "name").groupby(["name", "year"])["average"]
    rows = sketches.approx_price_percentiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        prices = groups.get_group((row.name, row.year))
        assert row.quote_count == len(prices) and row.p05 <= row.p50 <= row.p95
        for column, quantile in PERCENTILES.items():
            assert row[column] in prices.to_numpy()
            assert (prices <= row[column]).mean() >= quantile - 0.01 and (
                prices < row[column]
            ).mean() <= quantile + 0.01


def test_series_coverage(spark, data_dir):
    raw = pd.read_parquet(f"{data_dir}/raw_quotes.parquet").dropna(
        subset=["name", *QUOTE_KEY]
    )
    dates = raw["date"].astype(str)
    raw["series"] = list(zip(raw["name_original"], raw["location"]))
    periods = pd.concat(
        raw.assign(period=period) for period in (dates.str[:7], dates.str[:4], "all")
    )
    exact = (
        periods.groupby(["name", "period"])["series"]
        .agg(["size", "nunique"])
        .to_dict("index")
    )
    rows = sketches.approx_series_coverage(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        assert row.row_count == exact[row.name, row.period]["size"]
        assert row.series_estimate == pytest.approx(
            exact[row.name, row.period]["nunique"], rel=0.05
        )


def test_series_coverage_at_high_cardinality(quotes):
    rows = [
        quote(on=f"2024-0{month}-01", location=str(n))
        for month in (1, 2)
        for n in range(20_000 * month)
    ]
    estimates = dict(
        collect_rows(
            approx_series_coverage(quotes(*rows)).select("period", "series_estimate")
        )
    )
    assert estimates == pytest.approx(
        {"2024-01": 20_000, "2024-02": 40_000, "2024": 40_000, "all": 40_000}, rel=0.05
    )


def test_sample_sizes_weights_and_means(spark, data_dir):
    sample = sketches.stratified_quote_sample(spark, data_dir)
    assert (
        sample.select(*QUOTE_COLUMNS)
        .exceptAll(read_table(spark, data_dir, "master_quotes"))
        .isEmpty()
    )
    strata = (
        read_valid_quotes(data_dir, "name")
        .groupby(["name", "year"])["average"]
        .agg(["size", "mean", "std"])
    )
    sample_groups = sample.toArrow().to_pandas().groupby(["name", "year"])
    assert sample_groups.size().to_dict() == strata["size"].clip(upper=100).to_dict()
    assert sample_groups["weight"].sum().to_dict() == pytest.approx(
        strata["size"].to_dict()
    )
    within_tolerance = (
        sample_groups["average"].mean() - strata["mean"]
    ).abs() <= 0.4 * strata["std"]
    assert within_tolerance[strata["size"] > 100].mean() >= 0.9


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    master = read_table(spark, awkward_dir, "master_quotes")
    sample = stratified_sample(master, 10)
    assert_rows(
        stratified_sample(master.repartition(5).sortWithinPartitions("average"), 10),
        sample,
    )
    assert (
        stratified_sample(master, 10, seed=1).intersect(sample).count()
        < sample.count() / 2
    )


def test_sampling_is_uniform_within_strata(quotes):
    rows = [
        quote(f"Name {stratum}", f"2024-03-{day:02d}")
        for stratum in range(1000)
        for day in range(1, 11)
    ]
    counts_by_date = (
        stratified_sample(quotes(*rows), 3).groupBy("date").count().collect()
    )
    assert [count for _, count in counts_by_date] == pytest.approx([300] * 10, abs=60)
