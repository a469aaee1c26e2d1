"""Test the models against single-machine reference implementations and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, expr, when

from quotemill.models.anomalies import compute_anomaly_scores
from quotemill.models.forecast import forecast_monthly_prices
from quotemill.models.hedonic import location_price_levels, variety_premiums
from quotemill.models.imputation import impute_prices
from quotemill.models.labels import classify_labels
from quotemill.models.least_squares import ConvergenceError
from quotemill.models.seasons import cluster_seasonal_profiles
from quotemill.queries import models
from quotemill.settings import BROADCAST_BYTES
from quotemill.sources.tables import read_table
from tests.brute_force import connected_components, read_table_rows
from tests.support import (
    NAN,
    assert_rows,
    configured,
    make_message,
    quote,
    collect_rows,
    read_valid_quotes,
    write_tables,
)

SERIES_KEY_COLUMNS = ["name_original", "location"]


def test_smoothed_prices(spark, data_dir):
    expected = []
    for series_key, rows in (
        read_valid_quotes(data_dir, "location")
        .sort_values("date")
        .groupby(SERIES_KEY_COLUMNS)
    ):
        prev_date = rows["date"].iloc[0]
        smoothed = rows["average"].iloc[0]
        for dt, price in zip(rows["date"], rows["average"]):
            decay = 0.5 ** ((dt - prev_date).days / 7)
            prev_date = dt
            smoothed = decay * smoothed + (1 - decay) * min(
                max(price, smoothed / 2), smoothed * 2
            )
            expected.append((*series_key, dt, price, smoothed))
    assert_rows(models.smoothed_prices(spark, data_dir), expected)


def test_regimes_cover_all_weeks_and_minimize_segmentation_cost(spark, data_dir):
    def segment_cost(values: np.ndarray) -> float:
        return values @ values - values.sum() ** 2 / len(values) + 0.5

    quotes = read_valid_quotes(data_dir, "name", "location")
    quotes["week"] = [dt - timedelta(dt.weekday()) for dt in quotes["date"]]
    quotes["value"] = np.log(quotes["average"])
    regimes_by_key = defaultdict(list)
    for row in models.price_regimes(spark, data_dir).orderBy("first_week").collect():
        regimes_by_key[row.name, row.location].append(row)
    for key, rows in quotes.groupby(["name", "location"]):
        weekly = rows.groupby("week")["value"].mean()
        values, min_costs = weekly.to_numpy(), [0.0]
        for end in range(1, len(values) + 1):
            min_costs.append(
                min(
                    min_costs[start] + segment_cost(values[start:end])
                    for start in range(end)
                )
            )
        regimes = regimes_by_key.pop(key)
        segments = [weekly.loc[row.first_week : row.last_week] for row in regimes]
        assert pd.concat(segments).equals(weekly)
        assert [row.week_count for row in regimes] == [
            len(segment) for segment in segments
        ]
        assert [row.price_level for row in regimes] == pytest.approx(
            [np.exp(segment.mean()) for segment in segments]
        )
        assert sum(
            segment_cost(segment.to_numpy()) for segment in segments
        ) == pytest.approx(min_costs[-1], abs=1e-9)
    assert not regimes_by_key


def test_trend_models(spark, data_dir):
    expected = []
    for series_key, rows in read_valid_quotes(data_dir, "location").groupby(
        SERIES_KEY_COLUMNS
    ):
        if len(rows) >= 30 and len({dt.month for dt in rows["date"]}) >= 10:
            t = np.array([(dt - date(2021, 1, 1)).days / 365.25 for dt in rows["date"]])
            design = np.column_stack(
                [np.ones(len(t)), t, np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)]
            )
            coefficients = np.linalg.lstsq(design, np.log(rows["average"]))[0]
            rmse = np.sqrt(
                np.mean((np.log(rows["average"]) - design @ coefficients) ** 2)
            )
            expected.append(
                (
                    *series_key,
                    len(rows),
                    *np.exp([coefficients[1], np.hypot(*coefficients[2:]), rmse]),
                )
            )
    assert_rows(models.price_trend_models(spark, data_dir), expected)


def expected_levels(data_dir: str) -> list[tuple]:
    quotes = read_valid_quotes(data_dir, "location")
    cell_means = (
        np.log(quotes["average"])
        .groupby([quotes[key] for key in (*SERIES_KEY_COLUMNS, "month_start")])
        .mean()
        .reset_index()
    )
    group_keys = [cell_means["name_original"], cell_means["month_start"]]
    design = pd.get_dummies(cell_means["location"], dtype=float)
    demeaned = [
        values - values.groupby(group_keys).transform("mean")
        for values in (design, cell_means["average"])
    ]
    effects = pd.Series(np.linalg.lstsq(*demeaned, rcond=1e-10)[0], design.columns)
    counts = design.sum()
    edges = set(
        zip(
            cell_means["location"],
            cell_means["location"].groupby(group_keys).transform("first"),
        )
    )
    component_means = {
        location: np.average(effects[list(component)], weights=counts[list(component)])
        for location, component in connected_components(design.columns, edges).items()
    }
    return [
        (name, int(counts[name]), math.exp(effects[name] - mean))
        for name, mean in component_means.items()
    ]


def expected_premiums(data_dir: str) -> list[tuple]:
    quotes = read_valid_quotes(data_dir, "name")
    design = pd.get_dummies(quotes[["type", "color"]], prefix_sep="|", dtype=float)
    group_keys = [quotes["name"], quotes["month_start"]]
    x, y = (
        values - values.groupby(group_keys).transform("mean")
        for values in (design, np.log(quotes["average"]))
    )
    effects = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y)
    return [
        (*term.split("|"), int(design[term].sum()), math.exp(effect))
        for term, effect in zip(design, effects)
    ]


def test_location_price_levels(spark, data_dir):
    assert_rows(
        models.location_price_levels(spark, data_dir), expected_levels(data_dir)
    )


def test_variety_premiums(spark, data_dir):
    assert_rows(
        models.variety_premium_model(spark, data_dir), expected_premiums(data_dir)
    )


@pytest.fixture(scope="module")
def linked_markets_dir(tmp_path_factory):
    """Write quotes whose locations form three connected components: a chain, a pair and an isolated location."""
    locations_by_label = {
        "Leek": "AB",
        "Kale": "ABC",
        "Okra": "CD",
        "Yam": "DE",
        "Fig": "XY",
        "Date": "X",
        "Kelp": "Z",
    }
    rng = np.random.default_rng(3)
    rows = [
        quote(
            label,
            average=rng.uniform(5, 50),
            location=location,
            type=variety,
            color=color,
        )
        for label, locations in locations_by_label.items()
        for location in locations
        for variety, color in [rng.choice([None, "Red", "Big"], 2)]
    ]
    return write_tables(tmp_path_factory.mktemp("markets"), master_quotes=rows)


@pytest.mark.parametrize(
    "model, expected",
    [(location_price_levels, expected_levels), (variety_premiums, expected_premiums)],
)
def test_solver_converges_on_sparsely_connected_markets(
    spark, linked_markets_dir, model, expected
):
    with configured(spark, {BROADCAST_BYTES.key: -1}):
        fit = model(read_table(spark, linked_markets_dir, "master_quotes"))
    assert_rows(fit.rows, expected(linked_markets_dir))


def test_solver_raises_when_not_converged(spark, linked_markets_dir):
    with pytest.raises(ConvergenceError):
        location_price_levels(
            read_table(spark, linked_markets_dir, "master_quotes"), max_iterations=1
        )


def test_forecast_rows(spark, data_dir):
    monthly = (
        read_valid_quotes(data_dir, "name")
        .groupby(["name", "month_start"])["average"]
        .mean()
    )
    months = pd.date_range(
        monthly.index.levels[1].max() - pd.DateOffset(months=2), periods=6, freq="MS"
    ).date
    expected = []
    for name, prices in monthly.groupby("name"):
        history = prices[name][prices[name].index < months[0]]
        if len(history) >= 24:
            expected += [
                (name, month, prices[name].get(month), history.iloc[-1])
                for month in months
            ]
    forecasts_df = models.monthly_price_forecast(spark, data_dir)
    assert_rows(forecasts_df.drop("forecast"), expected)
    assert all(0 < row.forecast < math.inf for row in forecasts_df.collect())


def test_imputed_rows(spark, data_dir):
    valid_quotes = read_valid_quotes(data_dir, "name", "location")
    training = valid_quotes[[dt.day != 15 for dt in valid_quotes["date"]]]
    baselines = training.groupby(["name", "month_start"])["average"].mean().to_dict()
    expected = []
    for row in read_table_rows(data_dir, "master_quotes"):
        dt, price = row["date"], NAN if row["average"] is None else row["average"]
        if (
            dt
            and row["location"] is not None
            and (baseline := baselines.get((row["name"], dt.replace(day=1))))
        ):
            held_out = dt.day == 15 and 0 < price < math.inf
            if held_out or math.isnan(price):
                actual = price if held_out else None
                expected.append(
                    (
                        row["name_original"],
                        row["location"],
                        dt,
                        held_out,
                        actual,
                        baseline,
                    )
                )
    estimates_df = models.impute_missing_prices(spark, data_dir)
    assert_rows(estimates_df.drop("estimate"), expected)
    assert all(0 < row.estimate < math.inf for row in estimates_df.collect())


@pytest.mark.parametrize(
    "model, hidden, bar",
    [
        (forecast_monthly_prices, "date >= '2024-06-01'", 0.9),
        (impute_prices, "day(date) = 15", 0.8),
    ],
)
def test_estimates_beat_baseline_without_data_leakage(
    spark, sample_dir, model, hidden, bar
):
    master_df = read_table(spark, sample_dir, "master_quotes")
    evaluation = model(master_df)
    assert (
        evaluation.held_out_rows >= 60
        and evaluation.model_error <= bar * evaluation.baseline_error
    )
    perturbed_df = master_df.withColumns(
        {
            column: expr(f"if({hidden}, {column} * float(3), {column})")
            for column in ("maximum", "minimum", "average")
        }
    )
    assert_rows(model(perturbed_df).rows.drop("actual"), evaluation.rows.drop("actual"))


def test_imputation_is_robust_to_single_decimal_point_error(quotes):
    prices = [20.0, 200.0, None, 20.0, 20.0]
    series = [
        quote(on=f"2024-03-0{day_of_month}", average=price)
        for day_of_month, price in enumerate(prices, 1)
    ]
    estimates_df = impute_prices(
        quotes(*series, quote(average=NAN, location="South"))
    ).rows
    assert_rows(
        estimates_df.select("location", "estimate"), [("North", 20.0), ("South", 65.0)]
    )


def test_seasonal_clusters(spark, data_dir):
    quotes = read_valid_quotes(data_dir, "name")
    means = (
        quotes.groupby(["name", quotes["date"].map(lambda dt: dt.month)])["average"]
        .mean()
        .unstack()
        .dropna()
    )
    profiles = means.div(means.mean(axis=1), axis=0)
    result_df = models.seasonal_profile_clusters(spark, data_dir)
    actual = result_df.toArrow().to_pandas().set_index("name").sort_index()
    assert actual["peak_month"].to_dict() == profiles.idxmax(axis=1).to_dict()
    assert set(actual["cluster_id"]) == {1, 2, 3, 4}

    centroids = profiles.groupby(actual["cluster_id"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(actual["cluster_id"]) == list(centroids.index[distances.argmin(axis=1)])
    assert list(actual["distance"]) == pytest.approx(distances.min(axis=1), abs=1e-9)
    quarter_residuals = profiles - profiles.groupby(
        (actual["peak_month"] - 1) // 3
    ).transform("mean")
    assert (actual["distance"] ** 2).sum() <= (
        quarter_residuals**2
    ).to_numpy().sum() + 1e-12
    assert_rows(
        cluster_seasonal_profiles(
            read_table(spark, data_dir, "master_quotes").repartition(3)
        ),
        result_df,
    )


@pytest.mark.parametrize(
    "peaks, clusters",
    [([20.0] * 5, 1), ([20.0, 30.0, 30.0], 2), ([20.0, 30.0, 40.0, 50.0], 4)],
)
def test_cluster_count_matches_distinct_profiles_with_same_peak_month(
    quotes, peaks, clusters
):
    rows = [
        quote(f"Name {i}", date(2023, month, 1), peak if month == 5 else 10.0)
        for i, peak in enumerate(peaks)
        for month in range(1, 13)
    ]
    assert (
        cluster_seasonal_profiles(quotes(*rows)).select("cluster_id").distinct().count()
        == clusters
    )


def test_classifier_rows(spark, data_dir):
    name_counts = defaultdict(Counter)
    for row in read_table_rows(data_dir, "raw_quotes"):
        if row["name_original"] is not None:
            name_counts[row["name_original"]].update(
                [] if row["name"] is None else [row["name"].lower().strip(" ")]
            )
    known_names = {
        label: min(counts, key=lambda name: (-counts[name], name), default=None)
        for label, counts in name_counts.items()
    }
    expected = [
        (label, name, name is not None and len(label) % 5 == 0)
        for label, name in known_names.items()
    ]
    result_df = models.label_name_classifier(spark, data_dir)
    assert_rows(result_df.drop("predicted_name"), expected)
    training_names = {
        name for _, name, held_out in expected if name is not None and not held_out
    }
    assert {row.predicted_name for row in result_df.collect()} <= training_names


def test_classifier_is_accurate_without_data_leakage(spark, large_sample_dir):
    raw_df = read_table(spark, large_sample_dir, "raw_quotes")
    classification = classify_labels(raw_df)
    assert classification.tested_labels >= 20 and classification.accuracy >= 0.85
    perturbed = classify_labels(
        raw_df.withColumn(
            "name", expr("if(length(name_original) % 5 = 0, 'Wrong', name)")
        )
    )
    assert_rows(
        *(
            result.rows.select("name_original", "predicted_name")
            for result in (perturbed, classification)
        )
    )


def test_classifier_prefers_longer_name_and_handles_unknown_labels(quotes):
    known_names = {
        "Potato Big1": "Potato",
        "Potato Late": "Potato",
        "Potato": "Potato",
        "Sweet Potato Red": "Sweet Potato",
    }
    expected = {
        "Sweet Potato Late": "sweet potato",
        "Potato Red": "potato",
        "???": "potato",
    }
    rows = [
        quote(label, name=known_names.get(label)) for label in known_names | expected
    ]
    predictions_df = classify_labels(quotes(*rows)).rows.where("known_name IS NULL")
    assert_rows(
        predictions_df.select("name_original", "predicted_name"), expected.items()
    )
    assert collect_rows(classify_labels(quotes(quote(name=None))).rows) == [
        ("Leek", None, False, None)
    ]


def test_flags_injected_decimal_point_errors_but_not_normal_quotes(spark, sample_dir):
    is_injected = col("message_id") % 10 == 0
    feed_df = read_table(spark, sample_dir, "quote_feed")
    feed_df = feed_df.withColumn(
        "average", when(is_injected, col("average") * 10).otherwise(col("average"))
    )
    scores_df = compute_anomaly_scores(
        read_table(spark, sample_dir, "master_quotes"), feed_df
    )
    assert scores_df.count() == feed_df.select("message_id").distinct().count()
    anomaly_rate = avg((col("verdict") != "normal").cast("int"))
    rates = dict(
        scores_df.where(col("score").isNotNull())
        .groupBy(is_injected)
        .agg(anomaly_rate)
        .collect()
    )
    assert rates[True] > 0.95 and rates[False] < 0.05


def test_anomaly_scores_fall_back_from_series_to_label_to_name(quotes, table):
    master_df = quotes(
        *[quote(on=date(2023, 1, 1) + timedelta(weeks=week)) for week in range(52)]
    )
    messages = [
        make_message(1, "2024-03-01"),
        make_message(2, "2024-03-01", average=1.0, location="South"),
        make_message(3, "2024-03-01", "Leek Big", average=100.0, name="Leek"),
        make_message(4, "2024-03-01", "Kale"),
        make_message(5, "2024-03-01", average=NAN),
    ]
    assert_rows(
        compute_anomaly_scores(master_df, table("quote_feed", messages)).select(
            "message_id", "basis", "expected_average", "verdict"
        ),
        [
            (1, "series", 10.0, "normal"),
            (2, "label", 10.0, "too_low"),
            (3, "name", 10.0, "too_high"),
            (4, None, None, "unknown"),
            (5, "series", 10.0, "no_price"),
        ],
    )
