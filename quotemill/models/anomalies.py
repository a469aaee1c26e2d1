"""Detect anomalies in incoming quotes by scoring them against the price history in the master table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log, when

from quotemill.functions.prices import usable_or_null
from quotemill.models.trends import predict_log_price, fit_price_curves
from quotemill.operators.joins import prepare_lookup
from quotemill.schema import SERIES_KEY
from quotemill.workspace import run_concurrently

# Grouping keys for curve fitting, in fallback order from most to least specific.
GROUP_KEYS_BY_BASIS = {
    "series": SERIES_KEY,
    "label": ("name_original",),
    "name": ("name",),
}

# Without this floor, a price that was forward-filled for years would make any change look extreme.
MIN_ERROR = 0.05


def compute_anomaly_scores(
    master: DataFrame, feed: DataFrame, threshold: float = 4
) -> DataFrame:
    """Return each message's expected price and anomaly score (the absolute standardized log-price residual).

    The expected price comes from the trend and seasonality curve of the message's series, falling back to its
    label and then its name if there is too little history. `basis` records which was used. `verdict` is 'too_high'
    or 'too_low' when `score` is at least `threshold`, 'normal' below it, 'no_price' when there is no usable average
    and 'unknown' when no curve applies.
    """

    def build_curve_lookup(basis: str) -> DataFrame:
        curves = fit_price_curves(master, GROUP_KEYS_BY_BASIS[basis])
        return prepare_lookup(
            curves.select(
                *GROUP_KEYS_BY_BASIS[basis], col("curve").alias(f"{basis}_curve")
            )
        )

    curve_lookups = run_concurrently(
        master.sparkSession, build_curve_lookup, GROUP_KEYS_BY_BASIS
    )
    messages = feed.select(
        "message_id", "name_original", "name", "location", "date", "average"
    ).distinct()
    with_curves = messages
    for join_keys, lookup in zip(GROUP_KEYS_BY_BASIS.values(), curve_lookups):
        with_curves = with_curves.join(lookup, list(join_keys), "left")

    available_bases = [
        when(col(f"{basis}_curve").isNotNull(), basis) for basis in GROUP_KEYS_BY_BASIS
    ]
    with_selected_curve = with_curves.withColumns(
        {
            "basis": coalesce(*available_bases),
            "curve": coalesce(*[f"{basis}_curve" for basis in GROUP_KEYS_BY_BASIS]),
        }
    )
    price = usable_or_null("average")
    expected_log_price = predict_log_price(col("curve"))
    z_score = (log(price) - expected_log_price) / greatest(
        "curve.error", lit(MIN_ERROR)
    )
    verdict = (
        when(price.isNull(), "no_price")
        .when(z_score.isNull(), "unknown")
        .when(z_score >= threshold, "too_high")
        .when(z_score <= -threshold, "too_low")
        .otherwise("normal")
    )
    return with_selected_curve.select(
        *messages.columns,
        "basis",
        exp(expected_log_price).alias("expected_average"),
        F.abs(z_score).alias("score"),
        verdict.alias("verdict"),
    )
