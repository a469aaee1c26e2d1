"""Data quality checks on the master table that span multiple rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from quotemill.functions.dates import calendar_year, month_start
from quotemill.functions.prices import is_finite
from quotemill.functions.text import normalized_unit
from quotemill.operators.joins import repartition_for_window, prepare_lookup
from quotemill.operators.ordered import compute_exact_medians
from quotemill.operators.selection import filter_not_null, filter_valid_prices
from quotemill.operators.series import series_window, get_price_points
from quotemill.schema import PRODUCT_ATTRIBUTES, SERIES_KEY
from quotemill.workspace import pin


def compute_yearly_prices_by_unit(quotes: DataFrame) -> DataFrame:
    """Compute yearly mean prices per unit of sale and across units; `mixed` flags names with multiple units."""
    valid_quotes = filter_not_null(quotes, "name", "date").filter(is_finite("average"))
    by_unit = valid_quotes.groupBy(calendar_year(), "name", normalized_unit())
    totals = by_unit.agg(
        count("*").alias("quote_count"), F.sum("average").alias("total")
    )
    name_year_window = Window.partitionBy("year", "name")
    metrics = {
        "average": col("total") / col("quote_count"),
        "blended_average": F.sum("total").over(name_year_window)
        / F.sum("quote_count").over(name_year_window),
        "mixed": count("unit").over(name_year_window) > 1,
    }
    return totals.withColumns(metrics).drop("total")


def find_reporting_gaps(quotes: DataFrame, longer_than_days: int = 7) -> DataFrame:
    """Find periods in which a series has no quotes. Gaps still open on the table's last day have a null `next_date`."""
    dates = filter_not_null(quotes, "location", "date").select(
        *SERIES_KEY,
        col("date").alias("last_date"),
        lead("date").over(series_window()).alias("next_date"),
    )
    gap_days = datediff(
        coalesce("next_date", quotes.agg(F.max("date")).scalar()), "last_date"
    )
    gaps = dates.withColumn("silence", gap_days).filter(
        col("silence") > longer_than_days
    )
    has_next_quote = col("next_date").isNotNull().cast("int")
    return gaps.withColumn("missing_days", col("silence") - has_next_quote).drop(
        "silence"
    )


def find_unchanged_runs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the maximal runs of consecutive rows in each series where `columns` are unchanged.

    Runs are derived from their first and last rows, so each task sorts its series once and keeps no per-run state.
    """
    # Ordering by the plain column lets both passes share one sort.
    window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    values = struct(*columns)
    run_markers = {
        "place": row_number().over(window),
        "starts_run": ~values.eqNullSafe(lag(values).over(window)),
        "ends_run": ~values.eqNullSafe(lead(values).over(window)),
    }
    boundaries = (
        repartition_for_window(df, *SERIES_KEY)
        .withColumns(run_markers)
        .filter(col("starts_run") | col("ends_run"))
    )

    def get_run_start_value(column: str) -> Column:
        return when(col("starts_run"), col(column)).otherwise(lag(column).over(window))

    runs = boundaries.withColumns(
        {
            "first_date": get_run_start_value("date"),
            "first_place": get_run_start_value("place"),
        }
    ).filter("ends_run")
    quote_count = (
        (col("place") - col("first_place") + 1).cast("long").alias("quote_count")
    )
    return runs.select(
        *SERIES_KEY, "first_date", col("date").alias("last_date"), quote_count, *columns
    )


def find_stale_price_runs(quotes: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Find prices repeated for at least `min_quotes` consecutive quotes, which suggests they were copied forward."""
    return find_unchanged_runs(get_price_points(quotes), ["average"]).filter(
        col("quote_count") >= min_quotes
    )


def build_product_attribute_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each series' name, variety, colour and unit; current rows have null `valid_to`."""
    periods = find_unchanged_runs(
        filter_not_null(quotes, "location", "date"), PRODUCT_ATTRIBUTES
    )
    next_start = lead("first_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("first_date")
    )
    return periods.select(
        *SERIES_KEY,
        col("first_date").alias("valid_from"),
        next_start.alias("valid_to"),
        *PRODUCT_ATTRIBUTES,
        "quote_count",
    )


def detect_price_outliers(
    quotes: DataFrame, mad_threshold: float = 5, min_quotes: int = 10
) -> DataFrame:
    """Return quotes more than `mad_threshold` median absolute deviations (MAD) from their label's monthly median.

    Both medians are exact. They are computed from the frequencies of the distinct prices, so a label's
    quotes never have to be shuffled to a single partition.
    """
    group_keys = ["name_original", "month_start"]
    points = filter_valid_prices(quotes).select(
        *SERIES_KEY, "date", "average", month_start()
    )
    price_counts = pin(points.groupBy(*group_keys, "average").count())
    medians = compute_exact_medians(
        price_counts,
        group_keys,
        "average",
        "median_price",
        F.sum("count").alias("quotes"),
    )
    medians = prepare_lookup(medians.filter(col("quotes") >= min_quotes).drop("quotes"))

    abs_deviation = F.abs(col("average") - col("median_price"))
    deviations = pin(
        price_counts.join(medians, group_keys).withColumn("distance", abs_deviation)
    )
    mad_stats = compute_exact_medians(
        deviations, [*group_keys, "median_price"], "distance", "median_deviation"
    )
    mad_lookup = prepare_lookup(mad_stats.filter(col("median_deviation") > 0))

    outliers = points.join(mad_lookup, group_keys).filter(
        abs_deviation > mad_threshold * col("median_deviation")
    )
    return outliers.select(
        *SERIES_KEY, "date", "average", "median_price", "median_deviation"
    )
