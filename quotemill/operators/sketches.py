"""Approximate summaries of large tables: mergeable sketches and a weighted sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log2,
    percentile_approx,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from quotemill.functions.dates import calendar_year, month_start
from quotemill.operators.joins import prepare_lookup
from quotemill.operators.selection import filter_not_null, filter_valid_prices
from quotemill.schema import QUOTE_COLUMNS, QUOTE_KEY, SERIES_KEY
from quotemill.workspace import pin

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_price_percentiles(quotes: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate p05, p50 and p95 per name and year. Each is an observed price within `rank_error` of the target rank."""
    percentiles = percentile_approx(
        "average", list(PERCENTILES.values()), int(1 / rank_error)
    )
    by_year = filter_valid_prices(quotes, "name").groupBy("name", calendar_year())
    return by_year.agg(
        count("*").alias("quote_count"),
        *[percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)]
    )


def approx_series_coverage(quotes: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate the number of distinct series for each name per month, per year and overall (period 'all').

    The quotes are scanned once to build monthly HyperLogLog sketches, which are merged for longer periods.
    With 2**13 registers the standard error is about 1.1%.
    """
    by_month = filter_not_null(quotes, "name", *QUOTE_KEY).groupBy(
        "name", month_start()
    )
    monthly_sketches = by_month.agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64(*SERIES_KEY), precision).alias("sketch"),
    )
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    by_period = monthly_sketches.withColumn("period", explode(periods)).groupBy(
        "name", "period"
    )
    return by_period.agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("series_estimate"),
    )


def stratified_sample(
    quotes: DataFrame, rows_per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `rows_per_stratum` quotes with valid prices per name and year, with sampling weights.

    Uses bottom-k sampling on a seeded hash of the quote key, so the sample does not depend on input order.
    A first pass builds a histogram of hash bit lengths to find a cutoff for each stratum. Only the few rows
    within the cutoff are ranked, however large the stratum.
    """
    stratum_keys = ["name", "year"]
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *QUOTE_KEY), 1)
    hashed = filter_valid_prices(quotes, "name").select(
        *QUOTE_COLUMNS, calendar_year(), key_hash.alias("ticket")
    )
    hashed = hashed.withColumn("bits", ceil(log2(col("ticket") + 1.0)))

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*stratum_keys).orderBy("bits")
    )
    histogram = (
        hashed.groupBy(*stratum_keys, "bits")
        .count()
        .withColumn("before", cumulative_count - col("count"))
    )
    cutoffs = histogram.groupBy(*stratum_keys).agg(
        F.max(when(col("before") < rows_per_stratum, col("bits"))).alias("max_bits"),
        greatest(F.sum("count") / rows_per_stratum, lit(1.0)).alias("weight"),
    )
    candidates = pin(
        hashed.join(prepare_lookup(cutoffs), stratum_keys).filter(
            col("bits") <= col("max_bits")
        )
    )
    rank = row_number().over(
        Window.partitionBy(*stratum_keys).orderBy("ticket", *QUOTE_KEY)
    )
    sampled = candidates.withColumn("place", rank).filter(
        col("place") <= rows_per_stratum
    )
    return sampled.select(*QUOTE_COLUMNS, "year", "weight")
