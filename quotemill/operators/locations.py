"""Compare prices across locations.

Totals for "all other locations" are computed as the market total minus the location's own contribution,
which avoids a pairwise self-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    exp,
    lit,
    log,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from quotemill.functions.prices import magnitude_bucket
from quotemill.functions.text import normalize_text
from quotemill.operators.joins import prepare_lookup
from quotemill.operators.ordered import compute_exact_medians
from quotemill.operators.selection import filter_valid_prices
from quotemill.workspace import pin


def compute_location_price_gaps(quotes: DataFrame) -> DataFrame:
    """Compute the lowest, highest and median price for each label, unit and day quoted at multiple locations.

    Units are trimmed and compared case-insensitively. Ties go to the first location in code-point order.
    """
    valid_quotes = filter_valid_prices(quotes, "location", "unit").withColumn(
        "unit", normalize_text("unit")
    )
    keys = ["name_original", "unit", "date"]
    by_price = valid_quotes.groupBy(*keys, "average")
    price_counts = pin(
        by_price.agg(count("*").alias("count"), F.min("location").alias("location"))
    )
    aggs = {
        "location_count": F.sum("count"),
        "cheapest_location": min_by("location", "average"),
        "low_price": F.min("average"),
        "dearest_location": max_by("location", "average"),
        "high_price": F.max("average"),
    }
    daily_stats = compute_exact_medians(
        price_counts,
        keys,
        "average",
        "median_price",
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    gap_ratio = col("high_price") / col("low_price")
    return daily_stats.filter(col("location_count") > 1).select(
        *keys, *aggs, "median_price", gap_ratio.alias("gap_ratio")
    )


def compute_location_premiums(quotes: DataFrame) -> DataFrame:
    """Compute the geometric mean ratio of price to peer price for each name and location.

    The peer price is the mean price for the same label and day at all other locations.
    """
    valid_quotes = filter_valid_prices(quotes, "name", "location")
    band_totals = valid_quotes.groupBy(
        "name_original", "date", magnitude_bucket("average")
    ).agg(F.sum("average").alias("total"), count("*").alias("quotes"))
    market_totals = band_totals.groupBy("name_original", "date").agg(
        sort_array(collect_list(struct("band", "total"))).alias("bands"),
        F.sum("quotes").alias("quotes"),
    )
    joined = valid_quotes.join(
        prepare_lookup(market_totals.filter(col("quotes") > 1)),
        ["name_original", "date"],
    )

    def add_peer_total(acc: Column, band: Column) -> Column:
        return acc + (
            band["total"]
            - when(
                band["band"] == magnitude_bucket("average"), col("average")
            ).otherwise(0)
        )

    peer_price = aggregate("bands", lit(0.0), add_peer_total) / (col("quotes") - 1)
    return joined.groupBy("name", "location").agg(
        count("*").alias("compared_quotes"),
        exp(avg(log(col("average") / peer_price))).alias("premium"),
    )
