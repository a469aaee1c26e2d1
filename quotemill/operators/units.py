"""Unit conversion for comparing prices per kilogram, per piece and per bundle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, min_by, struct

from quotemill.functions.dates import month_start
from quotemill.functions.text import normalized_unit
from quotemill.operators.joins import prepare_lookup
from quotemill.operators.ordered import compute_exact_medians
from quotemill.operators.selection import filter_not_null, filter_valid_prices
from quotemill.workspace import pin


def compute_unit_conversion_factors(
    quotes: DataFrame, min_ratios: int = 3
) -> DataFrame:
    """Compute factors that convert prices to each name's most quoted unit: (name, unit, factor, is_standard).

    The factor is the median ratio of the two mean prices, over each label and month quoted in both units.
    Non-standard units with fewer than `min_ratios` ratios are omitted.
    """
    by_month = filter_valid_prices(quotes, "name").groupBy(
        "name", "name_original", month_start(), normalized_unit()
    )
    monthly = pin(
        filter_not_null(
            by_month.agg(count("*").alias("quotes"), avg("average").alias("price")),
            "unit",
        )
    )
    unit_counts = monthly.groupBy("name", "unit").agg(F.sum("quotes").alias("quotes"))
    standard_units = prepare_lookup(
        unit_counts.groupBy("name").agg(
            min_by("unit", struct(-col("quotes"), "unit")).alias("unit")
        )
    )

    join_keys = ["name", "name_original", "month_start"]
    standard_prices = monthly.join(standard_units, ["name", "unit"], "semi").select(
        *join_keys, col("price").alias("standard")
    )
    price_pairs = monthly.join(standard_units, ["name", "unit"], "anti").join(
        standard_prices, join_keys
    )
    ratio_counts = pin(
        price_pairs.groupBy(
            "name", "unit", (col("standard") / col("price")).alias("ratio")
        ).count()
    )
    factors = compute_exact_medians(
        ratio_counts,
        ["name", "unit"],
        "ratio",
        "factor",
        F.sum("count").alias("ratios"),
    )
    non_standard = (
        factors.filter(col("ratios") >= min_ratios)
        .drop("ratios")
        .withColumn("is_standard", lit(False))
    )
    return non_standard.union(
        standard_units.select("name", "unit", lit(1.0), lit(True))
    )


def convert_to_standard_units(quotes: DataFrame) -> DataFrame:
    """Return each valid price with its equivalent in the commodity's `standard_unit`, if a conversion factor exists."""
    factors = pin(compute_unit_conversion_factors(quotes))
    standard_units = factors.filter("is_standard").select(
        "name", col("unit").alias("standard_unit")
    )
    prices = filter_valid_prices(quotes, "name").select(
        "name_original", "name", "location", "date", normalized_unit(), "average"
    )
    with_factors = prices.join(prepare_lookup(standard_units), "name", "left").join(
        prepare_lookup(factors), ["name", "unit"], "left"
    )
    standard_average = (col("average") * col("factor")).alias("standard_average")
    return with_factors.select(
        *prices.columns, "standard_unit", "factor", standard_average
    )
