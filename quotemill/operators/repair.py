"""Repair invalid quote values that can be inferred from the same row or from other quotes with the same label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    min_by,
    struct,
    when,
)

from quotemill.functions.prices import usable_or_null
from quotemill.functions.text import join_true_condition_names
from quotemill.operators.joins import prepare_lookup
from quotemill.operators.selection import filter_not_null
from quotemill.schema import QUOTE_COLUMNS

# If a day's high and low differ by more than this factor, the range is unreliable and is not used for repairs.
MAX_RANGE_RATIO = 2


def repair_quotes(quotes: DataFrame) -> DataFrame:
    """Return all quotes with repairs applied and listed in `repairs`, which is empty for unchanged quotes.

    - 'filled_name': a missing name is filled with the label's most frequent name.
    - 'swapped_range': the low and high are swapped if the low is greater.
    - 'filled_average': an invalid average is replaced with the midpoint of the range.
    - 'moved_decimal_point': an out-of-range average is multiplied or divided by ten if that puts it in range.
    """
    high, low, average = (
        usable_or_null(price) for price in ("maximum", "minimum", "average")
    )
    is_plausible_range = (high <= MAX_RANGE_RATIO * low) & (
        low <= MAX_RANGE_RATIO * high
    )
    with_bounds = quotes.join(
        prepare_lookup(_get_most_frequent_names(quotes)), "name_original", "left"
    ).withColumns(
        {
            "top": when(is_plausible_range, greatest(high, low)),
            "bottom": when(is_plausible_range, least(high, low)),
        }
    )
    upper_bound = col("top")
    lower_bound = col("bottom")

    def in_range_or_null(price: Column) -> Column:
        return when(
            price.cast("float").between(lower_bound, upper_bound), price.cast("float")
        )

    rescaled_average = coalesce(
        in_range_or_null(average / 10.0), in_range_or_null(average * 10.0)
    )
    with_corrections = with_bounds.withColumns(
        {
            "filled": when(
                average.isNull(), (upper_bound / 2 + lower_bound / 2).cast("float")
            ),
            "moved": when(~average.between(lower_bound, upper_bound), rescaled_average),
        }
    )
    repair_conditions = {
        "filled_name": isnull("name") & isnotnull("usual_name"),
        "swapped_range": is_plausible_range & (low > high),
        "filled_average": isnotnull("filled"),
        "moved_decimal_point": isnotnull("moved"),
    }
    repaired_columns = {
        "name": coalesce("name", "usual_name"),
        "maximum": coalesce(upper_bound, "maximum"),
        "minimum": coalesce(lower_bound, "minimum"),
        "average": coalesce("filled", "moved", "average"),
        "repairs": join_true_condition_names(repair_conditions),
    }
    return with_corrections.withColumns(repaired_columns).select(
        *QUOTE_COLUMNS, "repairs"
    )


def _get_most_frequent_names(quotes: DataFrame) -> DataFrame:
    name_counts = (
        filter_not_null(quotes, "name").groupBy("name_original", "name").count()
    )
    return name_counts.groupBy("name_original").agg(
        min_by("name", struct(-col("count"), "name")).alias("usual_name")
    )
