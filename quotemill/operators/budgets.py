"""Select the ingredients that each recipe request can afford within its budget."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from quotemill.functions.dates import utc_date
from quotemill.operators.joins import prepare_lookup
from quotemill.operators.ordered import split_large_groups, with_running_total
from quotemill.operators.selection import (
    filter_not_null,
    filter_by_keywords,
    filter_valid_prices,
)
from quotemill.schema import COMMON_PRODUCE
from quotemill.workspace import pin

log = logging.getLogger(__name__)

# The smallest budget that the request form accepts.
MIN_BUDGET = 50
PRICE_WINDOW_DAYS = 7


def parse_budget_requests(requests: DataFrame) -> DataFrame:
    """Return distinct recipe requests with a valid budget as (request_id, day, budget), and log the invalid count.

    A recipe request is a POST. A valid budget has one to nine ASCII digits and a value of at least 50.
    """
    amount = when(
        col("budget").rlike(r"\A[0-9]{1,9}\z"), col("budget").try_cast("long")
    )
    posts = requests.filter(col("http_method") == "POST").select(
        "request_id",
        utc_date("requested_at").alias("day"),
        when(amount >= MIN_BUDGET, amount).alias("budget"),
    )
    posts = pin(posts.distinct())
    invalid_count = posts.filter(col("budget").isNull()).count()
    log.log(
        logging.WARNING if invalid_count else logging.INFO,
        "%d recipe requests have no valid budget",
        invalid_count,
    )
    return filter_not_null(posts, "budget")


def compute_rolling_weekly_costs(
    quotes: DataFrame, start_date: date, end_date: date, keywords: Iterable[str]
) -> DataFrame:
    """Compute `cost`, the trailing 7-day mean price, per name matching `keywords` and `day` in the date range.

    The mean is rounded up to an integer. A name with no price in the window has no row for that day.
    """
    quotes_in_range = filter_valid_prices(quotes, "name").filter(
        col("date").between(
            date_sub(lit(start_date), PRICE_WINDOW_DAYS - 1), lit(end_date)
        )
    )
    by_date = filter_by_keywords(quotes_in_range, keywords).groupBy("name", "date")
    daily_totals = by_date.agg(
        F.sum("average").alias("total"), count("*").alias("quotes")
    )
    exploded = daily_totals.withColumn(
        "age", explode(lit(list(range(PRICE_WINDOW_DAYS))))
    )
    by_window_end = exploded.groupBy(date_add("date", col("age")).alias("day"), "name")
    return by_window_end.agg(ceil(F.sum("total") / F.sum("quotes")).alias("cost"))


def select_affordable_ingredients(
    quotes: DataFrame, budgets: DataFrame, keywords: Iterable[str] = COMMON_PRODUCE
) -> DataFrame:
    """For each request, select one of each available ingredient, cheapest first, up to its budget.

    `budgets` is the output of `parse_budget_requests`. The selection is computed once per distinct
    (day, budget) and joined back to the requests.
    """
    distinct_budgets = pin(budgets.select("day", "budget").distinct())
    costs = compute_rolling_weekly_costs(
        quotes, *distinct_budgets.agg(F.min("day"), F.max("day")).first(), keywords
    )
    max_budgets = distinct_budgets.groupBy("day").agg(
        F.max("budget").alias("largest_budget")
    )
    order_by = ["cost", "name"]
    candidates = split_large_groups(
        pin(costs.join(prepare_lookup(max_budgets), "day")), ["day"], order_by
    )

    # Sum as doubles: they are exact far beyond any valid budget and do not overflow on outlier prices.
    candidates = with_running_total(
        candidates, ["day"], order_by, col("cost").cast("double"), "spent"
    )
    item_within_max_budget = when(
        col("spent") <= col("largest_budget"), struct("spent", "name")
    )
    daily_candidates = candidates.groupBy("day").agg(
        count("*").alias("available"),
        sort_array(collect_list(item_within_max_budget)).alias("shelf"),
    )

    def is_within_budget(item: Column) -> Column:
        return item["spent"] <= col("budget")

    selected_items = F.filter(coalesce("shelf", array()), is_within_budget)
    selections = (
        distinct_budgets.join(prepare_lookup(daily_candidates), "day", "left")
        .withColumn("chosen", selected_items)
        .select(
            "day",
            "budget",
            coalesce("available", lit(0)).cast("int").alias("available_count"),
            size("chosen").alias("chosen_count"),
            coalesce(array_max("chosen.spent"), lit(0))
            .cast("long")
            .alias("total_cost"),
            array_join("chosen.name", ", ").alias("ingredients"),
        )
    )
    joined = budgets.join(prepare_lookup(selections), ["day", "budget"])
    return joined.select(
        "request_id",
        "budget",
        "available_count",
        "chosen_count",
        "total_cost",
        "ingredients",
    )
