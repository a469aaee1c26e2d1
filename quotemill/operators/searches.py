"""Run the dashboard's commodity search in batch over a request log.

Terms match names by case-insensitive equality, with no trimming or substring matching.
Requests and quotes are both pre-aggregated before the join, so popular terms and names cause no skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    lower,
    row_number,
)

from quotemill.functions.dates import calendar_year
from quotemill.functions.text import normalize_text, title_case
from quotemill.operators.dashboard import monthly_totals, pooled_mean
from quotemill.operators.selection import filter_not_null, count_quotes_by_name
from quotemill.operators.spelling import fuzzy_join
from quotemill.workspace import pin


def extract_searches(requests: DataFrame) -> DataFrame:
    """Return requests with a non-empty search term, adding the raw `term` and its lower-case `search_key`."""
    searches = requests.filter(col("commodity") != "")
    return searches.withColumns(
        {"term": col("commodity"), "search_key": lower("commodity")}
    )


def count_matches_by_search_key(name_counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_quotes_by_name` into `matched_rows` per `search_key`."""
    return name_counts.groupBy(lower("name").alias("search_key")).agg(
        F.sum("quote_count").alias("matched_rows")
    )


def get_searched_price_histories(quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the yearly mean price for each search term that has a match."""
    totals = monthly_totals(filter_not_null(quotes, "name", "date"), ["average"])
    yearly = totals.groupBy(lower("name").alias("search_key"), calendar_year()).agg(
        pooled_mean("average")
    )
    return _get_distinct_terms(requests).join(yearly, "search_key").drop("search_key")


def summarize_search_outcomes(quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the display title, request count and number of matching quotes for each search term."""
    by_term = extract_searches(requests).groupBy("term", "search_key")
    request_counts = by_term.agg(count_distinct("request_id").alias("request_count"))
    return request_counts.join(
        count_matches_by_search_key(count_quotes_by_name(quotes)), "search_key", "left"
    ).select(
        "term",
        title_case("term").alias("title"),
        "request_count",
        coalesce("matched_rows", lit(0)).alias("matched_rows"),
        col("matched_rows").isNotNull().alias("found"),
    )


def suggest_search_corrections(
    quotes: DataFrame, requests: DataFrame, max_suggestions: int = 3
) -> DataFrame:
    """Suggest the closest names within two edits of each unmatched term, breaking ties by highest quote count.

    Distances ignore case and surrounding spaces, so a term that failed only because of padding has distance 0.
    """
    name_counts = pin(count_quotes_by_name(quotes))
    unmatched = _get_distinct_terms(requests).join(
        count_matches_by_search_key(name_counts), "search_key", "left_anti"
    )
    words = name_counts.groupBy(normalize_text("name").alias("word")).agg(
        F.sum("quote_count").alias("quote_count")
    )
    candidates = fuzzy_join(
        unmatched.select("term", normalize_text("term").alias("term_form")), words
    )
    rank_window = Window.partitionBy("term").orderBy(
        "distance", desc("quote_count"), "word"
    )
    ranked = candidates.withColumn("suggestion_rank", row_number().over(rank_window))
    return ranked.filter(col("suggestion_rank") <= max_suggestions).select(
        "term", "suggestion_rank", col("word").alias("suggestion"), "distance"
    )


def find_frequent_searches(requests: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find terms that account for at least `min_percent` of all searches, ignoring case and surrounding spaces.

    Deduplicating requests already requires a shuffle, after which exact counts cost no more than a
    sketch; `estimated_count` is therefore exact.
    """
    terms = requests.select(
        "request_id", normalize_text("commodity").alias("term")
    ).filter(col("term") != "")
    counts = pin(
        terms.groupBy("term").agg(count_distinct("request_id").alias("estimated_count"))
    )
    with_total = counts.withColumn(
        "total_searches", counts.agg(F.sum("estimated_count")).scalar()
    )
    return with_total.filter(
        100 * col("estimated_count") >= min_percent * col("total_searches")
    )


def _get_distinct_terms(requests: DataFrame) -> DataFrame:
    return extract_searches(requests).select("term", "search_key").distinct()
