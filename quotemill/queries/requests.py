"""Queries on the dashboard's logged searches and recipe requests."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import budgets, searches
from quotemill.plans.recipes import get_session_model, suggest_recipes
from quotemill.queries.fragments import (
    IS_PRODUCE,
    YEAR,
    mean,
    valid_prices_sql,
    utc_day,
)
from quotemill.sources.tables import read_table


def _read_quotes_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "master_quotes"), read_table(
        spark, data_dir, "dashboard_requests"
    )


def commodity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean price for each search term."""
    return searches.get_searched_price_histories(
        *_read_quotes_and_requests(spark, data_dir)
    )


COMMODITY_HISTORY_SQL = f"""
    SELECT term, {YEAR} AS year, {mean("average")} AS average
    FROM (SELECT DISTINCT commodity AS term FROM dashboard_requests WHERE commodity <> '')
    JOIN master_quotes ON lower(name) = lower(term)
    WHERE date IS NOT NULL GROUP BY ALL
"""


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search term's title-cased form, request count and whether it matches a commodity."""
    return searches.summarize_search_outcomes(
        *_read_quotes_and_requests(spark, data_dir)
    )


SEARCH_OUTCOMES_SQL = r"""
    WITH terms AS (
        SELECT commodity AS term, count(DISTINCT request_id) AS request_count,
               regexp_extract_all(commodity, '(?s).') AS letters
        FROM dashboard_requests WHERE commodity <> '' GROUP BY commodity)
    SELECT term,
           array_to_string([
               CASE WHEN regexp_matches(letters[i - 1], '\pL') THEN lower(letters[i]) ELSE upper(letters[i]) END
               FOR i IN generate_series(1, len(letters))
           ], '') AS title,
           request_count, matched_rows, matched_rows > 0 AS found
    FROM terms, LATERAL (SELECT count(*) AS matched_rows FROM master_quotes WHERE lower(name) = lower(term))
"""


def search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three similar commodity names for each search with no results."""
    return searches.suggest_search_corrections(
        *_read_quotes_and_requests(spark, data_dir)
    )


def frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that account for at least 1% of all searches."""
    return searches.find_frequent_searches(
        read_table(spark, data_dir, "dashboard_requests")
    )


FREQUENT_SEARCHES_SQL = """
    SELECT term, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_searches
    FROM (SELECT DISTINCT request_id, lower(trim(commodity, ' ')) AS term FROM dashboard_requests)
    WHERE term <> '' GROUP BY term QUALIFY 100 * estimated_count >= total_searches
"""


def affordable_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select common produce within each recipe request's budget, at trailing seven-day mean prices."""
    quotes_df, requests_df = _read_quotes_and_requests(spark, data_dir)
    return budgets.select_affordable_ingredients(
        quotes_df, budgets.parse_budget_requests(requests_df)
    )


AFFORDABLE_INGREDIENTS_SQL = f"""
    WITH requests AS (
        SELECT DISTINCT request_id, {utc_day("requested_at")} AS day, TRY_CAST(budget AS BIGINT) AS amount
        FROM dashboard_requests WHERE http_method = 'POST' AND regexp_full_match(budget, '[0-9]{{1,9}}')),
    costs AS (
        SELECT day, name, ceil(avg(price)) AS cost
        FROM (SELECT DISTINCT day FROM requests) JOIN {valid_prices_sql()} ON date BETWEEN day - 6 AND day
        WHERE {IS_PRODUCE} GROUP BY ALL),
    shelves AS (SELECT *, sum(cost) OVER (PARTITION BY day ORDER BY cost, name) AS spent FROM costs)
    SELECT request_id, amount AS budget, count(name)::INTEGER AS available_count,
           count(name) FILTER (spent <= amount)::INTEGER AS chosen_count,
           coalesce(sum(cost) FILTER (spent <= amount), 0)::BIGINT AS total_cost,
           coalesce(string_agg(name, ', ' ORDER BY spent) FILTER (spent <= amount), '') AS ingredients
    FROM requests LEFT JOIN shelves USING (day) WHERE amount >= 50 GROUP BY request_id, amount
"""


def recipe_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a recipe per budget request with the session's language model, or a flagged fallback if none is set."""
    return suggest_recipes(
        *_read_quotes_and_requests(spark, data_dir), get_session_model(spark)
    )
