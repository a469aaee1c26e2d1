"""Queries that supply the dashboard's charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.operators import dashboard, rollups
from quotemill.operators.joins import union_tables
from quotemill.operators.selection import filter_by_keywords
from quotemill.plans import report
from quotemill.queries.fragments import CALENDAR, IS_PRODUCE, YEAR, mean
from quotemill.sources.tables import read_table


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly means of the average, maximum and minimum prices for each common produce commodity."""
    totals_df = dashboard.monthly_totals(read_table(spark, data_dir, "master_quotes"))
    return dashboard.yearly_trends(filter_by_keywords(totals_df))


YEARLY_TRENDS_SQL = f"""
    SELECT {YEAR} AS year, name,
           {mean("average")} AS average, {mean("maximum")} AS maximum, {mean("minimum")} AS minimum
    FROM master_quotes WHERE date IS NOT NULL AND {IS_PRODUCE} GROUP BY ALL
"""


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank common produce by mean high-low price spread."""
    return dashboard.rank_by_spread(
        dashboard.price_volatility(yearly_trends(spark, data_dir))
    )


PRICE_VOLATILITY_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY round(spread, 6) DESC NULLS LAST, name)::INTEGER AS spread_rank
    FROM (SELECT name, avg(maximum - minimum) AS spread FROM ({YEARLY_TRENDS_SQL}) GROUP BY name)
"""


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest year's monthly mean price for each common produce commodity, in calendar order."""
    totals_df = dashboard.monthly_totals(
        read_table(spark, data_dir, "master_quotes"), ["average"]
    )
    return dashboard.in_calendar_order(
        dashboard.monthly_seasonality(filter_by_keywords(totals_df), totals_df)
    )


MONTHLY_SEASONALITY_SQL = f"""
    SELECT {CALENDAR}, name, {mean("average")} AS average
    FROM master_quotes WHERE year(date) = (SELECT max(year(date)) FROM master_quotes) AND {IS_PRODUCE}
    GROUP BY ALL
"""


def leading_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of the three series that the trend and seasonality charts each show by default."""
    totals_df = dashboard.monthly_totals(read_table(spark, data_dir, "master_quotes"))
    basket_df = filter_by_keywords(totals_df)

    def select_leading_series(points_df: DataFrame, period_column: str) -> DataFrame:
        leading_df = dashboard.leading_series(points_df, period_column)
        return leading_df.select(
            "name", col(period_column).alias("period"), "series_rank", "average"
        )

    charts = {
        "trend": select_leading_series(dashboard.yearly_trends(basket_df), "year"),
        "seasonality": select_leading_series(
            dashboard.monthly_seasonality(basket_df, totals_df), "month_num"
        ),
    }
    return union_tables(charts, "chart")


LEADING_SERIES_SQL = f"""
    WITH points AS (
        SELECT 'trend' AS chart, name, year AS period, average FROM ({YEARLY_TRENDS_SQL})
        UNION ALL
        SELECT 'seasonality', name, month_num, average FROM ({MONTHLY_SEASONALITY_SQL}))
    SELECT chart, name, period,
           dense_rank() OVER (PARTITION BY chart ORDER BY first_period, name)::INTEGER AS series_rank, average
    FROM (SELECT *, min(period) OVER (PARTITION BY chart, name) AS first_period FROM points)
    QUALIFY series_rank <= 3
"""


def commodity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered list of commodity names for the search box."""
    return dashboard.commodity_catalog(read_table(spark, data_dir, "master_quotes"))


COMMODITY_CATALOG_SQL = """
    SELECT name, row_number() OVER (ORDER BY name)::INTEGER AS list_position
    FROM master_quotes WHERE name IS NOT NULL GROUP BY name
"""


def market_report(
    spark: SparkSession, data_dir: str, search_term: str = "potato"
) -> DataFrame:
    """Union all sections of the dashboard report into one DataFrame."""
    tables = report.market_report(
        read_table(spark, data_dir, "master_quotes"), search_term=search_term
    )
    columns = (
        "section",
        "name",
        "year",
        "month_num",
        "average",
        "maximum",
        "minimum",
        "spread",
    )
    return union_tables(tables.sections, "section").select(*columns)


MARKET_REPORT_SQL = f"""
    SELECT section, name, year, month_num, average, maximum, minimum, spread FROM (
        SELECT DISTINCT 'catalog' AS section, name FROM master_quotes WHERE name IS NOT NULL
        UNION ALL BY NAME SELECT DISTINCT 'basket' AS section, name FROM master_quotes WHERE {IS_PRODUCE}
        UNION ALL BY NAME SELECT 'trend' AS section, * FROM ({YEARLY_TRENDS_SQL})
        UNION ALL BY NAME SELECT 'volatility' AS section, * FROM ({PRICE_VOLATILITY_SQL})
        UNION ALL BY NAME SELECT 'seasonality' AS section, * FROM ({MONTHLY_SEASONALITY_SQL})
        UNION ALL BY NAME
        SELECT 'history' AS section, {YEAR} AS year, {mean("average")} AS average
        FROM master_quotes WHERE lower(name) = 'potato' AND date IS NOT NULL GROUP BY ALL)
"""


def location_volatility_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank commodities by high-low price spread within each location."""
    return dashboard.location_volatility(read_table(spark, data_dir, "master_quotes"))


LOCATION_VOLATILITY_RANKINGS_SQL = f"""
    WITH yearly AS (
        SELECT location, name, year(date), {mean("maximum")} - {mean("minimum")} AS gap
        FROM master_quotes WHERE location IS NOT NULL AND name IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
    SELECT *, row_number() OVER widest::INTEGER AS spread_rank
    FROM (SELECT location, name, count(gap)::INTEGER AS year_count, avg(gap) AS spread FROM yearly GROUP BY ALL)
    WINDOW widest AS (PARTITION BY location ORDER BY round(spread, 6) DESC NULLS LAST, name)
"""


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices over a cube of year, commodity and location for drill-down analysis."""
    return rollups.price_cube(read_table(spark, data_dir, "master_quotes"))


PRICE_CUBE_SQL = f"""
    SELECT [
               'year,name,location', 'year,name', 'year,location', 'year',
               'name,location', 'name', 'location', 'all'
           ][grouping(year, name, location) + 1] AS grouped_by,
           year, name, location, count(*) AS quote_count,
           avg(average) FILTER (isfinite(average)) AS avg_price,
           min(minimum) FILTER (isfinite(minimum)) AS lowest,
           max(maximum) FILTER (isfinite(maximum)) AS highest
    FROM (SELECT *, {YEAR} AS year FROM master_quotes) GROUP BY CUBE (year, name, location)
"""
