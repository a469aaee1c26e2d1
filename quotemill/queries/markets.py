"""Queries on inflation, price differences between locations and commodity co-movement."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import comovement, inflation, lead_lag, locations
from quotemill.queries.fragments import MONTH, MONTHLY_PRICES, valid_prices_sql
from quotemill.sources.tables import read_table

_MONTHLY_RATIOS = f"""(
    SELECT m.*, m.price / p.price AS price_ratio
    FROM {MONTHLY_PRICES} m JOIN {MONTHLY_PRICES} p
      ON m.name = p.name AND m.month_start = p.month_start + INTERVAL 1 MONTH)"""


def year_over_year_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like-for-like year-over-year inflation per commodity and month."""
    return inflation.compute_year_over_year_inflation(
        read_table(spark, data_dir, "master_quotes")
    )


YEAR_OVER_YEAR_PRICES_SQL = f"""
    WITH items AS (
        SELECT name, name_original, location, {MONTH} AS month_start, avg(price) AS price
        FROM {valid_prices_sql("name", "location")} GROUP BY ALL)
    SELECT name, m.month_start, count(*) AS matched_items, avg(m.price) AS current_price,
           avg(p.price) AS prior_price, exp(avg(ln(m.price / p.price))) AS yearly_ratio
    FROM items m JOIN items p USING (name, name_original, location)
    WHERE m.month_start = p.month_start + INTERVAL 1 YEAR GROUP BY ALL
"""


def monthly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten largest relative price changes in each direction."""
    return inflation.get_monthly_top_movers(
        read_table(spark, data_dir, "master_quotes")
    )


MONTHLY_TOP_MOVERS_SQL = f"""
    SELECT month_start, direction, row_number() OVER steepest::INTEGER AS mover_rank, name, price, price_ratio
    FROM (
        SELECT *, round(price_ratio, 6) - 1 AS change, CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction
        FROM {_MONTHLY_RATIOS} WHERE change <> 0)
    WINDOW steepest AS (PARTITION BY month_start, direction ORDER BY abs(change) DESC, name)
    QUALIFY mover_rank <= 10
"""


def seasonally_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each commodity's monthly price into trend and seasonal components."""
    return inflation.compute_seasonally_adjusted_prices(
        read_table(spark, data_dir, "master_quotes")
    )


SEASONALLY_ADJUSTED_PRICES_SQL = f"""
    WITH near AS (
        SELECT m.*, p.price AS other, abs(date_diff('month', m.month_start, p.month_start)) AS apart
        FROM {MONTHLY_PRICES} m JOIN {MONTHLY_PRICES} p USING (name) WHERE apart <= 6),
    trends AS (
        SELECT name, month_start, price,
               CASE WHEN count(*) = 13 THEN sum(other * if(apart = 6, 0.5, 1)) / 12 END AS trend
        FROM near GROUP BY ALL)
    SELECT *, price / seasonal_factor AS adjusted_price
    FROM (
        SELECT *, avg(price / trend) OVER (PARTITION BY name, month(month_start)) AS seasonal_factor
        FROM trends)
"""


def price_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price shocks (shortages and gluts) affecting most of a commodity's series in the same week."""
    return inflation.detect_price_shocks(read_table(spark, data_dir, "master_quotes"))


PRICE_SHOCKS_SQL = f"""
    WITH levels AS (
        SELECT name, name_original, location, date_trunc('week', date)::DATE AS week, avg(ln(price)) AS level
        FROM {valid_prices_sql("name", "location")} GROUP BY ALL),
    moves AS (
        SELECT name, w.week, w.level - avg(p.level) AS step, round(exp(step), 6) AS ratio
        FROM levels w JOIN levels p USING (name, name_original, location) WHERE w.week - p.week BETWEEN 7 AND 56
        GROUP BY name, name_original, location, w.week, w.level),
    weeks AS (
        SELECT name, week, count(*) AS series, sum(step) AS total,
               CASE WHEN avg((ratio > 1.25)::INTEGER) > 0.5 THEN 'shortage'
                    WHEN avg((ratio < 0.8)::INTEGER) > 0.5 THEN 'glut' END AS kind
        FROM moves GROUP BY name, week HAVING series >= 3 AND kind IS NOT NULL),
    runs AS (
        SELECT *, count(*) FILTER (pause > 7) OVER (PARTITION BY name, kind ORDER BY week) AS run
        FROM (SELECT *, week - lag(week) OVER (PARTITION BY name, kind ORDER BY week) AS pause FROM weeks))
    SELECT name, kind, min(week) AS first_week, max(week) AS last_week, max(series) AS series_count,
           exp(sum(total) / sum(series)) AS price_ratio
    FROM runs GROUP BY name, kind, run
"""


def location_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest- and highest-priced locations per product and day."""
    return locations.compute_location_price_gaps(
        read_table(spark, data_dir, "master_quotes")
    )


LOCATION_PRICE_GAPS_SQL = f"""
    SELECT name_original, lower(trim(unit, ' ')) AS unit, date, count(*) AS location_count,
           first(location ORDER BY price, location) AS cheapest_location, min(average) AS low_price,
           first(location ORDER BY price DESC, location) AS dearest_location, max(average) AS high_price,
           median(price) AS median_price, max(price) / min(price) AS gap_ratio
    FROM {valid_prices_sql("location", "unit")} GROUP BY 1, 2, 3 HAVING location_count > 1
"""


def location_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's price premium per commodity, relative to other locations on the same days."""
    return locations.compute_location_premiums(
        read_table(spark, data_dir, "master_quotes")
    )


LOCATION_PREMIUMS_SQL = f"""
    WITH used AS {valid_prices_sql("name", "location")},
    ratios AS (
        SELECT q.name, q.location, q.price / avg(p.price) AS ratio
        FROM used q JOIN used p USING (name_original, date) WHERE q.location <> p.location
        GROUP BY name_original, date, q.location, q.name, q.price)
    SELECT name, location, count(*) AS compared_quotes, exp(avg(ln(ratio))) AS premium FROM ratios GROUP BY ALL
"""


def location_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between each location's prices and the rest of the market."""
    return lead_lag.compute_location_lead_lag(
        read_table(spark, data_dir, "master_quotes")
    )


LOCATION_LEAD_LAG_SQL = f"""
    WITH own AS (
        SELECT name, location, date, sum(price) AS total, count(*) AS quotes
        FROM {valid_prices_sql("name", "location")} GROUP BY ALL),
    market AS (SELECT name, date, sum(total) AS total, sum(quotes) AS quotes FROM own GROUP BY ALL),
    pairs AS (
        SELECT o.name, o.location, lag_days, o.total / o.quotes AS x,
               (m.total - coalesce(later.total, 0)) / (m.quotes - coalesce(later.quotes, 0)) AS y
        FROM (SELECT *, unnest(generate_series(-7, 7))::INTEGER AS lag_days FROM own) o
        JOIN market m ON m.name = o.name AND m.date = o.date + lag_days
        LEFT JOIN own later ON later.name = o.name AND later.location = o.location AND later.date = m.date
        WHERE m.quotes > coalesce(later.quotes, 0))
    SELECT name, location, lag_days, count(*)::INTEGER AS pair_count,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM pairs GROUP BY ALL HAVING pair_count >= 30
"""


def commodity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of monthly price changes between commodities."""
    return comovement.compute_commodity_correlations(
        read_table(spark, data_dir, "master_quotes")
    )


COMMODITY_CORRELATIONS_SQL = f"""
    WITH changes AS (SELECT name, month_start, ln(price_ratio) AS change FROM {_MONTHLY_RATIOS})
    SELECT a.name AS name_a, b.name AS name_b, count(*)::INTEGER AS shared_months,
           CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
                THEN corr(a.change, b.change) END AS correlation
    FROM changes a JOIN changes b ON a.month_start = b.month_start AND a.name < b.name
    GROUP BY ALL HAVING shared_months >= 12
"""


def comoving_commodity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group commodities into connected components linked by strong positive price correlations."""
    return comovement.find_comoving_groups(read_table(spark, data_dir, "master_quotes"))


COMOVING_COMMODITY_GROUPS_SQL = f"""
    WITH RECURSIVE strong AS (SELECT * FROM ({COMMODITY_CORRELATIONS_SQL}) WHERE round(correlation, 6) >= 0.8),
    links AS (SELECT name_a AS one, name_b AS other FROM strong UNION ALL SELECT name_b, name_a FROM strong),
    reached AS (
        SELECT DISTINCT name, name AS member FROM {valid_prices_sql("name")}
        UNION
        SELECT name, other FROM reached JOIN links ON member = one)
    SELECT name, (SELECT count(*) FROM links WHERE one = name)::INTEGER AS link_count,
           min(member) AS group_name, count(*)::INTEGER AS group_size
    FROM reached GROUP BY name
"""
