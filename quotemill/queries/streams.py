"""Streaming queries. Each runs its job from scratch until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.queries.fragments import (
    DAILY_MEANS,
    MERGED_MASTER,
    SERIES_WINDOW,
    valid_prices_sql,
    latest_messages_sql,
    utc_day,
)
from quotemill.sources.tables import read_table, stream_table
from quotemill.streaming.activity import FeedLateness, SearchTrends, UploadSessions
from quotemill.streaming.alerts import PriceAlerts
from quotemill.streaming.board import PriceBoard
from quotemill.streaming.tables import DailyPrices, MasterUpsert
from quotemill.workspace import new_job_folder

_PRICED_MESSAGES = valid_prices_sql("name_original", "location", table="quote_feed")


def stream_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the master table."""
    job = MasterUpsert(
        spark,
        new_job_folder(spark, "master-upsert"),
        read_table(spark, data_dir, "master_quotes"),
    )
    return job.catch_up(stream_table(spark, data_dir, "quote_feed"))


STREAM_MASTER_UPSERT_SQL = f"SELECT * FROM {MERGED_MASTER}"


def stream_prices_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean prices from the feed after applying corrections."""
    job = DailyPrices(spark, new_job_folder(spark, "daily-prices"))
    return job.catch_up(stream_table(spark, data_dir, "quote_feed"))


STREAM_PRICES_BY_DATE_SQL = f"""
    SELECT date, name, count(*) AS quote_count, {DAILY_MEANS} FROM {latest_messages_sql()} GROUP BY ALL
"""


def stream_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous price of each series in the feed."""
    job = PriceBoard(spark, new_job_folder(spark, "price-board"))
    return job.catch_up(stream_table(spark, data_dir, "quote_feed"))


STREAM_PRICE_BOARD_SQL = f"""
    SELECT name_original, location, date, average, message_id,
           lag(date) OVER days AS previous_date, lag(average) OVER days AS previous_average
    FROM {latest_messages_sql(_PRICED_MESSAGES)} WINDOW days AS ({SERIES_WINDOW}) QUALIFY lead(date) OVER days IS NULL
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages priced at least 50% above or below the preceding master table quote."""
    job = PriceAlerts(
        spark,
        new_job_folder(spark, "price-alerts"),
        read_table(spark, data_dir, "master_quotes"),
    )
    return job.catch_up(stream_table(spark, data_dir, "quote_feed"))


STREAM_PRICE_ALERTS_SQL = f"""
    SELECT DISTINCT f.message_id, f.name_original, f.location, f.date, f.average,
           m.date AS reference_date, m.average AS reference_average,
           CASE WHEN f.price > m.price THEN 'up' ELSE 'down' END AS direction
    FROM {_PRICED_MESSAGES} f ASOF JOIN {valid_prices_sql("location")} m
      ON f.name_original = m.name_original AND f.location = m.location AND f.date > m.date
    WHERE f.price >= 1.5 * m.price OR f.price <= 0.5 * m.price
"""


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise feed volume, redeliveries and delays per day and location."""
    job = FeedLateness(spark, new_job_folder(spark, "feed-lateness"))
    return job.catch_up(stream_table(spark, data_dir, "quote_feed"))


STREAM_FEED_LATENESS_SQL = f"""
    SELECT received_date, location, count(*) AS delivery_count, count(DISTINCT message_id) AS message_count,
           count(DISTINCT message_id) FILTER (received_date - date > 1) AS late_count,
           count(DISTINCT message_id) FILTER (received_date < date) AS future_count,
           count(DISTINCT message_id) FILTER (date IS NULL) AS undated_count,
           max(received_date - date)::INTEGER AS max_delay_days
    FROM (SELECT *, {utc_day("received_at")} AS received_date FROM quote_feed) GROUP BY ALL
"""


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's upload sessions and the inactivity gap before each one."""
    job = UploadSessions(spark, new_job_folder(spark, "upload-sessions"))
    return job.catch_up(stream_table(spark, data_dir, "quote_feed"))


STREAM_UPLOAD_SESSIONS_SQL = """
    WITH instants AS (
        SELECT location, received_at, count(DISTINCT message_id) AS messages,
               epoch_us(received_at)
               - epoch_us(lag(received_at) OVER (PARTITION BY location ORDER BY received_at)) AS pause
        FROM quote_feed WHERE location IS NOT NULL GROUP BY location, received_at),
    uploads AS (
        SELECT *, count(*) FILTER (pause > 1800 * 1e6) OVER (PARTITION BY location ORDER BY received_at) AS upload
        FROM instants)
    SELECT location, min(received_at) AS started_at, max(received_at) AS ended_at,
           sum(messages)::BIGINT AS message_count, first(pause ORDER BY received_at) // 1000000 AS silent_seconds
    FROM uploads GROUP BY location, upload
"""


def stream_search_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per term over sliding 24-hour windows and flag terms that match a commodity."""
    job = SearchTrends(
        spark,
        new_job_folder(spark, "search-trends"),
        read_table(spark, data_dir, "master_quotes"),
    )
    return job.catch_up(stream_table(spark, data_dir, "dashboard_requests"))


STREAM_SEARCH_TRENDS_SQL = """
    WITH placed AS (
        SELECT request_id, lower(commodity) AS term,
               floor(epoch(requested_at) / 21600) - unnest([0, 1, 2, 3]) AS quarter_day
        FROM dashboard_requests WHERE commodity <> '')
    SELECT to_timestamp(quarter_day * 21600) AS period_start, term, count(DISTINCT request_id) AS search_count,
           EXISTS (SELECT 1 FROM master_quotes WHERE lower(name) = term) AS found
    FROM placed GROUP BY quarter_day, term
"""
