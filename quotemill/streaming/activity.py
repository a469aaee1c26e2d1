"""Activity metrics for the feed and the dashboard. Redelivered rows are deduplicated no matter how late they arrive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType

from quotemill.functions.dates import utc_date
from quotemill.operators.joins import prepare_lookup
from quotemill.operators.searches import count_matches_by_search_key, extract_searches
from quotemill.operators.selection import filter_not_null, count_quotes_by_name
from quotemill.schema import build_schema
from quotemill.sources.versioned import (
    TableLayout,
    partition_by_period,
    partition_by_week,
)
from quotemill.streaming.job import RunningTotalsJob

_MICROS_PER_SECOND = 1_000_000


class FeedLateness(RunningTotalsJob):
    """Counts deliveries and distinct, late, future-dated and undated messages per UTC arrival date and location.

    A message is late if it arrives more than one day after its date.
    """

    _COUNTS = (
        "delivery_count",
        "message_count",
        "late_count",
        "future_count",
        "undated_count",
    )
    layout = TableLayout(
        build_schema(
            received_date=DateType(),
            location=StringType(),
            **dict.fromkeys(_COUNTS, LongType()),
            max_delay_days=IntegerType(),
        ),
        ["received_date", "location"],
        partition_by_period("month", "received_date"),
    )

    def events(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "message_id",
            utc_date("received_at").alias("received_date"),
            "location",
            "date",
        )

    def tally(self, batch: DataFrame) -> DataFrame:
        is_new = col("is_new")
        delay = when(is_new, datediff("received_date", "date"))
        indicators = [
            when(condition, 1).otherwise(0)
            for condition in (is_new, delay > 1, delay < 0, is_new & isnull("date"))
        ]
        return batch.select(*self.layout.key, "copies", *indicators, delay).toDF(
            *self.layout.schema.names
        )

    def totals(self) -> list[Column]:
        counts = [F.sum(column).alias(column) for column in self._COUNTS]
        return [*counts, F.max("max_delay_days").alias("max_delay_days")]

    def result(self) -> DataFrame:
        return self.table.read()


class UploadSessions(RunningTotalsJob):
    """Sessionizes each location's messages into uploads, split by gaps of more than 30 minutes.

    Messages in the same 30-minute tumbling window always share a session, so the table stores only each window's
    time range and message count. Sessions are built from these aggregates on read, which lets a late message
    merge two sessions and limits even the busiest location to 48 rows per day.
    """

    GAP_SECONDS = 30 * 60
    layout = TableLayout(
        build_schema(
            location=StringType(),
            slot=LongType(),
            started_at=TimestampType(),
            ended_at=TimestampType(),
            message_count=LongType(),
        ),
        ["location", "slot"],
        partition_by_week("started_at"),
    )

    def events(self, stream: DataFrame) -> DataFrame:
        return filter_not_null(stream, "location").select(
            "message_id", "received_at", "location"
        )

    def tally(self, batch: DataFrame) -> DataFrame:
        slot = floor(unix_seconds("received_at") / self.GAP_SECONDS)
        spans_df = batch.filter("is_new").select(
            "location", slot, "received_at", "received_at", lit(1)
        )
        return spans_df.toDF(*self.layout.schema.names)

    def totals(self) -> list[Column]:
        return [
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("message_count").alias("message_count"),
        ]

    def result(self) -> DataFrame:
        """Return one row per session, with the preceding gap in whole seconds (null for a location's first session)."""
        location_window = Window.partitionBy("location").orderBy("slot")
        gap_micros = unix_micros("started_at") - unix_micros(
            lag("ended_at").over(location_window)
        )
        session_gap_seconds = when(
            gap_micros > self.GAP_SECONDS * _MICROS_PER_SECOND,
            floor(gap_micros / _MICROS_PER_SECOND),
        )
        slots_df = self.table.read().withColumn("silence", session_gap_seconds)
        by_session = slots_df.withColumn(
            "upload", count("silence").over(location_window)
        ).groupBy("location", "upload")
        return by_session.agg(
            *self.totals(), F.max("silence").alias("silent_seconds")
        ).drop("upload")


class SearchTrends(RunningTotalsJob):
    """Counts searches per lowercase term in 24-hour windows that slide every six hours, aligned to midnight UTC."""

    layout = TableLayout(
        build_schema(
            period_start=TimestampType(), term=StringType(), search_count=LongType()
        ),
        ["period_start", "term"],
        partition_by_week("period_start"),
    )

    def __init__(self, spark: SparkSession, folder: str, master: DataFrame):
        super().__init__(spark, folder)
        self._master = master

    def events(self, stream: DataFrame) -> DataFrame:
        return extract_searches(stream).select(
            "request_id", "requested_at", "search_key"
        )

    def tally(self, batch: DataFrame) -> DataFrame:
        window = F.window("requested_at", "24 hours", "6 hours")
        return (
            batch.filter("is_new")
            .select(window["start"], "search_key", lit(1))
            .toDF(*self.layout.schema.names)
        )

    def totals(self) -> list[Column]:
        return [F.sum("search_count").alias("search_count")]

    def result(self) -> DataFrame:
        """Return the search counts, with a `found` flag for terms that have a match in the master table."""
        lookup_df = prepare_lookup(
            count_matches_by_search_key(
                count_quotes_by_name(self._master)
            ).withColumnRenamed("search_key", "term")
        )
        counts_df = self.table.read()
        return counts_df.join(lookup_df, "term", "left").select(
            *counts_df.columns, isnotnull("matched_rows").alias("found")
        )
