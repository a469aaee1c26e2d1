"""Streaming jobs that incrementally update the cleaned layer, the master table and the daily prices.

These jobs keep no state outside their tables, and their merges are idempotent. Each batch writes only
its own rows. Compaction rewrites whole partitions, so a job that expects millions of quotes a day should start
with `period='day'`.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.cleaning import clean_quotes, dedupe_quotes
from quotemill.plans.master import (
    merge_and_refresh,
    merge_feed,
    open_daily_prices,
    open_master,
)
from quotemill.schema import QUOTE_KEY, QUOTE_SCHEMA
from quotemill.sources.versioned import TableLayout, VersionedTable, partition_by_period
from quotemill.streaming.job import StreamJob


class CleanedLayer(StreamJob):
    """Cleans and upserts a stream of raw quotes, using the same deduplication rules as the batch job."""

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        super().__init__(spark, folder)
        layout = TableLayout(
            QUOTE_SCHEMA, QUOTE_KEY, partition_by_period(period), dedupe_quotes
        )
        self.table = VersionedTable(spark, self.table_path, layout)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(clean_quotes(batch))

    def result(self) -> DataFrame:
        return self.table.read()


class MasterUpsert(StreamJob):
    """Upserts the quote feed into a table initialized from `master`; the latest message wins."""

    def __init__(self, spark: SparkSession, folder: str, master: DataFrame):
        super().__init__(spark, folder)
        self.table = open_master(spark, self.table_path, master)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        merge_feed(self.table, batch)

    def result(self) -> DataFrame:
        """Return each quote with the ID and timestamp of the message that last wrote it (null if never updated)."""
        return self.table.read().drop("bulk_loaded")


class DailyPrices(StreamJob):
    """Maintains daily mean prices over the latest version of each feed quote, so corrections replace earlier values."""

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        super().__init__(spark, folder)
        self.table = open_daily_prices(spark, self.table_path)
        self.standing_quotes = open_master(
            spark, f"{folder}/standing_quotes", period=period
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        merge_and_refresh(self.standing_quotes, self.table, batch)

    def result(self) -> DataFrame:
        return self.table.read()
