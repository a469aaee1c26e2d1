"""A live board of the latest prices in the feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    inline,
    lead,
    max_by,
    row_number,
    struct,
)

from quotemill.operators.selection import filter_valid_prices
from quotemill.schema import (
    ARRIVAL_ORDER,
    MESSAGE_METADATA_SCHEMA,
    SERIES_KEY,
    select_quote_fields,
    build_schema,
)
from quotemill.sources.versioned import TableLayout, VersionedTable
from quotemill.streaming.job import StreamJob

_ENTRY_SCHEMA = build_schema(
    select_quote_fields("date", "average"), MESSAGE_METADATA_SCHEMA
)
_BOARD_SCHEMA = build_schema(
    select_quote_fields(*SERIES_KEY), latest=_ENTRY_SCHEMA, previous=_ENTRY_SCHEMA
)


class PriceBoard(StreamJob):
    """Tracks the most recently received price for the two latest dates of each series.

    An older date can never re-enter the top two, so those two entries are the only state needed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark,
            self.table_path,
            TableLayout(_BOARD_SCHEMA, SERIES_KEY, "'all'", _combined),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_prices(stream, *SERIES_KEY).select(
            *SERIES_KEY, *_ENTRY_SCHEMA.names
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(_get_latest_two_days(batch))

    def result(self) -> DataFrame:
        return self.table.read().select(
            *SERIES_KEY,
            "latest.date",
            "latest.average",
            "latest.message_id",
            col("previous.date").alias("previous_date"),
            col("previous.average").alias("previous_average"),
        )


def _combined(boards: DataFrame) -> DataFrame:
    return _get_latest_two_days(
        boards.select(*SERIES_KEY, inline(array_compact(array("latest", "previous"))))
    )


def _get_latest_two_days(entries_df: DataFrame) -> DataFrame:
    latest_entry = max_by(struct(*_ENTRY_SCHEMA.names), struct(*ARRIVAL_ORDER))
    daily_df = entries_df.groupBy(*SERIES_KEY, "date").agg(latest_entry.alias("latest"))
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("date"))
    ranked_df = daily_df.withColumns(
        {
            "previous": lead("latest").over(newest_first),
            "place": row_number().over(newest_first),
        }
    )
    return ranked_df.filter(col("place") == 1).select(*SERIES_KEY, "latest", "previous")
