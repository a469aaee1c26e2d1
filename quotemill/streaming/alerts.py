"""Alerts on spikes and drops in incoming prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    explode_outer,
    expr,
    isnull,
    last_day,
    lead,
    lit,
    make_ym_interval,
    max_by,
    sequence,
    when,
)
from pyspark.sql.types import DateType, FloatType, LongType, StringType

from quotemill.operators.joins import (
    broadcast_if_small,
    prepare_lookup,
    prefilter_by_keys,
)
from quotemill.operators.selection import filter_not_null, filter_valid_prices
from quotemill.operators.series import series_window, get_price_points
from quotemill.schema import SERIES_KEY, select_quote_fields, build_schema
from quotemill.sources import files
from quotemill.sources.versioned import TableLayout, VersionedTable, partition_by_period
from quotemill.streaming.job import StreamJob
from quotemill.workspace import pin

_MESSAGE_SCHEMA = build_schema(
    build_schema(message_id=LongType()),
    select_quote_fields(*SERIES_KEY, "date", "average"),
)
_REFERENCE_PRICE_SCHEMA = build_schema(
    reference_date=DateType(), reference_average=FloatType()
)
_ALERT_SCHEMA = build_schema(
    _MESSAGE_SCHEMA, _REFERENCE_PRICE_SCHEMA, direction=StringType()
)
_SERIES_MONTH_KEY = [*SERIES_KEY, "month"]
# Partition by year so that files are large enough without a shuffle.
_PRICES_LAYOUT = TableLayout(
    build_schema(
        select_quote_fields(*SERIES_KEY), _REFERENCE_PRICE_SCHEMA, month=StringType()
    ),
    [*SERIES_KEY, "reference_date"],
    partition_by_period("year", "reference_date"),
)
_SPANS_LAYOUT = TableLayout(
    build_schema(
        select_quote_fields(*SERIES_KEY),
        _REFERENCE_PRICE_SCHEMA,
        month_end=DateType(),
        next_date=DateType(),
        month=StringType(),
    ),
    [*SERIES_KEY, "reference_date", "month"],
    "month",
)

# A series' last price is open-ended, so it is stored in this sentinel partition instead of in every later month.
_OPEN = "open"


class PriceAlerts(StreamJob):
    """Appends one alert per message whose price deviates sharply from its series' most recent prior price in `master`.

    The reference price is either from the message's own month or the closing price of an earlier month. The first
    run copies the master table's prices and replicates each closing price into the later months it spans, so a
    batch only needs to look up its messages' months. Alerts are also partitioned by month, in a plain append-only
    Parquet table that other streams can use as a source.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        master: DataFrame,
        up_ratio: float = 1.5,
        down_ratio: float = 0.5,
    ):
        super().__init__(spark, folder)
        self._up, self._down = up_ratio, down_ratio
        self._prices = VersionedTable(spark, f"{folder}/prices", _PRICES_LAYOUT)
        self._spans = VersionedTable(spark, f"{folder}/price_spans", _SPANS_LAYOUT)
        if self._spans.version == 0:
            if not self._prices.exists:
                self._prices.create(_get_reference_prices(master))
            self._spans.replace(_build_price_spans(self._prices.read()))
        files.make_folder(spark, self.table_path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_prices(stream, *SERIES_KEY).select(*_MESSAGE_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        price = col("average").cast("double")
        reference_price = col("reference_average").cast("double")
        direction = when(price >= self._up * reference_price, "up").when(
            price <= self._down * reference_price, "down"
        )
        joined_df = batch.join(
            prepare_lookup(self._last_prices(batch)), [*SERIES_KEY, "date"]
        )
        alerts_df = filter_not_null(
            joined_df.withColumn("direction", direction), "direction"
        ).select(*_ALERT_SCHEMA.names)
        alerts_df = pin(
            alerts_df.withColumn("month", expr(partition_by_period("month")))
        )
        partition_paths = [
            f"{self.table_path}/month={row.month}"
            for row in alerts_df.select("month").distinct().collect()
        ]
        existing_df = self.spark.read.schema(_ALERT_SCHEMA).parquet(
            *(path for path in partition_paths if files.exists(self.spark, path))
        )
        # Anti-join on existing IDs to keep the write idempotent for redelivered messages and replayed batches.
        new_alerts_df = alerts_df.distinct().join(
            existing_df, "message_id", "left_anti"
        )
        new_alerts_df.hint("rebalance", "month").write.partitionBy("month").mode(
            "append"
        ).parquet(self.table_path)

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(_ALERT_SCHEMA).parquet(self.table_path).drop("month")
        )

    def _last_prices(self, batch: DataFrame) -> DataFrame:
        """Look up the most recent prior price for each distinct series and date in the batch (an as-of join)."""
        month = explode(array(expr(partition_by_period("month")), lit(_OPEN))).alias(
            "month"
        )
        lookup_keys_df = pin(
            batch.select(*SERIES_KEY, "date").distinct().select("*", month)
        )
        candidates_df = self._filed_under(
            pin(batch.select(*SERIES_KEY, month).distinct())
        )
        # A span is valid only after its closing month ends; within that month, the individual prices apply.
        valid_after = coalesce("month_end", "reference_date")
        in_range = (valid_after < col("date")) & (
            col("date") <= coalesce("next_date", "date")
        )
        matched_df = candidates_df.join(
            broadcast_if_small(lookup_keys_df), _SERIES_MONTH_KEY
        ).filter(in_range)
        return _get_latest_price(matched_df, *_SERIES_MONTH_KEY, "date").drop("month")

    def _filed_under(self, keys_df: DataFrame) -> DataFrame:
        """Prefilter spans and prices by checkpointed series-month keys, without a shuffle. May keep false positives."""
        month_counts = dict(keys_df.groupBy("month").count().collect())
        prices_df = self._prices.read({month[:4] for month in month_counts}).filter(
            col("month").isin(list(month_counts))
        )
        reference_df = self._spans.read(month_counts).unionByName(
            prices_df, allowMissingColumns=True
        )
        candidates_df, _ = prefilter_by_keys(
            reference_df, keys_df, _SERIES_MONTH_KEY, sum(month_counts.values())
        )
        return candidates_df


def _get_reference_prices(master: DataFrame) -> DataFrame:
    """Return the valid prices in `master` as reference prices, with a month column."""
    points_df = get_price_points(master).withColumn(
        "month", expr(partition_by_period("month"))
    )
    return points_df.withColumnsRenamed(
        {"date": "reference_date", "average": "reference_average"}
    )


def _get_latest_price(prices_df: DataFrame, *keys: str) -> DataFrame:
    return prices_df.groupBy(*keys).agg(
        F.max("reference_date").alias("reference_date"),
        max_by("reference_average", "reference_date").alias("reference_average"),
    )


def _build_price_spans(prices_df: DataFrame) -> DataFrame:
    """Add the series' next closing date to each monthly close, and explode to one row per later month up to that date."""
    closing_df = _get_latest_price(prices_df, *_SERIES_MONTH_KEY).withColumnRenamed(
        "reference_date", "date"
    )
    spans_df = closing_df.withColumn("next_date", lead("date").over(series_window()))
    spans_df = spans_df.withColumn("month_end", last_day("date")).withColumnRenamed(
        "date", "reference_date"
    )
    first_month = date_add("month_end", 1)
    months = sequence(first_month, "next_date", make_ym_interval(months=lit(1)))
    month = when(isnull("next_date"), _OPEN).otherwise(
        expr(partition_by_period("month"))
    )
    return spans_df.withColumn("date", explode_outer(months)).withColumn("month", month)
