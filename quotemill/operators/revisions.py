"""Track how corrections in the feed revise quotes over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, last_day, lit, struct, when

from quotemill.functions.dates import month_start, utc_date
from quotemill.functions.prices import is_finite
from quotemill.operators.cleaning import filter_labelled
from quotemill.operators.ordered import (
    split_large_groups,
    with_lead,
    with_lag,
    with_running_total,
)
from quotemill.operators.selection import filter_not_null
from quotemill.schema import ARRIVAL_ORDER, QUOTE_COLUMNS, QUOTE_KEY, QUOTE_VALUES
from quotemill.workspace import pin


def build_revision_history(feed: DataFrame) -> DataFrame:
    """Return every version of each quote with its validity period; the current version has a null `valid_to`.

    A message starts a new version only if it differs from the previous one. The number of messages per quote
    is unbounded, so hot keys are split into slices to limit skew.
    """
    key = QUOTE_KEY
    order = ARRIVAL_ORDER
    values = struct(*QUOTE_VALUES)
    messages = split_large_groups(pin(filter_labelled(feed).distinct()), key, order)
    with_previous = with_lag(messages, key, order, values, "previous")
    versions = with_previous.filter(~values.eqNullSafe(col("previous")))
    versions = with_running_total(versions, key, order, lit(1), "version")
    return with_lead(versions, key, order, "received_at", "valid_to").select(
        *QUOTE_COLUMNS,
        col("version").cast("int"),
        "message_id",
        col("received_at").alias("valid_from"),
        "valid_to",
    )


def compute_point_in_time_monthly_prices(feed: DataFrame) -> DataFrame:
    """Compute each commodity's monthly mean price as of month end (UTC) and after all corrections.

    A quote is excluded if its latest message at that point has no name or no finite average; there is no
    fallback to an earlier message.
    """
    message = struct(*ARRIVAL_ORDER, "name", "average")
    received_by_month_end = utc_date("received_at") <= last_day("date")
    by_key = filter_not_null(filter_labelled(feed), "date").groupBy(*QUOTE_KEY)
    latest = by_key.agg(
        F.max(when(received_by_month_end, message)).alias("early"),
        F.max(message).alias("final"),
    )
    stages = ("early", "final")
    quotes = latest.unpivot("date", list(stages), "stage", "message").select(
        "date", "stage", "message.*"
    )

    agg_exprs = []
    for stage in stages:
        average = when(col("stage") == stage, col("average"))
        agg_exprs += [
            count(average).alias(f"{stage}_count"),
            avg(average).alias(f"{stage}_average"),
        ]
    return (
        filter_not_null(quotes, "name")
        .filter(is_finite("average"))
        .groupBy("name", month_start())
        .agg(*agg_exprs)
    )
