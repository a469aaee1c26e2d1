"""Commodity baskets defined by user-supplied keyword lists."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exp,
    explode,
    lit,
    log,
    lower,
    sequence,
    sort_array,
)

from quotemill.functions.dates import month_index, month_start
from quotemill.operators.joins import (
    broadcast_if_small,
    prepare_lookup,
    estimate_broadcast_bytes,
)
from quotemill.operators.selection import (
    get_commodity_names,
    filter_not_null,
    filter_latest_year,
    filter_by_keywords,
    count_quotes_by_name,
    filter_valid_prices,
    with_calendar_columns,
)
from quotemill.schema import COMMON_PRODUCE, QUOTE_COLUMNS, SERIES_KEY
from quotemill.workspace import pin


def normalize_keywords(keywords: DataFrame) -> DataFrame:
    """Return distinct (basket, lower-case keyword) pairs, dropping nulls and empty keywords."""
    valid_keywords = filter_not_null(keywords, "basket").filter(col("keyword") != "")
    return valid_keywords.select("basket", lower("keyword").alias("keyword")).distinct()


def match_basket_members(names: DataFrame, keywords: DataFrame) -> DataFrame:
    """Match each row of distinct `names` to every basket with a keyword that is a substring of the name.

    Matching is literal and case-insensitive; `keyword_count` is the number of matching keywords. Each name is
    exploded into substrings of every keyword length, which turns the search into an equi-join whose
    cost scales with names plus keywords rather than with their product.
    """
    normalized_keywords = pin(normalize_keywords(keywords))
    keyword_lengths = normalized_keywords.agg(collect_set(F.length("keyword"))).scalar()
    length, text = col("length"), col("text")
    substrings = (
        names.withColumns({"text": lower("name"), "lengths": keyword_lengths})
        .withColumn("length", explode("lengths"))
        .filter(length <= F.length(text))
        .withColumn("start", explode(sequence(lit(1), F.length(text) - length + 1)))
        .select(*names.columns, text.substr(col("start"), length).alias("keyword"))
    )
    matches = substrings.join(
        broadcast_if_small(normalized_keywords), "keyword"
    ).groupBy("basket", *names.columns)
    return matches.agg(count_distinct("keyword").cast("int").alias("keyword_count"))


def assign_rows_to_baskets(df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each row once for every `basket` that its name belongs to."""
    members = match_basket_members(get_commodity_names(df), keywords).select(
        "basket", "name"
    )
    return df.join(prepare_lookup(members), "name")


def build_keyword_baskets(quotes: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the names in each basket with their matching keyword counts and quote counts."""
    members = match_basket_members(count_quotes_by_name(quotes), keywords)
    return members.select("basket", "name", "keyword_count", "quote_count")


def _summary_aggregates() -> list[Column]:
    """Build aggregates over a basket's distinct names. `collect_list` is needed because the output lists every name."""
    commodities = array_join(sort_array(collect_list("name")), ", ")
    return [
        count("name").cast("int").alias("name_count"),
        commodities.alias("commodities"),
    ]


def get_basket_availability(
    quotes: DataFrame, keywords: Iterable[str] = COMMON_PRODUCE
) -> DataFrame:
    """Return the quote count and latest date for each name that matches a single keyword list."""
    name_stats = quotes.groupBy("name").agg(
        count("*").alias("quote_count"), F.max("date").alias("last_date")
    )
    return filter_by_keywords(pin(name_stats), keywords)


def summarise_basket(
    quotes: DataFrame,
    keywords: Iterable[str] = COMMON_PRODUCE,
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row with the count and comma-separated list of names that match a single keyword list.

    A single task collects the names, so their size is checked first. Exceeding `max_bytes` raises `ValueError`
    rather than truncating the list.
    """
    names = filter_by_keywords(pin(get_commodity_names(quotes)), keywords)
    if (size_bytes := estimate_broadcast_bytes(names)) > max_bytes:
        raise ValueError(
            f"The basket's names take {size_bytes} bytes, too many for one text; use narrower keywords"
        )
    return names.agg(*_summary_aggregates())


def summarise_baskets(quotes: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per basket with its available commodities as a comma-separated string, empty if none match."""
    members = match_basket_members(get_commodity_names(quotes), keywords).select(
        "basket", "name"
    )
    all_baskets = members.unionByName(
        normalize_keywords(keywords).select("basket"), allowMissingColumns=True
    )
    return all_baskets.groupBy("basket").agg(*_summary_aggregates())


def get_latest_year_basket_quotes(quotes: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each basket's quotes from the latest year in the whole table, with calendar columns."""
    return with_calendar_columns(
        assign_rows_to_baskets(filter_latest_year(quotes, quotes), keywords).select(
            "basket", *QUOTE_COLUMNS
        )
    )


def compute_basket_price_index(quotes: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per basket and month, starting at 100.

    A month's `link` is the geometric mean of the price ratios of series priced in both that month and the
    previous one, or 1 if there are none. Products that enter or leave therefore do not affect the index.
    """
    # A series may be quoted under several names, and a basket may include only some of them.
    by_name = filter_valid_prices(quotes, "name", "location").groupBy(
        "name", *SERIES_KEY, month_start()
    )
    totals = by_name.agg(F.sum("average").alias("total"), count("*").alias("quotes"))
    members = match_basket_members(get_commodity_names(quotes), keywords).select(
        "basket", "name"
    )
    partition_keys = ("basket", *SERIES_KEY)
    monthly = (
        totals.join(prepare_lookup(members), "name")
        .repartition(*partition_keys)
        .groupBy(*partition_keys, "month_start")
        .agg((F.sum("total") / F.sum("quotes")).alias("price"))
    )
    previous_month_window = (
        Window.partitionBy(*partition_keys).orderBy(month_index()).rangeBetween(-1, -1)
    )
    changes = monthly.withColumn(
        "change", log(col("price") / F.max("price").over(previous_month_window))
    )
    links = changes.groupBy("basket", "month_start").agg(
        count("change").alias("matched_series"),
        coalesce(avg("change"), lit(0.0)).alias("log_link"),
    )
    log_index = F.sum("log_link").over(
        Window.partitionBy("basket").orderBy("month_start")
    )
    return links.withColumns(
        {"link": exp("log_link"), "price_index": 100 * exp(log_index)}
    ).drop("log_link")
