"""Fuzzy string matching within one or two edits, using equi-joins on the unchanged substrings."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    min_by,
    right,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from quotemill.functions.dates import calendar_year
from quotemill.functions.text import normalize_text, normalized_unit
from quotemill.operators.graph import with_component_aggregates
from quotemill.operators.joins import repartition_for_fanout, prepare_lookup
from quotemill.operators.selection import count_quotes_by_name, filter_valid_prices
from quotemill.workspace import pin

MAX_EDITS = 2

# Shorter names that differ by one letter, such as Pear and Peas, are usually different commodities.
MIN_TYPO_LENGTH = 5

_MAX_PIECES = 16

# A bucket is oversized if it would produce more than this many candidate pairs per string.
_PAIRS_PER_TEXT = 4


def fuzzy_join(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Join rows whose `term_form` and `word` are at most two edits apart, adding the Levenshtein `distance`."""
    pairs = generate_candidate_pairs(terms, words).distinct()
    # Spark stops early and returns -1 when the distance exceeds the threshold.
    return pairs.withColumn(
        "distance", levenshtein("term_form", "word", MAX_EDITS)
    ).filter("distance >= 0")


def generate_candidate_pairs(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Generate a superset of the (`term_form`, `word`) pairs within two edits, possibly with duplicates.

    Each term is split into characters, or into sixteen segments if it is long. Two edits affect at most two
    segments, so a matching word equals the term outside some pair of segments, each of which may change length.
    Strings are bucketed by that unchanged remainder. If a long common substring makes a bucket oversized, its two
    differing segments are split again, down to single characters if needed. No match is missed at any length.
    """
    deltas = range(-MAX_EDITS, MAX_EDITS + 1)
    length_deltas = [
        [first, second]
        for first in deltas
        for second in deltas
        if abs(first) + abs(second) <= MAX_EDITS
    ]
    initial_columns = {"bucket": lit(0), "part_length": lit(None).cast("int")}
    term_parts = terms.withColumns(initial_columns | {"part": col("term_form")})
    word_parts = words.withColumns(initial_columns | {"part": col("word")})
    candidate_dfs = []
    while True:
        term_parts = pin(_refine_buckets(term_parts, [[0, 0]]))
        term_counts = prepare_lookup(
            term_parts.groupBy("bucket").agg(count("*").alias("terms"))
        )
        word_parts = pin(
            _refine_buckets(word_parts, length_deltas)
            .join(term_counts, "bucket")
            .distinct()
        )
        bucket_sizes = (
            word_parts.filter(col("part_length") > MAX_EDITS)
            .groupBy("bucket", "terms")
            .count()
        )
        oversized_buckets = prepare_lookup(
            bucket_sizes.filter(
                f"terms * count > {_PAIRS_PER_TEXT} * (terms + count)"
            ).select("bucket")
        )
        joinable_terms = term_parts.join(oversized_buckets, "bucket", "anti").select(
            "bucket", *terms.columns
        )
        candidate_dfs.append(
            prepare_lookup(joinable_terms)
            .join(word_parts.select("bucket", *words.columns), "bucket")
            .drop("bucket")
        )
        if oversized_buckets.isEmpty():
            return reduce(lambda acc, df: acc.union(df), candidate_dfs)
        term_parts = term_parts.join(oversized_buckets, "bucket", "semi")
        word_parts = word_parts.drop("terms").join(oversized_buckets, "bucket", "semi")


def _refine_buckets(df: DataFrame, length_deltas: list[list[int]]) -> DataFrame:
    """Emit a row per segment pair and length change, keeping the pair in `part` and hashing the rest into `bucket`.

    `part_length` is the length of `part` on the term side of the bucket.
    """
    text, first, second, term_length = (
        col(name) for name in ("part", "first", "second", "term_length")
    )
    first_delta = col("growth")[0]
    second_delta = col("growth")[1]
    num_segments = greatest(lit(MAX_EDITS), least(term_length, lit(_MAX_PIECES)))

    def get_offset(segment_index: Column) -> Column:
        return floor(segment_index * term_length.cast("long") / num_segments).cast(
            "int"
        )

    def slice_text(start: Column, end: Column) -> Column:
        return text.substr(start + 1, end - start)

    prefix = left(text, get_offset(first))
    suffix = right(text, term_length - get_offset(second + 1))
    middle = slice_text(
        get_offset(first + 1) + first_delta, get_offset(second) + first_delta
    )
    first_segment = slice_text(get_offset(first), get_offset(first + 1) + first_delta)
    second_segment = slice_text(
        get_offset(second) + first_delta,
        get_offset(second + 1) + first_delta + second_delta,
    )
    refined_columns = {
        "bucket": xxhash64(
            "bucket", term_length, first, second, prefix, middle, suffix
        ),
        "part": concat(first_segment, second_segment),
        "part_length": get_offset(first + 1)
        - get_offset(first)
        + get_offset(second + 1)
        - get_offset(second),
    }
    return (
        repartition_for_fanout(df)
        .withColumn("growth", explode(lit(length_deltas)))
        .withColumn("term_length", length(text) - first_delta - second_delta)
        .filter(coalesce(term_length == col("part_length"), term_length >= 0))
        .withColumn("first", explode(sequence(lit(0), num_segments - 2)))
        .withColumn("second", explode(sequence(first + 1, num_segments - 1)))
        .withColumns(refined_columns)
        .select(*df.columns)
    )


def group_name_variants(quotes: DataFrame) -> DataFrame:
    """Group the spelling variants of each commodity, using the most quoted one as the `canonical_name`.

    Names are linked if, ignoring case and surrounding spaces, they are equal or are one edit apart and at least
    five characters long. Each group is a connected component of the resulting graph.
    """
    name_counts = pin(count_quotes_by_name(quotes))
    canonical = min_by("name", struct(-col("quote_count"), "name"))
    return with_component_aggregates(
        name_counts,
        _build_spelling_edges(name_counts),
        canonical.alias("canonical_name"),
    )


def compute_unified_yearly_trends(quotes: DataFrame) -> DataFrame:
    """Compute the yearly mean of valid prices per canonical name and unit, with the number of merged `spellings`."""
    by_spelling = filter_valid_prices(quotes, "name").groupBy(
        calendar_year(), "name", normalized_unit()
    )
    totals = by_spelling.agg(
        count("*").alias("quotes"), F.sum("average").alias("total")
    )
    canonical_names = prepare_lookup(
        group_name_variants(quotes).select("name", "canonical_name")
    )
    by_commodity = totals.join(canonical_names, "name").groupBy(
        "year", "canonical_name", "unit"
    )
    return by_commodity.agg(
        count("*").cast("int").alias("spellings"),
        F.sum("quotes").alias("quote_count"),
        (F.sum("total") / F.sum("quotes")).alias("average"),
    )


def _build_spelling_edges(names: DataFrame) -> DataFrame:
    """Build enough edges to connect names that are at most one edit apart, without enumerating all pairs.

    Each name is expanded into patterns with one wildcard, either replacing a character or inserted. Names that
    share a pattern are all within one edit of each other, so an edge from each to the minimum name is sufficient.
    """
    normalized = col("form")
    offset = col("at")
    width = col("width")
    with_wildcard = concat(
        offset,
        lit(":"),
        left(normalized, offset),
        substr(normalized, offset + width + 1),
    )
    pattern = when(length(normalized) >= MIN_TYPO_LENGTH, with_wildcard).otherwise(
        concat(lit("="), normalized)
    )
    name_patterns = (
        repartition_for_fanout(names)
        .withColumn("form", normalize_text("name"))
        .withColumn("width", explode(lit([0, 1])))
        .withColumn("at", explode(sequence(lit(0), length(normalized) - width)))
        .select("name", unhex(sha2(pattern, 256)).alias("pattern"))
    )
    name_bounds = name_patterns.groupBy("pattern").agg(
        F.min("name").alias("b"), F.max("name").alias("last")
    )
    representatives = prepare_lookup(
        name_bounds.filter(col("b") != col("last")).drop("last")
    )
    return name_patterns.join(representatives, "pattern").select(
        col("name").alias("a"), "b"
    )
