"""URL filtering with allowlists and blocklists of any size.

A rule is a host and a path prefix. Each URL is expanded into the few rule keys that could match it. A blocked Bloom
filter built from the rules discards nearly all of these before the shuffle. The remaining candidates go through
an exact hash join, which removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    every,
    explode,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    xxhash64,
)

from quotemill.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from quotemill.llm.frames import ascii_lower, salted_join
from quotemill.workspace import pin

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def canonicalize_url(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased `host` and the `path`. Both are empty if the URL is null or lacks '://'."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Match (page_id, url) rows against (host, path, verdict) rules and return (page_id, host, path, rule, verdict).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match takes
    precedence, then the longer host, then `BLOCK` over `ALLOW`. Unmatched and null URLs get a null `rule` and the
    `default` verdict. A null rule path is treated as empty, and rules missing a host or verdict are ignored.
    Very long URLs, duplicate pages and pages with a null id are processed normally.
    Other columns are ignored, and empty input produces no rows.
    """
    host, path = col("host"), col("path")
    keyed_rules = rules.select(
        _key(ascii_lower(host), coalesce(path, lit(""))), "verdict", "host"
    ).filter(host != "")
    keyed_rules = pin(
        keyed_rules.dropna().groupBy("key").agg(F.max("verdict").alias("verdict"))
    )
    # Safe to collect: a rule list of n bytes has fewer than sqrt(2n) distinct lengths.
    label_counts, path_lengths, all_verdicts_valid = keyed_rules.agg(
        collect_set(regexp_count("key.host", lit(r"\.")) + 1),
        collect_set(length("key.path")),
        every(col("verdict").isin(ALLOW, BLOCK)),
    ).first()
    if all_verdicts_valid is False or default not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is either '{ALLOW}' or '{BLOCK}'")

    urls = (
        pages.select("page_id", "url").withColumns(canonicalize_url("url")).drop("url")
    )
    urls = urls.withColumn("page", xxhash64("page_id"))
    candidates = (
        urls.withColumn("labels", explode(lit(label_counts).cast("array<int>")))
        .withColumn("length", explode(lit(path_lengths).cast("array<int>")))
        .filter(col("length") <= length(path))
    )
    domain = call_function("substring_index", host, lit("."), -col("labels"))
    candidates = candidates.select(
        "page", "host", "path", _key(domain, left(path, col("length")))
    )
    bloom_hits = pin(
        BlockedBloomFilter(keyed_rules, "key", max_blocks).possible_members(candidates)
    )

    rule = concat("key.host", "key.path")
    precedence = struct(length(rule), length("key.host"), rule.alias("rule"), "verdict")
    matches = salted_join(bloom_hits, keyed_rules, "key", col("page"))
    best_matches = matches.groupBy("page", "host", "path").agg(
        F.max(precedence).alias("winner")
    )
    urls_with_rules = urls.join(best_matches, ["page", "host", "path"], "left")
    verdict = coalesce("winner.verdict", lit(default))
    return urls_with_rules.select(
        "page_id", "host", "path", "winner.rule", verdict.alias("verdict")
    )


def _key(host: Column, path: Column) -> Column:
    return struct(host.alias("host"), path.alias("path")).alias("key")
