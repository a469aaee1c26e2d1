"""Detect benchmark passages in training text using spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002).

A seed is the hash of the tokens at a mask's 1 positions. Tokens at its 0 positions are ignored, so a substitution
changes only some of the surrounding seeds. Benchmark and training seeds are joined, and each candidate match is
verified against its context tokens. Everything runs as Spark expressions, in one pass over the corpus.
"""

import logging
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    explode,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    when,
    xxhash64,
)

from quotemill.llm.bloom import BlockedBloomFilter
from quotemill.llm.frames import join_documents, text_hash
from quotemill.operators.joins import broadcast_if_small
from quotemill.workspace import pin

log = logging.getLogger(__name__)

# Han characters are written without spaces, so each is a separate token.
_HAN_RANGES = r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{20000}-\x{323AF}"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_HAN_RANGES}]]+|[{_HAN_RANGES}]"


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: `window` consecutive tokens with at most `substitutions` mismatches.

    A shorter benchmark item must appear in full, with proportionally fewer substitutions. Items shorter than the masks
    are too common to indicate contamination and are ignored. Masks that could miss an overlap raise ValueError.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")

    def __post_init__(self):
        if any(len(mask) != self.span or set(mask) - {"0", "1"} for mask in self.masks):
            raise ValueError("Masks are strings of 0 and 1, all of one length")
        if not self.span <= self.window <= 32:
            raise ValueError(
                "The window is at least as long as the masks, and at most 32 tokens"
            )
        for length in range(self.span, self.window + 1):
            for mismatches in map(
                set, combinations(range(length), self.allowed(length))
            ):
                seeds = (
                    [start + i for i in offsets]
                    for offsets in self.ones
                    for start in range(length - self.span + 1)
                )
                if not any(map(mismatches.isdisjoint, seeds)):
                    raise ValueError(
                        f"The masks miss {length} tokens that differ at {sorted(mismatches)}"
                    )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def ones(self) -> list[list[int]]:
        """The token offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def margin(self) -> int:
        """The maximum number of tokens a window can extend past its seed on either side."""
        return self.window - self.span

    def allowed(self, length: int) -> int:
        """Return the maximum substitutions for an overlap of `length` tokens, which is zero at the mask length."""
        return (
            self.substitutions * (length - self.span) // self.margin
            if length < self.window
            else self.substitutions
        )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping pair of document (doc_id, text) and benchmark item (item_id, text).

    Columns: doc_id, text_hash, item_id; `first_token` and `last_token`, the zero-based bounds of the document's
    overlapping windows; and `substitutions`, the minimum across those windows. Tokens are sequences of letters and
    digits, or single Han characters, and matching ignores case, punctuation and spacing. Null and empty texts never
    match, null ids are reported like any other, and duplicate rows are reported once. If either table is empty, so is
    the result. Long texts are searched in full, and other columns are ignored.
    """
    if num_short_items := benchmark.filter(
        size(_tokenize_text()).between(1, rule.span - 1)
    ).count():
        log.warning(
            "%d test items have fewer than %d tokens; only shorter masks can find them",
            num_short_items,
            rule.span,
        )
    item_seeds = _generate_seeds(benchmark.select("item_id", "text").distinct(), rule)
    length = least(size("tokens"), lit(rule.window))
    seed_index = pin(
        item_seeds.select(
            "item_id",
            "seed",
            length.alias("length"),
            _context_tokens(rule).alias("expected"),
        ).distinct()
    )

    # Apply the Bloom filter before adding context, to limit the shuffle if the benchmark is too large to broadcast.
    doc_seeds = _generate_seeds(docs.select("doc_id", text_hash(), "text"), rule)
    filtered_seeds = BlockedBloomFilter(seed_index, "seed").possible_members(doc_seeds)
    candidates = filtered_seeds.select(
        "doc_id", "text_hash", "seed", "place", _context_tokens(rule).alias("found")
    )
    return (
        _verify_candidate_windows(
            candidates.join(broadcast_if_small(seed_index), "seed"), rule
        )
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            F.min("first_token").alias("first_token"),
            F.max(col("first_token") + col("length") - 1).alias("last_token"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows that overlap no benchmark item, unchanged. Rows with null or empty text are kept."""
    # Use a constant id so a template shared by thousands of items is verified once per seed match, not once per item.
    benchmark_texts = benchmark.select(lit(0).alias("item_id"), "text")
    return join_documents(
        docs,
        find_benchmark_overlaps(docs, benchmark_texts, rule).select(
            "doc_id", "text_hash"
        ),
        "left_anti",
    )


def _generate_seeds(df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per text, token position (`place`) and mask, with the `seed` and the text's `tokens`."""
    # Exploding a single-element array stops the optimiser from repeating the tokenisation wherever the tokens are used.
    tokens = explode(array(_tokenize_text()))
    last_start = size("tokens") - rule.span
    seeds = [
        xxhash64(lit(mask_id), *map(_token_at_offset, offsets))
        for mask_id, offsets in enumerate(rule.ones)
    ]
    return (
        df.withColumn("tokens", tokens)
        .drop("text")
        .withColumn(
            "place", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("seed", explode(array(*seeds)))
    )


def _tokenize_text() -> Column:
    return regexp_extract_all(lower("text"), lit(_TOKEN_PATTERN), 0)


def _token_at_offset(offset: int) -> Column:
    """Return the token at `place` + `offset`, or null if out of bounds."""
    return get("tokens", col("place") + offset)


def _context_tokens(rule: OverlapRule) -> Column:
    """Return the tokens spanned by all windows that contain the seed."""
    return array(*map(_token_at_offset, range(-rule.margin, rule.window)))


def _verify_candidate_windows(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the windows around each seed match that fit within both texts and meet the substitution limit."""

    def to_bitmask(flags: list[Column]) -> Column:
        return reduce(
            add,
            (
                when(flag, 1 << bit).otherwise(0).cast("long")
                for bit, flag in enumerate(flags)
            ),
        )

    def count_in_window(bitmask_col: str) -> Column:
        shifted = call_function("shiftright", col(bitmask_col), col("start"))
        return bit_count(call_function("shiftleft", shifted, 64 - col("length")))

    token_matches = [
        get("found", index) == get("expected", index)
        for index in range(rule.margin + rule.window)
    ]
    max_substitutions = get(
        lit([rule.allowed(length) for length in range(rule.window + 1)]), "length"
    )
    return (
        candidates.withColumn(
            "outside", to_bitmask([is_match.isNull() for is_match in token_matches])
        )
        .withColumn("wrong", to_bitmask([~is_match for is_match in token_matches]))
        .withColumn("start", explode(lit(list(range(rule.margin + 1)))))
        .withColumn("substitutions", count_in_window("wrong"))
        .filter(
            (count_in_window("outside") == 0)
            & (col("substitutions") <= max_substitutions)
        )
        .withColumn("first_token", col("place") - rule.margin + col("start"))
    )
