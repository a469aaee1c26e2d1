"""Weighted source interleaving using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. For a source with share w,
block j (zero-based) is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot in the stream
is assigned the released block with the earliest deadline. After any t slots, each source's block count differs
from w * t by less than one.

With integer weights the schedule is periodic, and its period is the sum of the weights. One period is precomputed,
and every block's slot is derived from it arithmetically.
"""

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    xxhash64,
)

from quotemill.llm.frames import join_documents, text_hash, with_cumulative_offset
from quotemill.workspace import pin

BLOCK_SIZE = 8_192
MAX_PERIOD = 1_000_000

Weights = Mapping[str | None, float | Fraction]


def compute_tempered_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    block_size: int = BLOCK_SIZE,
    parts: int = 50_000,
) -> dict[str | None, int]:
    """Compute integer weights proportional to each source's block count raised to `exponent`.

    The weights sum to approximately `parts`, and each is at least 1. An exponent of 1 preserves the corpus
    proportions, and 0 weights all sources equally.
    """
    source_sizes = pin(
        _compute_document_sizes(docs).groupBy("source").agg(F.sum("size"))
    )
    if source_sizes.count() > MAX_PERIOD - parts:
        raise ValueError(
            f"A schedule has room for {MAX_PERIOD - parts} sources; merge the small ones"
        )
    weights = {
        source: math.ceil(size / block_size) ** exponent
        for source, size in source_sizes.collect()
    }
    total_weight = math.fsum(weights.values())
    return {
        source: max(round(parts * weight / total_weight), 1)
        for source, weight in weights.items()
    }


def schedule_pfair_period(quotas: list[int]) -> list[list[int]]:
    """Return the slots assigned to each source's quota of blocks in one period, breaking ties by source order."""
    period = sum(quotas)
    slots = [[] for _ in quotas]
    waiting = [(0, source) for source in range(len(quotas))]
    released = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            deadline = -(-(len(slots[source]) + 1) * period // quotas[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(waiting, (len(slots[source]) * period // quotas[source], source))
    return slots


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    repeat: bool = True,
    seed: int = 0,
    shortfall: float = 0.0,
) -> DataFrame:
    """Interleave (doc_id, source, text) rows into one stream, returning one row per document segment in a block.

    Columns: `slot`, the block's position in the stream; source and its `target_share`; `block`, its index within
    the source; its `release` and `deadline`; the zero-based `epoch`; doc_id and text_hash; and the segment's
    `block_offset`, `doc_offset` and `length`. A document's size is its character count plus one separator, and only
    the last block of an epoch may be partial.

    With `repeat`, the stream continues until every document has appeared, and exhausted sources start a new epoch.
    Otherwise, it ends once exhausted sources account for more than the fraction `shortfall` of the total weight,
    which downsamples the rest. At 0 every share is exact, but a single tiny source ends the stream almost
    immediately. Above 0 that source's later slots stay empty, and all other sources keep their schedule.

    Null is treated as a regular source, and sources without a positive weight are excluded. The share of a weighted
    source with no documents is redistributed. A null or empty text counts as just its separator, long texts span
    blocks, and duplicate rows are scheduled separately. Other columns are ignored. Empty input returns no rows.
    """
    if block_size < 1 or any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "Weights are finite and not negative, and a block holds at least one character"
        )
    if not 0 <= shortfall < 1:
        raise ValueError("The shortfall is a share of at least 0 and less than 1")
    source_names = pa.array(
        [source for source, weight in weights.items() if weight], pa.string()
    )
    if len(source_names) > MAX_PERIOD:
        raise ValueError(
            f"A schedule has room for {MAX_PERIOD} sources; merge the small ones"
        )
    spark = docs.sparkSession
    same_source = col("source").eqNullSafe(col("name"))
    weighted_sources = broadcast(
        spark.createDataFrame(pa.table({"name": source_names}))
    )
    doc_sizes = pin(
        _compute_document_sizes(docs).join(weighted_sources, same_source, "left_semi")
    )
    source_sizes = dict(doc_sizes.groupBy("source").agg(F.sum("size")).collect())
    source_plans, schedule = _plan_stream(
        source_sizes, weights, block_size, repeat, shortfall
    )
    period = len(schedule)
    source_plans, schedule = (
        broadcast(spark.createDataFrame(table)) for table in (source_plans, schedule)
    )

    start, size, num_blocks, quota, used_blocks = map(
        col, ("start", "size", "blocks", "quota", "used")
    )
    block_in_epoch = col("own_block")
    block = col("block")
    sort_keys = [
        "source",
        xxhash64(lit(seed), "doc_id", "text_hash"),
        "doc_id",
        "text_hash",
    ]
    doc_offsets = with_cumulative_offset(doc_sizes, sort_keys, size, "start").join(
        source_plans, same_source
    )
    segments = (
        doc_offsets.withColumn("start", start - col("origin"))
        .withColumn(
            "own_block",
            explode(
                sequence(_div(start, block_size), _div(start + size - 1, block_size))
            ),
        )
        .filter(block_in_epoch < used_blocks)
        .withColumn(
            "epoch",
            explode(
                sequence(lit(0), _div(used_blocks - 1 - block_in_epoch, num_blocks))
            ),
        )
        .withColumn("block", col("epoch") * num_blocks + block_in_epoch)
        .withColumn("turn", block % quota)
        .join(schedule, ["rank", "turn"])
    )
    segment_start = greatest(start, block_in_epoch * block_size)
    segment_end = least(start + size, (block_in_epoch + 1) * block_size)
    return segments.select(
        (_div(block, quota) * period + col("slot_in_period")).alias("slot"),
        "source",
        (quota / period).alias("target_share"),
        "block",
        _div(block * period, quota).alias("release"),
        _div((block + 1) * period + quota - 1, quota).alias("deadline"),
        "epoch",
        "doc_id",
        "text_hash",
        (segment_start % block_size).alias("block_offset"),
        (segment_start - start).alias("doc_offset"),
        (segment_end - segment_start).alias("length"),
    )


def select_mixed_documents(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    repeat: bool = False,
    seed: int = 0,
    shortfall: float = 0.0,
) -> DataFrame:
    """Return the full, unmodified rows of documents that start within the `mix_sources` stream, in stream order."""
    first_segments = mix_sources(
        docs, weights, block_size, repeat, seed, shortfall
    ).filter(col("doc_offset") == 0)
    position = col("slot") * block_size + col("block_offset")
    # Duplicate rows are indistinguishable, so they all share their earliest position in each epoch.
    positions = (
        first_segments.groupBy("doc_id", "text_hash", "epoch")
        .agg(F.min(position).alias("place"))
        .drop("epoch")
    )
    return (
        join_documents(docs, positions, "inner")
        .orderBy("decision.place")
        .select("doc.*")
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    size = coalesce(length("text"), lit(0)).cast("long") + 1
    return docs.select(
        "doc_id", text_hash(), col("source").cast("string"), size.alias("size")
    )


def _to_integer_quotas(weights: list[float | Fraction]) -> list[int]:
    """Return the smallest integers exactly proportional to the weights, using each float's decimal representation."""
    shares = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(share.denominator for share in shares))
    common_divisor = math.gcd(*(int(share * scale) for share in shares))
    quotas = [int(share * scale) // common_divisor for share in shares]
    if sum(quotas) > MAX_PERIOD:
        raise ValueError(
            f"The schedule would repeat only after more than {MAX_PERIOD} slots; round the weights"
        )
    return quotas


def _plan_stream(
    source_sizes: dict,
    weights: Weights,
    block_size: int,
    repeat: bool,
    shortfall: float,
) -> tuple[pa.Table, pa.Table]:
    """Return a per-source plan with the number of blocks used, and a schedule with one row per slot in a period."""
    names = sorted(source_sizes, key=lambda name: (name is not None, name))
    sizes = np.array([source_sizes[name] for name in names], np.int64)
    quotas = np.array(_to_integer_quotas([weights[name] for name in names]), np.int64)
    num_blocks = -(-sizes // block_size)
    period = quotas.sum()
    quota_offsets = np.cumsum(quotas) - quotas
    ranks = np.repeat(np.arange(len(names)), quotas)
    slots = np.fromiter(
        chain.from_iterable(schedule_pfair_period(quotas.tolist())), np.int64
    )

    def get_slots(block_indices: np.ndarray) -> np.ndarray:
        return (
            block_indices // quotas * period
            + slots[quota_offsets + block_indices % quotas]
        )

    def count_blocks_before(slot: int) -> np.ndarray:
        full_periods, remainder = divmod(slot, max(period, 1))
        return full_periods * quotas + np.bincount(
            ranks[slots < remainder], minlength=len(names)
        )

    if repeat:
        used_blocks = count_blocks_before(max(get_slots(num_blocks - 1) + 1, default=0))
    else:
        exhausted_at = get_slots(num_blocks)
        order = np.argsort(exhausted_at)
        exceeds_shortfall = np.cumsum(quotas[order]) > shortfall * period
        used_blocks = np.minimum(
            count_blocks_before(min(exhausted_at[order][exceeds_shortfall], default=0)),
            num_blocks,
        )
    sources = {
        "name": pa.array(names, pa.string()),
        "rank": np.arange(len(names)),
        "origin": np.cumsum(sizes) - sizes,
    }
    schedule = {
        "rank": ranks,
        "turn": np.arange(period) - quota_offsets[ranks],
        "slot_in_period": slots,
    }
    return pa.table(
        sources | {"blocks": num_blocks, "quota": quotas, "used": used_blocks}
    ), pa.table(schedule)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
