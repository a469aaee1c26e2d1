"""Join, union and repartitioning helpers that handle skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    first,
    lit,
    octet_length,
    pmod,
    shiftright,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from quotemill.settings import BROADCAST_BYTES, TASK_ROWS, get_shuffle_partitions
from quotemill.workspace import pin

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_BYTES_PER_HASH = _ROW_OVERHEAD_BYTES + _FIELD_BYTES
_HASH_COL = "_key_hash"
_UPDATED_COL = "_updated"

# Each Bloom filter row is a block of eight words. At this many keys per block, the false positive rate is about 0.1%.
_BLOCK_COL = "_block"
_WORD_COLS = tuple(f"_word_{i}" for i in range(8))
_KEYS_PER_BLOCK = 32
_BYTES_PER_BLOCK = _BYTES_PER_HASH + len(_WORD_COLS) * _FIELD_BYTES


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a lookup table with few rows per key for a join against a large, possibly skewed table.

    The lookup is materialised once and broadcast if it is small. Otherwise both sides are shuffled and AQE
    splits the skewed partitions. AQE only does so if no aggregation or window shares the join's partitioning,
    so the lookup is pinned. Callers must also pin the join result before grouping it by the same keys.
    """
    return broadcast_if_small(pin(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a stored or pinned DataFrame and broadcast it only if it is within the broadcast threshold.

    Always overrides Spark's own size estimate, which is far too high after an aggregation and too low after
    an `explode`.
    """
    return apply_join_hint(df, estimate_broadcast_bytes(df))


def apply_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if `size_bytes` is within the broadcast threshold, and a sort-merge join otherwise."""
    return (
        broadcast(df)
        if size_bytes <= BROADCAST_BYTES.get(df.sparkSession)
        else df.hint("merge")
    )


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` when broadcast, in bytes."""
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in df.schema),
        lit(_ROW_OVERHEAD_BYTES).cast("long"),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        content = col(field.name)
    elif isinstance(field.dataType, ArrayType | MapType | StructType):
        content = to_json(field.name)
    else:
        return lit(_FIELD_BYTES)
    return coalesce(octet_length(content), lit(0)) + _FIELD_BYTES


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out step, where Spark would choose too few partitions based on input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_for_window(df: DataFrame, *keys: str) -> DataFrame:
    """Count a stored DataFrame and repartition it for a window over `keys` if there are too few shuffle partitions."""
    num_partitions = df.count() // TASK_ROWS.get(df.sparkSession) + 1
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_partitions(df.sparkSession)
        else df
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Each join key column appears once in the result.

    A null-safe comparison makes Spark shuffle and sort even a side that is already partitioned and sorted by the
    keys, so plain equality is used for any key that is non-nullable on either side.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}

    def build_condition(key: str) -> Column:
        lhs, rhs = col(key), col(right_aliases[key])
        return (
            lhs.eqNullSafe(rhs)
            if left.schema[key].nullable and right.schema[key].nullable
            else lhs == rhs
        )

    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        [build_condition(key) for key in keys],
        how,
    )
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and rows whose key is definitely not. Matching is null-safe.

    `keys_df` must be materialised and have `num_keys` rows. `df` is never shuffled: the keys are broadcast as hashes
    or, if those exceed the broadcast threshold, as a Bloom filter capped at that size. An overloaded filter gives
    more false positives, but never false negatives.
    """
    key_hash = xxhash64(*keys)
    hashes = keys_df.select(key_hash.alias(_HASH_COL))
    if _can_broadcast_hashes(df, num_keys):
        return _split_by_match(df, broadcast(hashes), [key_hash == col(_HASH_COL)])
    num_blocks = max(
        1,
        min(
            num_keys // _KEYS_PER_BLOCK + 1,
            BROADCAST_BYTES.get(df.sparkSession) // _BYTES_PER_BLOCK,
        ),
    )

    def block_index(hash_col: Column) -> Column:
        return pmod(xxhash64(hash_col), num_blocks)

    def bit_masks(hash_col: Column) -> dict[str, Column]:
        positions = (
            shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int")
            for i in range(len(_WORD_COLS))
        )
        return {
            word: call_function("shiftleft", lit(1).cast("long"), pos)
            for word, pos in zip(_WORD_COLS, positions)
        }

    # Repartition before aggregating: the hashes are far smaller to shuffle than every task's partially filled blocks.
    partitioned = hashes.withColumn(
        _BLOCK_COL, block_index(col(_HASH_COL))
    ).repartition(_BLOCK_COL)
    bloom = partitioned.groupBy(_BLOCK_COL).agg(
        *(bit_or(mask).alias(word) for word, mask in bit_masks(col(_HASH_COL)).items())
    )
    bit_checks = [
        col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks(key_hash).items()
    ]
    return _split_by_match(
        df, broadcast(bloom), [block_index(key_hash) == col(_BLOCK_COL), *bit_checks]
    )


class KeySplit(NamedTuple):
    """The result of `split_by_keys`.

    `contested` holds the updates and the existing rows that match their keys. `cleared` holds the prefilter's false
    positives, ruled out after a shuffle. `unmoved` holds the rows that the prefilter ruled out without a shuffle.
    """

    contested: DataFrame
    cleared: DataFrame
    unmoved: DataFrame


def split_by_keys(
    df: DataFrame, updates: DataFrame, keys: Sequence[str], num_updates: int
) -> KeySplit:
    """Union `updates` with the rows of `df` that match on key or full key hash, and split off the unmatched rows.

    Matching is null-safe. `updates` must be materialised and have `num_updates` rows. Columns found only in `updates`
    are null for existing rows. Only the updates and the rows that pass `prefilter_by_keys` are shuffled, and that
    shuffle is reused when grouping `contested` by `keys`. Both tables should have few rows per key.
    """
    candidates, unmatched = prefilter_by_keys(df, updates, keys, num_updates)
    combined = updates.withColumn(_UPDATED_COL, lit(True)).unionByName(
        candidates, allowMissingColumns=True
    )
    if _can_broadcast_hashes(df, num_updates):
        return KeySplit(combined.drop(_UPDATED_COL), df.limit(0), unmatched)
    is_updated = col(_UPDATED_COL)
    # Ordering by these columns prevents column pruning, so both outputs reuse one shuffle instead of needing one each.
    scalar_cols = [
        field.name
        for field in updates.schema
        if not isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    key_window = Window.partitionBy(*keys).orderBy(
        is_updated.desc_nulls_last(), *scalar_cols
    )
    flagged = combined.withColumn(
        _UPDATED_COL, first(is_updated).over(key_window).isNotNull()
    )
    return KeySplit(
        flagged.filter(is_updated).drop(_UPDATED_COL),
        flagged.filter(~is_updated).select(*df.columns),
        unmatched,
    )


def _can_broadcast_hashes(df: DataFrame, num_keys: int) -> bool:
    return _BYTES_PER_HASH * num_keys <= BROADCAST_BYTES.get(df.sparkSession)


def _split_by_match(
    df: DataFrame, lookup: DataFrame, on: list[Column]
) -> tuple[DataFrame, DataFrame]:
    return df.join(lookup, on, "semi"), df.join(lookup, on, "anti")


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, recording each table's name in `source_col` and filling missing columns with null."""
    labelled_dfs = [
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
