"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed with Spark expressions only.

All bits of a key are in one 64-bit block, so a probe is one lookup and one comparison. The filter is a table of at
most `max_blocks` rows regardless of the number of keys, which makes it safe to broadcast. Exceeding its capacity
only raises the false positive rate; it never produces false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from quotemill.workspace import pin

MAX_BLOCKS = 1 << 21
# Four keys per block at five bits per key give a false positive rate of about 1 in 170.
_KEYS_PER_BLOCK = 4
_BITS_PER_KEY = 5


class BlockedBloomFilter:
    """Bloom filter over the `key` column of a materialized DataFrame."""

    def __init__(self, keys_df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS):
        self._key = key
        self._size = min(keys_df.count() // _KEYS_PER_BLOCK + 1, max_blocks)
        self._blocks = pin(
            keys_df.groupBy(self._block().alias("_block")).agg(
                bit_or(self._bits()).alias("_bits")
            )
        )

    def possible_members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, without a shuffle. The key column name must match."""
        probed = df.join(broadcast(self._blocks), self._block() == col("_block"))
        return probed.filter(self._bits().bitwiseAND(bitwise_not("_bits")) == 0).drop(
            "_block", "_bits"
        )

    def _block(self) -> Column:
        return shiftrightunsigned(xxhash64(self._key), 6 * _BITS_PER_KEY) % self._size

    def _bits(self) -> Column:
        positions = [
            shiftright(xxhash64(self._key), 6 * i).bitwiseAND(63)
            for i in range(_BITS_PER_KEY)
        ]
        masks = [
            call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
            for position in positions
        ]
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
