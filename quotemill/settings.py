"""Size thresholds at which operators switch strategy. They affect execution only, never the result."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting and its default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join side of at most this measured size is broadcast; a larger one is shuffled.
BROADCAST_BYTES = IntSetting("spark.quotemill.broadcastBytes", 64 << 20)

# An ordered group with more rows than this is split across multiple tasks.
GROUP_ROWS = IntSetting("spark.quotemill.groupRows", 100_000)

# Target number of rows sorted per task when detecting unchanged runs.
TASK_ROWS = IntSetting("spark.quotemill.taskRows", 1_000_000)

# A new master table is partitioned by year, month or day: the coarsest with at most this many rows per partition.
PARTITION_ROWS = IntSetting("spark.quotemill.partitionRows", 20_000_000)

# A versioned table that has this many deltas is compacted before its next merge.
MAX_DELTAS = IntSetting("spark.quotemill.maxDeltas", 16)

# The initial load of a versioned table skips the shuffle if its files would average at least this many rows.
FILE_ROWS = IntSetting("spark.quotemill.fileRows", 100_000)

# Compaction merges files under this size and copies the rows of larger files without a shuffle.
SMALL_FILE_BYTES = IntSetting("spark.quotemill.smallFileBytes", 512 << 10)

# Input split size for reading price sheets.
SPLIT_BYTES = IntSetting("spark.quotemill.pieceBytes", 8 << 20)

# Approximate input size per micro-batch when a stream processes a backlog.
BATCH_BYTES = IntSetting("spark.quotemill.batchBytes", 16 << 30)

# The correlation matrix is computed in square tiles of about this many commodities per side.
TILE_NAMES = IntSetting("spark.quotemill.tileNames", 256)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
