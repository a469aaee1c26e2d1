"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    translate,
    xxhash64,
)

from quotemill.operators.joins import prepare_lookup
from quotemill.settings import get_shuffle_partitions
from quotemill.workspace import pin


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, which executors may not have installed.

    Each worker process deserializes it once and caches it across tasks.
    """

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def ascii_lower(text_col: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(
        text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def text_hash() -> Column:
    """Hash the text to distinguish documents with a null or duplicate `doc_id`."""
    return xxhash64("text").alias("text_hash")


def join_documents(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents (alias `doc`) to per-document decisions (alias `decision`) on `doc_id` and `text_hash`.

    Texts are shuffled only if the measured size of the decisions is too large to broadcast.
    """
    join_conditions = [
        col("doc.doc_id").eqNullSafe(col("decision.doc_id")),
        xxhash64("doc.text") == col("decision.text_hash"),
    ]
    return docs.alias("doc").join(
        prepare_lookup(decisions).alias("decision"), join_conditions, how
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Hash-join a materialized, possibly skewed `df` to a lookup table with few rows per key.

    Rows are salted by the hash of `salt_by`, and each lookup row is replicated only for the salts its key uses.
    """
    salted = df.withColumn(
        "_salt",
        pmod(xxhash64(salt_by), lit(4 * get_shuffle_partitions(df.sparkSession))),
    )
    replicated = lookup_df.join(
        salted.select(join_key, "_salt").distinct().hint("shuffle_hash"), join_key
    )
    return salted.join(replicated.hint("shuffle_hash"), [join_key, "_salt"], how).drop(
        "_salt"
    )


def with_cumulative_offset(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `amount` over all preceding rows (an exclusive prefix sum).

    Each range partition is summed in its own task. Only the per-partition totals are combined globally.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    # Range bounds come from a sample, so materialize the partitions before reading them twice.
    partitioned = pin(partitioned.withColumn("_range", spark_partition_id()))
    totals = partitioned.groupBy("_range").agg(F.sum(amount).alias("_total"))
    preceding_total = F.sum("_total").over(Window.orderBy("_range")) - col("_total")
    base_offsets = broadcast(totals.select("_range", preceding_total.alias("_base")))
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("_base") + F.sum(amount).over(cumulative_window) - amount
    return partitioned.join(base_offsets, "_range").select(
        *df.columns, offset.alias(output_col)
    )


def with_row_position(df: DataFrame) -> DataFrame:
    """Add `position`, a zero-based row number in input file order."""
    file_name = input_file_name()
    sort_key = struct(
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    keyed = pin(df.withColumn("_place", sort_key))
    return with_cumulative_offset(keyed, ["_place"], lit(1), "position").drop("_place")


def sample_by_hash(
    df: DataFrame, total_rows: int, sample_size: int, *key_cols: str
) -> DataFrame:
    """Sample at most `sample_size` of `total_rows` rows by hash, so the result is independent of partitioning."""
    uniform_hash = xxhash64(lit("sample"), *key_cols) / 2.0**64 + 0.5
    # Pre-filter so that each task does not send `sample_size` rows to the global limit.
    return (
        df.filter(uniform_hash * total_rows <= 1.1 * sample_size + 50)
        .orderBy(uniform_hash, *key_cols)
        .limit(sample_size)
    )
