"""Plain Parquet tables. In a data folder, each input table is a file or dataset named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quotemill.schema import TABLE_SCHEMAS
from quotemill.settings import BATCH_BYTES


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table in a data folder as a stream."""
    # The file stream source rejects a single file path, but accepts a glob that matches a file or a folder.
    return stream_files(spark, f"{data_dir}/{{{table}.parquet}}", table)


def stream_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream Parquet files with the table's schema as they arrive, in micro-batches of bounded size."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", BATCH_BYTES.get(spark)
    )
    # By default, Spark skips files that are more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def save_table(df: DataFrame, path: str, **parquet_options) -> DataFrame:
    """Overwrite the Parquet dataset at `path` and return a DataFrame that reads it back."""
    df.write.options(**parquet_options).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
