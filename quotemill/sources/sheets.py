"""Readers for folders of CSV price sheets. Malformed values become null and never fail a read.

Tasks read file splits as text blocks. Lines and fields are then parsed with the same expressions as for
archives, so a sheet yields the same rows from either source. `options` are passed to `SheetOptions`.
"""

import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence, when
from pyspark.sql.types import LongType, StringType

from quotemill.functions.fields import SheetOptions
from quotemill.operators.joins import repartition_for_fanout
from quotemill.operators.parsing import quotes_by_position
from quotemill.schema import build_schema
from quotemill.settings import BATCH_BYTES, SPLIT_BYTES
from quotemill.sources import files
from quotemill.sources.blocks import block_lines, flat_map_rows, text_blocks
from quotemill.sources.folders import Folder

CSV_FILES = "*.[cC][sS][vV]"

_SPLIT_SCHEMA = build_schema(path=StringType(), start=LongType(), end=LongType())
_BLOCK_SCHEMA = build_schema(
    path=StringType(), start=LongType(), first_line=LongType(), text=StringType()
)


def read_sheets(
    spark: SparkSession, folder: str, pattern: str = CSV_FILES, **options
) -> DataFrame:
    """Read quotes from all sheets under a folder, adding each file's relative path as `source_file`.

    Only the first line of each file is treated as a header. Fields are mapped by position, ignoring header names.
    """
    return _read_quotes_from_splits(
        _pieces(spark, folder, pattern), folder, SheetOptions(**options)
    )


def read_sheet_lines(
    spark: SparkSession, folder: str, pattern: str = CSV_FILES, encoding: str = "UTF-8"
) -> DataFrame:
    """Read all lines of the sheets under a folder as (file_id, line_no, line_text); `file_id` is the relative path.

    For files with multiple splits, tasks first count the lines per split, so the running total sorts only those counts.
    """
    splits_df = _pieces(spark, folder, pattern)
    non_final_blocks_df = _blocks(
        splits_df.filter(col("end") < col("size")).withColumn("first_line", lit(1)),
        folder,
        encoding,
    )
    line_counts_df = block_lines(non_final_blocks_df).groupBy("path", "start").count()
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    numbered_df = splits_df.join(line_counts_df, ["path", "start"], "left").withColumn(
        "first_line", first_line
    )
    return block_lines(_blocks(numbered_df, folder, encoding)).selectExpr(
        "path AS file_id", "line_no", "line_text"
    )


def stream_sheets(
    spark: SparkSession,
    folder: str,
    manifest_path: str,
    pattern: str = CSV_FILES,
    **options,
) -> DataFrame:
    """Stream quotes like `read_sheets`, driven by the manifest of discovered sheets at `manifest_path`.

    Existing sheets are registered immediately. Call `register_new_sheets` to add later ones to a running stream.
    """
    register_new_sheets(spark, folder, manifest_path, pattern)
    splits_df = (
        spark.readStream.schema(_SPLIT_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(manifest_path)
    )
    return _read_quotes_from_splits(splits_df, folder, SheetOptions(**options))


def register_new_sheets(
    spark: SparkSession, folder: str, manifest_path: str, pattern: str = CSV_FILES
) -> None:
    """Append new sheets to the Parquet manifest, one file per future micro-batch. Sheets must be created atomically."""
    files.make_folder(spark, manifest_path)
    new_splits_df = _pieces(spark, folder, pattern).join(
        spark.read.schema(_SPLIT_SCHEMA).parquet(manifest_path),
        ["path", "start"],
        "anti",
    )
    if total_bytes := new_splits_df.agg(F.sum(col("end") - col("start"))).first()[0]:
        new_splits_df.select(*_SPLIT_SCHEMA.names).repartition(
            -(-total_bytes // BATCH_BYTES.get(spark))
        ).write.mode("append").parquet(manifest_path)


def _pieces(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    split_bytes = SPLIT_BYTES.get(spark)
    file_size = col("size")
    sheets_df = Folder(spark, folder).listing(spark, pattern).filter(file_size > 0)
    splits_df = sheets_df.withColumn(
        "start", explode(sequence(lit(0), file_size - 1, lit(split_bytes)))
    )
    return splits_df.withColumn("end", least(col("start") + split_bytes, file_size))


def _read_quotes_from_splits(
    splits_df: DataFrame, folder: str, options: SheetOptions
) -> DataFrame:
    # Line numbers are only used to identify the header, so they do not need to be exact.
    splits_df = splits_df.withColumn(
        "first_line", when(col("start") == 0, 1).otherwise(2)
    )
    lines_df = block_lines(
        _blocks(splits_df, folder, options.encoding)
    ).withColumnRenamed("path", "source_file")
    return quotes_by_position(lines_df, "source_file", options=options)


def _blocks(splits_df: DataFrame, folder: str, encoding: str) -> DataFrame:
    """Read the lines that start within each split as text blocks."""
    if not "a\n".encode(encoding).endswith(b"a\n"):
        raise ValueError(f"Files in {encoding} cannot be split at their line ends")
    sheet_folder = Folder(splits_df.sparkSession, folder)

    def read_split(path: str, start: int, end: int, first_line: int) -> Iterator[dict]:
        with io.BufferedReader(sheet_folder.open(path)) as stream:
            if start:
                stream.seek(start - 1)
                stream.readline()
            for block in text_blocks(stream, end - stream.tell(), first_line, encoding):
                yield {"path": path, "start": start} | block

    return flat_map_rows(
        repartition_for_fanout(splits_df.select(*_SPLIT_SCHEMA.names, "first_line")),
        read_split,
        _BLOCK_SCHEMA,
    )
