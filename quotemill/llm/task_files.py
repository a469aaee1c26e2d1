"""Streaming binary file I/O for Spark tasks.

Each task attempt writes to unique file names and returns one row per completed file. Spark commits those rows as
the folder's manifest, so files from failed or speculative attempts are never listed or read.
"""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quotemill.sources import files
from quotemill.sources.folders import Folder

MANIFEST_FILE = "manifest.parquet"
_BUFFER_BYTES = 1 << 20


def prepare(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its URI. Raise FileExistsError if it already contains a manifest."""
    if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds the files of another run")
    files.make_folder(spark, folder)
    return Folder(spark, folder).uri


def generate_unique_filename(suffix: str) -> str:
    """Generate a file name that is unique across all tasks and attempts."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    """Open a buffered output stream to a new file."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def commit_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    """Run the file-writing tasks and commit their output rows as the folder's manifest."""
    manifest.write.parquet(f"{folder}/{MANIFEST_FILE}")
    return read_manifest(manifest.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's manifest, which has one row per committed file."""
    return spark.read.parquet(f"{folder}/{MANIFEST_FILE}")
