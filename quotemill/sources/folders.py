"""List all files in an input folder and open them from Spark tasks.

Spark's built-in file readers skip names that start with '_' or '.', and local non-ASCII names unless Java
runs under a UTF-8 locale. Sheets and archives can have such names, so they are accessed through Arrow's file
systems: local, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from quotemill.sources import files

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us", "UTC")}
)


class Folder:
    """A folder handle that can be used on executors. File paths are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        # Arrow uses the s3 scheme in place of Hadoop's s3a and s3n.
        self.uri = re.sub(r"^s3[an]:", "s3:", files.get_qualified_uri(spark, path))

    def listing(self, spark: SparkSession, pattern: str) -> DataFrame:
        """Recursively list files whose names match `pattern`, as (path, size, modified).

        If a path cannot be listed, raises an error that names it.
        """
        fs, root = FileSystem.from_uri(self.uri)
        matching_files = [
            {
                "path": entry.path.removeprefix(root).lstrip("/"),
                "size": entry.size,
                "modified": entry.mtime,
            }
            for entry in fs.get_file_info(FileSelector(root, recursive=True))
            if entry.type == FileType.File and fnmatchcase(entry.base_name, pattern)
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(matching_files, _LISTING_SCHEMA)
        )

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        fs, root = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{root}/{path}")

    def create(self, path: str) -> pa.NativeFile:
        """Open an output stream that creates or overwrites a file, creating parent folders as needed."""
        fs, root = FileSystem.from_uri(self.uri)
        fs.create_dir(f"{root}/{path}".rpartition("/")[0])
        return fs.open_output_stream(
            f"{root}/{path}", compression=None, buffer_size=1 << 16
        )
