"""Store a tokenized corpus in Re-Pair compressed files that support full scans and random access."""

import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from quotemill.llm import task_files
from quotemill.llm.arrays import iter_sorted_groups, iter_text_slices
from quotemill.llm.frames import salted_join, broadcast_model, with_cumulative_offset
from quotemill.llm.token_file import SHARD_TOKENS, TokenFileReader, TokenFileWriter
from quotemill.llm.tokenizing import TextEncoder
from quotemill.operators.joins import repartition_for_fanout
from quotemill.settings import get_shuffle_partitions
from quotemill.sources.folders import Folder
from quotemill.workspace import pin

_FILE_LISTING_SCHEMA = (
    "name string, part long, serial long, n_documents long, n_tokens long, n_bytes long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
# Spans are range-joined to files using buckets of 2**_STRETCH_BITS tokens.
_STRETCH_BITS = 22


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    by_words: bool = False,
    shard_tokens: int = SHARD_TOKENS,
    file_tokens: int = 1 << 26,
) -> DataFrame:
    """Tokenize `text` in ascending `doc_id` order, append `eos_id` to each document, and write the token files.

    Returns the manifest: each file's name, sizes and `start`, its global token offset.
    Null or empty text is stored as just the EOS token. Long texts span as many shards as needed.
    Null document ids sort first. Rows with duplicate ids are all stored, ordered by text hash.
    Other columns are ignored, and empty input produces no files. See `TextEncoder` for `by_words`.
    """
    spark = docs.sparkSession
    uri = task_files.prepare(spark, folder)
    encoder = broadcast_model(
        spark, TextEncoder(Path(tokenizer_file).read_text("utf-8"), by_words)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        )
        for file_index, first_slice in enumerate(slices):
            name = task_files.generate_unique_filename(".tokens")
            with task_files.create(f"{uri}/{name}") as stream:
                writer = TokenFileWriter(stream, shard_tokens)
                for rows in chain([first_slice], slices):
                    writer.add(
                        rows["doc_id"], *encoder.value.encode(rows["text"], eos_id)
                    )
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
                sizes = {
                    "n_documents": writer.n_documents,
                    "n_tokens": writer.n_tokens,
                    "n_bytes": stream.tell(),
                }
            file_info = {
                "name": name,
                "part": TaskContext.get().partitionId(),
                "serial": file_index,
            }
            yield pa.RecordBatch.from_pylist([file_info | sizes])

    # Sort before tokenizing, because sampling the range partition bounds evaluates the upstream stage twice.
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sorted_texts = texts.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    written_files = pin(sorted_texts.mapInArrow(write_partition, _FILE_LISTING_SCHEMA))
    manifest = with_cumulative_offset(
        written_files, ["part", "serial"], col("n_tokens"), "start"
    )
    return task_files.commit_manifest(manifest.drop("part", "serial"), folder)


def read_token_store(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read every stored document as (doc_id, start, n_tokens, ids_crc32), plus `ids` if `with_ids` is set.

    `start` is the document's global token offset. The checksum covers the ids as little-endian 32-bit integers.
    """
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with task_files.open_file(f"{uri}/{entry['name']}") as stream:
                reader, start = TokenFileReader(stream), entry["start"]
                for rows, ids in reader.documents():
                    yield build_batch(
                        reader.doc_ids[rows],
                        start,
                        reader.lengths[rows],
                        ids.astype("<u4", copy=False),
                    )
                    start += len(ids)

    def build_batch(
        doc_ids: pa.Array, start: int, lengths: np.ndarray, ids: np.ndarray
    ) -> pa.RecordBatch:
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        checksums = [
            zlib.crc32(ids[doc_start:doc_end])
            for doc_start, doc_end in pairwise(offsets.tolist())
        ]
        columns = {
            "doc_id": doc_ids,
            "start": start + offsets[:-1],
            "n_tokens": lengths,
            "ids_crc32": checksums,
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view("<i4")
            )
        return pa.record_batch(columns)

    manifest = task_files.read_manifest(spark, folder).select("name", "start")
    return repartition_for_fanout(manifest).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def read_token_spans(spans: DataFrame, folder: str) -> DataFrame:
    """Read each distinct (start, stop) token span by random access and return (start, stop, ids).

    Spans may cross document and file boundaries. They are clipped to the store's bounds, and empty spans are dropped.
    """
    spark = spans.sparkSession
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (name, file_offset), file_batches in iter_sorted_groups(
            batches, "name", "first"
        ):
            with task_files.open_file(f"{uri}/{name}") as stream:
                reader = TokenFileReader(stream)
                for span in (
                    batch[row : row + 1]
                    for batch in file_batches
                    for row in range(len(batch))
                ):
                    ids = reader.read(
                        span["start"][0].as_py() - file_offset,
                        span["stop"][0].as_py() - file_offset,
                    )
                    id_list = pa.ListArray.from_arrays(
                        [0, len(ids)], ids.view(np.int32)
                    )
                    yield span.select(["start", "stop", "first"]).append_column(
                        "ids", id_list
                    )

    def explode_buckets(start: Column, stop: Column) -> Column:
        return explode(
            sequence(
                shiftright(start, _STRETCH_BITS), shiftright(stop - 1, _STRETCH_BITS)
            )
        )

    start, stop, file_start, file_end = (
        col(name) for name in ("start", "stop", "first", "end")
    )
    manifest = task_files.read_manifest(spark, folder)
    files = manifest.select(
        "name", start.alias("first"), (start + col("n_tokens")).alias("end")
    )
    clipped = greatest(start, lit(0)), least(
        stop, lit(files.agg(F.max(file_end)).first()[0] or 0)
    )
    requests = (
        spans.select(start.cast("long"), stop.cast("long"))
        .dropna()
        .filter(clipped[0] < clipped[1])
        .distinct()
    )
    requests = requests.withColumn("stretch", explode_buckets(*clipped))
    files = files.withColumn("stretch", explode_buckets(file_start, file_end))
    overlaps = (
        salted_join(requests, files, "stretch", start)
        .filter((start < file_end) & (file_start < stop))
        .drop("stretch")
    )
    sorted_overlaps = repartition_for_fanout(overlaps.distinct()).sortWithinPartitions(
        "name", "start"
    )
    span_parts = sorted_overlaps.mapInArrow(
        read_partition, "start long, stop long, first long, ids array<int>"
    )
    sorted_parts = array_sort(collect_list(struct("first", "ids")))
    return span_parts.groupBy("start", "stop").agg(
        flatten(sorted_parts["ids"]).alias("ids")
    )
