"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Documents with fingerprints within a small Hamming distance are linked and grouped into connected components.
Fingerprints are deduplicated before the search, so no step enumerates all pairs within a group.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from xxhash import xxh64_intdigest

from quotemill.llm.frames import join_documents, salted_join, text_hash
from quotemill.llm.hamming_search import SHARD_ROWS, find_spanning_edges
from quotemill.operators.graph import connected_components
from quotemill.workspace import pin

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is counted.
    A text with fewer than `shingle_words` words is one shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in encoded
            ],
            pa.int64(),
        )

    return fingerprint(text)


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, component_id, is_first) for each (doc_id, text) row.

    Documents within Hamming distance `max_distance` are linked. `component_id` is the smallest id in the connected
    component, and `is_first` marks that canonical document. Null and empty texts share a fingerprint and therefore
    a component. Duplicate rows get the same result, and ties on id go to the smallest text hash. Null ids sort
    last. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprint = simhash(col("text").cast("string"), shingle_words).alias(
        "fingerprint"
    )
    doc_fingerprints = pin(docs.select("doc_id", text_hash(), fingerprint))
    doc_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    vertices = pin(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(doc_key).alias("first"))
    )

    labels = connected_components(
        find_spanning_edges(vertices, max_distance, shard_rows)
    ).toDF("fingerprint", "label")
    labelled_vertices = pin(vertices.join(labels, "fingerprint"))
    canonical_by_label = labelled_vertices.groupBy("label").agg(
        F.min("first").alias("leader")
    )
    assignments = salted_join(
        labelled_vertices, canonical_by_label, "label", col("fingerprint")
    ).select("fingerprint", "leader")
    canonical_key = coalesce("leader", "first").alias("first")
    canonical_by_fingerprint = vertices.join(assignments, "fingerprint", "left").select(
        "fingerprint", canonical_key
    )
    return salted_join(
        doc_fingerprints, canonical_by_fingerprint, "fingerprint", col("doc_id")
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first") == doc_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified copy of the canonical row of each `find_simhash_components` component."""
    components = find_simhash_components(docs, shingle_words, max_distance)
    doc_counts = components.groupBy("doc_id", "text_hash", "is_first").count()
    duplicates = pin(doc_counts.filter(~col("is_first") | (col("count") > 1)))
    deduped_docs = join_documents(
        docs, duplicates.filter("is_first"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_documents(docs, duplicates, "left_anti").union(deduped_docs)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
