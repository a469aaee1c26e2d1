"""Approximate maximum inner product search over a k-means tree, calibrated to a target recall.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Consecutive leaves are packed into
equal-sized shards, so a skewed leaf spans several shards. Each query traverses the tree in best-bin-first order, is
routed only to the shards holding its selected leaves, and is scored only against those leaves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    forall,
    isnull,
    lit,
    row_number,
    xxhash64,
)

from quotemill.llm.arrays import (
    group_indices_by_key,
    concat_ranges,
    find_run_boundaries,
    iter_sorted_groups,
)
from quotemill.llm.frames import sample_by_hash, broadcast_model
from quotemill.llm.kmeans_tree import KMeansTree
from quotemill.llm.top_scores import TopKAccumulator
from quotemill.operators.joins import repartition_for_fanout, prepare_lookup
from quotemill.workspace import pin

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_ROUTING_BATCH_SIZE = 128


@dataclass(frozen=True)
class VectorIndex:
    """Materialized (vec_id, embedding, leaf) rows, their k-means tree, and the row count per node."""

    rows: DataFrame
    tree: Broadcast
    sizes: np.ndarray
    dimensions: int


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall on the sampled queries."""

    leaf_visits: int
    recall: float


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the (vec_id, embedding) rows with a non-null id and a finite, non-zero vector without nulls."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def build_index(
    vectors: DataFrame,
    branching: int = 16,
    leaf_rows: int = 64,
    sample_values: int = 4_000_000,
) -> VectorIndex:
    """Index all valid vectors, fitting the tree on a sample of at most `sample_values` components in total.

    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically largest vector.
    """
    rows = pin(_deduplicate_vectors(vectors))
    row_count, dimensions = rows.agg(
        count("*"), coalesce(F.max(F.size("embedding")), lit(1))
    ).first()
    sample = sample_by_hash(
        rows, row_count, max(sample_values // dimensions, 1), "vec_id"
    ).toArrow()["embedding"]
    sample = (
        _to_padded_matrix(sample.combine_chunks(), dimensions)
        if len(sample)
        else np.zeros((1, dimensions))
    )
    tree = KMeansTree(
        sample, branching, max(leaf_rows * len(sample) / max(row_count, 1), 4)
    )
    broadcast_tree = broadcast_model(vectors.sparkSession, tree)

    @arrow_udf("long")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_tree.value.leaf_of(_to_padded_matrix(embeddings, dimensions))
        )

    rows = pin(rows.withColumn("leaf", assign_leaf("embedding")))
    return VectorIndex(
        rows, broadcast_tree, _count_rows_per_node(rows, tree), dimensions
    )


def select_top_k_candidates(index: VectorIndex, k: int) -> DataFrame:
    """Return the indexed rows that can appear in a query's top `k`. Pruning the rest does not affect results.

    Identical vectors have the same score and ties go to the smaller id. Only the first `k` rows of any duplicate
    group can therefore be returned, plus one more in case the query itself is among them.
    """
    rows = index.rows.withColumn("content", xxhash64("embedding"))
    hot_keys = prepare_lookup(
        rows.groupBy("content").count().filter(col("count") > k + 1).select("content")
    )
    # Spark applies this per-group limit within each task before the window shuffle.
    rank = row_number().over(Window.partitionBy("leaf", "embedding").orderBy("vec_id"))
    capped_rows = (
        rows.join(hot_keys, "content", "left_semi")
        .withColumn("place", rank)
        .filter(col("place") <= k + 1)
    )
    return (
        rows.join(hot_keys, "content", "left_anti")
        .unionByName(pin(capped_rows.drop("place")))
        .drop("content")
    )


def calibrate(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, trials: int = 256
) -> Calibration:
    """Find the number of leaves to probe to reach the target `recall` on a sample of up to `trials` queries.

    Ground-truth neighbours come from a brute-force scan of all indexed rows.
    """
    queries = _deduplicate_vectors(queries)
    dimensions = index.dimensions
    sample = sample_by_hash(queries, queries.count(), trials, "vec_id").toArrow()
    query_ids = sample["vec_id"].to_numpy()
    vectors = _to_padded_matrix(sample["embedding"].combine_chunks(), dimensions)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = TopKAccumulator(query_ids, vectors, k)
        for batch in batches:
            top_k.offer(
                np.arange(len(query_ids)),
                batch["vec_id"].to_numpy(),
                _to_padded_matrix(batch["embedding"], dimensions),
            )
        yield top_k.result()

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(search_brute_force, _HITS_SCHEMA), k
    )
    true_leaves = (
        index.rows.join(broadcast(ground_truth), "vec_id")
        .groupBy("query_id")
        .agg(collect_list("leaf"))
    )
    true_leaves = dict(true_leaves.collect()) if len(sample) else {}
    visits_needed = []
    for query_id, vector in zip(query_ids.tolist(), vectors):
        leaf_ranks = {
            leaf: rank
            for rank, leaf in enumerate(
                _iter_nonempty_leaves(index.tree.value, index.sizes, vector), 1
            )
        }
        visits_needed += [leaf_ranks[leaf] for leaf in true_leaves.get(query_id, [])]
    recall_by_visits = np.cumsum(np.bincount(visits_needed or [1])) / max(
        len(visits_needed), 1
    )
    leaf_visits = int(np.searchsorted(recall_by_visits, min(recall, 1)))
    return Calibration(leaf_visits, float(recall_by_visits[leaf_visits]))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    leaf_visits: int,
    shard_values: int = 8_000_000,
) -> DataFrame:
    """Return the top `k` rows from each query's first `leaf_visits` leaves, as (query_id, rank, vec_id, score).

    A query probes additional leaves until it has `k` candidates other than itself.
    Each task holds one shard of about `shard_values` components in memory and streams the queries against it.
    """
    spark = queries.sparkSession
    tree = index.tree
    dimensions = index.dimensions
    candidates = select_top_k_candidates(index, k)
    sizes = _count_rows_per_node(candidates, tree.value)
    rows_per_task = int(sizes.sum()) // (4 * spark.sparkContext.defaultParallelism)
    partitioner = broadcast_model(
        spark,
        _ShardPartitioner(
            tree.value, sizes, max(min(shard_values // dimensions, rows_per_task), 1)
        ),
    )

    @arrow_udf("long")
    def assign_shard(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(partitioner.value.home_of(leaves.to_numpy(), hashes.to_numpy()))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                chunk = batch[start : start + _ROUTING_BATCH_SIZE]
                vectors, sizes = (
                    _to_padded_matrix(chunk["embedding"], dimensions),
                    partitioner.value.sizes,
                )
                yield partitioner.value.route(
                    chunk,
                    [
                        _select_leaves_to_probe(
                            tree.value, sizes, vector, leaf_visits, k
                        )
                        for vector in vectors
                    ],
                )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in iter_sorted_groups(batches, "shard"):
            yield from _scan_shard(shard_batches, dimensions, k)

    queries = repartition_for_fanout(_deduplicate_vectors(queries))
    routed_schema = queries.withColumns(
        {"shard": lit(0).cast("long"), "leaves": lit([]).cast("array<int>")}
    ).schema
    routed_queries = queries.mapInArrow(route_queries, routed_schema)
    index_rows = candidates.withColumn(
        "shard", assign_shard("leaf", xxhash64("vec_id"))
    )
    combined = index_rows.unionByName(
        routed_queries, allowMissingColumns=True
    ).withColumn("visiting", isnull("leaf"))
    return _rank_top_k(
        repartition_for_fanout(combined, "shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(scan_partition, _HITS_SCHEMA),
        k,
    )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Find `k` approximate nearest neighbours per (vec_id, embedding) query, as (query_id, rank, vec_id, score).

    `score` is the double-precision inner product, and ties go to the smaller id. A query never matches its own id,
    and returns all other rows if there are fewer than `k`. Both inputs are filtered with `filter_valid_vectors` and
    deduplicated by id. The result is empty if either input is empty. Other columns are ignored.
    """
    index = build_index(vectors)
    return search(index, queries, k, calibrate(index, queries, k, recall).leaf_visits)


class _ShardPartitioner:
    """Partitions indexed rows into shards of about `shard_rows` rows, in depth-first leaf order."""

    def __init__(self, tree: KMeansTree, sizes: np.ndarray, shard_rows: int):
        leaves = tree.depth_first_leaves()
        self.sizes, self._shard_rows = sizes, shard_rows
        self._starts = np.zeros_like(sizes)
        self._starts[leaves] = np.cumsum(sizes[leaves]) - sizes[leaves]

    def home_of(self, leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (self._starts[leaves] + hashes % self.sizes[leaves]) // self._shard_rows

    def route(
        self, queries: pa.RecordBatch, probed_leaves: list[list[int]]
    ) -> pa.RecordBatch:
        """Replicate each query to every shard holding any of its `probed_leaves`, listing those in `leaves`."""
        leaves = np.concatenate(probed_leaves).astype(np.int32)
        first_shards = self._starts[leaves] // self._shard_rows
        shard_counts = (
            (self._starts[leaves] + self.sizes[leaves] - 1) // self._shard_rows
            - first_shards
            + 1
        )
        query_indices = np.repeat(
            np.repeat(np.arange(len(queries)), list(map(len, probed_leaves))),
            shard_counts,
        )
        keys = concat_ranges(first_shards, shard_counts) * len(queries) + query_indices
        order = np.argsort(keys)
        offsets = find_run_boundaries(keys[order]).astype(np.int32)
        shard_ids, row_indices = np.divmod(keys[order[offsets[:-1]]], len(queries))
        leaf_lists = pa.ListArray.from_arrays(
            offsets, np.repeat(leaves, shard_counts)[order]
        )
        return (
            queries.take(row_indices)
            .append_column("shard", pa.array(shard_ids))
            .append_column("leaves", leaf_lists)
        )


def _count_rows_per_node(rows: DataFrame, tree: KMeansTree) -> np.ndarray:
    """Count the rows assigned to each node. The number of nodes is bounded by the tree's training sample size."""
    sizes = np.zeros(tree.nodes, np.int64)
    for leaf, size in rows.groupBy("leaf").count().collect():
        sizes[leaf] = size
    return sizes


def _iter_nonempty_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray
) -> Iterator[int]:
    return filter(sizes.__getitem__, tree.best_bins(query))


def _select_leaves_to_probe(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray, leaf_visits: int, k: int
) -> list[int]:
    leaf_iter = _iter_nonempty_leaves(tree, sizes, query)
    selected_leaves = list(islice(leaf_iter, leaf_visits))
    while (
        sizes[selected_leaves].sum() <= k
        and (next_leaf := next(leaf_iter, None)) is not None
    ):
        selected_leaves.append(next_leaf)
    return selected_leaves


def _scan_shard(
    shard_batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    candidates_by_leaf = {}
    for (is_query,), batches in iter_sorted_groups(shard_batches, "visiting"):
        if not is_query:
            index_rows = pa.concat_batches(list(batches))
            ids, vectors = index_rows["vec_id"].to_numpy(), _to_padded_matrix(
                index_rows["embedding"], dimensions
            )
            indices_by_leaf = group_indices_by_key(index_rows["leaf"].to_numpy())
            candidates_by_leaf = {
                leaf: (ids[indices], vectors[indices])
                for leaf, indices in indices_by_leaf
            }
            continue
        for queries in batches:
            top_k = TopKAccumulator(
                queries["vec_id"].to_numpy(),
                _to_padded_matrix(queries["embedding"], dimensions),
                k,
            )
            query_indices = np.repeat(
                np.arange(len(queries)),
                pc.list_value_length(queries["leaves"]).to_numpy(),
            )
            for leaf, probe_indices in group_indices_by_key(
                queries["leaves"].flatten().to_numpy()
            ):
                if leaf in candidates_by_leaf:
                    top_k.offer(query_indices[probe_indices], *candidates_by_leaf[leaf])
            yield top_k.result()


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_padded_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with one row per vector.

    Components beyond `dimensions` are dropped: no indexed vector has them, so they cannot affect a score.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(embeddings), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]
