"""Exact Hamming-distance similarity search over fingerprints, using a distributed vantage-point tree.

The top levels of the tree are fitted to a bounded sample, and their leaves define the shards. Each fingerprint is
indexed in its home shard and sent as a query to other shards that its search radius overlaps. Each shard builds
the lower levels over its local fingerprints and streams incoming queries against them. The sample affects only
shard balance, not correctness.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, greatest, least

from quotemill.llm.arrays import (
    group_indices_by_key,
    concat_ranges,
    find_run_boundaries,
    iter_sorted_groups,
)
from quotemill.llm.frames import sample_by_hash, broadcast_model
from quotemill.llm.vantage_tree import BITS, MAX_DEPTH, VantageTree, build_level_masks
from quotemill.operators.joins import repartition_for_fanout

SHARD_ROWS = 4_000_000
_LEAF_ROWS = 128
_SAMPLE_ROWS_PER_SHARD = 64
_MAX_SAMPLE_ROWS = 2_000_000
_QUERY_BATCH_SIZE = 16_384
_COMPARISON_BATCH_SIZE = 1 << 16
_MAX_BUFFERED_PAIRS = 1 << 18

PairBatches = Iterator[np.ndarray]


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each pair of fingerprints within `max_distance` bits exactly once, as (a, b, distance).

    The input must be materialized and have distinct `fingerprint` values.
    """
    pairs = _search_shards(fingerprints, max_distance, shard_rows, _rebatch_pairs)
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    return pairs.select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        distance.alias("distance"),
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges (a, b) with the same connected components as `find_near_pairs`, at most one per fingerprint and shard."""
    return _search_shards(fingerprints, max_distance, shard_rows, _reduce_to_star_edges)


def _search_shards(
    fingerprints: DataFrame,
    max_distance: int,
    shard_rows: int,
    reduce_pairs: Callable[[PairBatches], PairBatches],
) -> DataFrame:
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must lie between 0 and {BITS // 2 - 1}")
    spark = fingerprints.sparkSession
    fingerprints = fingerprints.select("fingerprint")
    total_rows = fingerprints.count()
    top_depth = _compute_tree_depth(
        max(total_rows / shard_rows, 2 * spark.sparkContext.defaultParallelism)
    )
    masks = build_level_masks(
        max(top_depth, _compute_tree_depth(total_rows / _LEAF_ROWS))
    )
    sample_rows = min(_SAMPLE_ROWS_PER_SHARD << top_depth, _MAX_SAMPLE_ROWS)
    sample = _to_uint64(
        sample_by_hash(fingerprints, total_rows, sample_rows, "fingerprint").toArrow()[
            "fingerprint"
        ]
    )
    partitioner = broadcast_model(
        spark, _ShardPartitioner(sample, masks[:top_depth], total_rows / shard_rows)
    )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield partitioner.value.route(
                _to_uint64(batch["fingerprint"]), max_distance
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in iter_sorted_groups(batches, "shard"):
            for pairs in reduce_pairs(
                _find_shard_pairs(shard_batches, masks[top_depth:], max_distance)
            ):
                yield pa.record_batch(
                    {"a": pairs[0].view(np.int64), "b": pairs[1].view(np.int64)}
                )

    routed = fingerprints.mapInArrow(
        route_partition,
        "shard long, visiting boolean, points array<long>, bounds array<byte>",
    )
    return (
        repartition_for_fanout(routed, "shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(search_partition, "a long, b long")
    )


class _ShardPartitioner:
    """Assigns fingerprints to shards using the top tree levels. Skewed leaves are hash-partitioned into several shards."""

    def __init__(
        self, sample: np.ndarray, masks: list[np.uint64], target_shards: float
    ):
        self._tree = VantageTree(sample, masks)
        leaf_fractions = np.bincount(
            self._tree.leaf_of(sample), minlength=self._tree.leaves
        ) / max(len(sample), 1)
        self._parts = np.maximum(np.round(leaf_fractions * target_shards), 1).astype(
            np.int64
        )
        self._first = np.cumsum(self._parts) - self._parts

    def route(self, points: np.ndarray, max_distance: int) -> pa.RecordBatch:
        """Group `points` by target shard, with one row for its local points and one for queries from other shards."""
        leaves = self._tree.leaf_of(points)
        hashes = ((points * np.uint64(0x9E3779B97F4A7C15)) >> 33).view(np.int64)
        home_shards = self._first[leaves] + hashes % self._parts[leaves]
        visits = self._tree.visits(points, np.zeros(len(points), np.int8), max_distance)
        shard_counts = self._parts[visits.leaf]
        shards = concat_ranges(self._first[visits.leaf], shard_counts)
        query_indices = np.repeat(visits.query, shard_counts)
        bounds = np.repeat(visits.bound, shard_counts)
        # Distance is symmetric, so each cross-shard pair only needs a query from the lower-numbered shard.
        selected = np.flatnonzero(shards >= home_shards[query_indices])
        keys = 2 * shards + (shards > home_shards[query_indices])
        selected = selected[np.argsort(keys[selected], kind="stable")]
        offsets = find_run_boundaries(keys[selected]).astype(np.int32)
        keys = keys[selected[offsets[:-1]]]
        return pa.record_batch(
            {
                "shard": keys // 2,
                "visiting": keys % 2 == 1,
                "points": pa.ListArray.from_arrays(
                    offsets, points[query_indices[selected]].view(np.int64)
                ),
                "bounds": pa.ListArray.from_arrays(offsets, bounds[selected]),
            }
        )


def _find_shard_pairs(
    shard_batches: Iterator[pa.RecordBatch], masks: list[np.uint64], max_distance: int
) -> PairBatches:
    """Yield near pairs among a shard's local points, and between those and incoming queries, as (2, n) arrays."""

    def find_matches(queries: np.ndarray, bounds: np.ndarray) -> PairBatches:
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            chunk = slice(start, start + _QUERY_BATCH_SIZE)
            visits = tree.visits(queries[chunk], bounds[chunk], max_distance)
            for leaf, rows in group_indices_by_key(
                visits.leaf.astype(np.min_scalar_type(tree.leaves))
            ):
                if leaf in points_by_leaf:
                    yield from _compare_fingerprints(
                        queries[chunk].take(visits.query.take(rows)),
                        points_by_leaf[leaf],
                        max_distance,
                    )

    points_by_leaf = {}
    for (is_remote,), batches in iter_sorted_groups(shard_batches, "visiting"):
        if not is_remote:
            local_points = np.concatenate(
                [_to_uint64(batch["points"].flatten()) for batch in batches]
            )
            tree = VantageTree(local_points, masks)
            points_by_leaf = {
                leaf: local_points[rows]
                for leaf, rows in group_indices_by_key(tree.leaf_of(local_points))
            }
            for pairs in find_matches(
                local_points, np.zeros(len(local_points), np.int8)
            ):
                yield pairs[:, pairs[0] < pairs[1]]
        elif points_by_leaf:
            for batch in batches:
                yield from find_matches(
                    _to_uint64(batch["points"].flatten()),
                    batch["bounds"].flatten().to_numpy(),
                )


def _compare_fingerprints(
    queries: np.ndarray, candidates: np.ndarray, max_distance: int
) -> PairBatches:
    step = max(_COMPARISON_BATCH_SIZE // len(candidates), 1)
    for start in range(0, len(queries), step):
        matches = np.flatnonzero(
            np.bitwise_count(queries[start : start + step, None] ^ candidates)
            <= max_distance
        )
        if len(matches):
            yield np.stack(
                [
                    queries[start + matches // len(candidates)],
                    candidates[matches % len(candidates)],
                ]
            )


def _rebatch_pairs(found: PairBatches) -> PairBatches:
    buffer, count = [], 0
    for pairs in found:
        buffer.append(pairs)
        count += pairs.shape[1]
        if count >= _MAX_BUFFERED_PAIRS:
            yield np.concatenate(buffer, axis=1)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer, axis=1)


def _reduce_to_star_edges(found: PairBatches) -> PairBatches:
    """Incrementally reduce pairs to one edge between each point and the minimum of its connected component."""
    star_edges = np.empty((2, 0), np.uint64)
    for pairs in _rebatch_pairs(found):
        points, edges = np.unique(
            np.concatenate([star_edges, pairs], axis=1), return_inverse=True
        )
        edges = edges.reshape(2, -1)
        roots = np.arange(len(points))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        star_edges = np.stack([points[roots], points])[
            :, roots != np.arange(len(points))
        ]
    yield star_edges


def _compute_tree_depth(num_leaves: float) -> int:
    return min(math.ceil(math.log2(max(num_leaves, 2))), MAX_DEPTH)


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
