"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993), built and searched one level at a time.

Each node partitions its fingerprints by whether they lie within a Hamming radius of one member, the vantage point.
By the triangle inequality, a query at distance d differs by at least |d - radius| bits from every point in the
opposite subtree, which is pruned if this lower bound exceeds the query's maximum distance.

Distances between unrelated fingerprints concentrate around 32, so a single bound prunes little. Each level
therefore measures distance on its own disjoint subset of bits. Bounds on disjoint bits are additive along a path,
so a query with maximum distance k crosses at most k boundaries, regardless of tree depth.
"""

from typing import NamedTuple

import numpy as np

BITS = 64
MAX_DEPTH = 32
_VANTAGE_TRIALS = 4


class LeafVisits(NamedTuple):
    """Candidate (query, leaf) pairs, each with a lower bound on the distance to any match in the leaf."""

    query: np.ndarray
    leaf: np.ndarray
    bound: np.ndarray


def build_level_masks(depth: int) -> list[np.uint64]:
    """Return disjoint bit masks, one per tree level."""
    return [
        np.uint64(sum(1 << bit for bit in range(level, BITS, depth)))
        for level in range(depth)
    ]


class VantageTree:
    """A complete binary tree with one level per mask. Node i has children 2i (inside its radius) and 2i + 1."""

    def __init__(self, points: np.ndarray, masks: list[np.uint64]):
        self._levels = []
        rng = np.random.default_rng(0)
        nodes = np.zeros(len(points), np.intp)
        for level, mask in enumerate(masks):
            trials = [
                _trial_split(points, nodes, 1 << level, mask, rng)
                for _ in range(_VANTAGE_TRIALS)
            ]
            vantage_points, radii, imbalances = map(np.array, zip(*trials))
            best = imbalances.argmin(axis=0), np.arange(1 << level)
            self._levels.append((mask, vantage_points[best], radii[best]))
            nodes = 2 * nodes + (self._beyond_radius(level, points, nodes) > 0)

    @property
    def leaves(self) -> int:
        return 1 << len(self._levels)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point belongs to."""
        nodes = np.zeros(len(points), np.intp)
        for level in range(len(self._levels)):
            nodes = 2 * nodes + (self._beyond_radius(level, points, nodes) > 0)
        return nodes

    def visits(
        self, queries: np.ndarray, bounds: np.ndarray, max_distance: int
    ) -> LeafVisits:
        """Return the leaves not pruned by the triangle inequality. `bounds` come from the levels above this tree."""
        query_indices = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.intp)
        for level in range(len(self._levels)):
            signed_distances = self._beyond_radius(
                level, queries.take(query_indices), nodes
            )
            nodes = 2 * nodes + (signed_distances > 0)
            sibling_bounds = bounds + np.maximum(signed_distances, 1 - signed_distances)
            crossing_indices = np.flatnonzero(sibling_bounds <= max_distance)
            query_indices = np.concatenate(
                [query_indices, query_indices.take(crossing_indices)]
            )
            nodes = np.concatenate([nodes, nodes.take(crossing_indices) ^ 1])
            bounds = np.concatenate([bounds, sibling_bounds.take(crossing_indices)])
        return LeafVisits(query_indices, nodes, bounds)

    def _beyond_radius(
        self, level: int, points: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        mask, vantage_points, radii = self._levels[level]
        return np.bitwise_count((points ^ vantage_points.take(nodes)) & mask).view(
            np.int8
        ) - radii.take(nodes)


def _trial_split(
    points: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    mask: np.uint64,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a random vantage point, the most balanced split radius and its imbalance for each node in a level."""
    vantage_points = np.zeros(n_nodes, np.uint64)
    shuffled = rng.permutation(len(points))
    vantage_points[nodes[shuffled]] = points[shuffled]
    distances = np.bitwise_count((points ^ vantage_points[nodes]) & mask)
    bins = int(np.bitwise_count(mask)) + 1
    n_inside = (
        np.bincount(nodes * bins + distances, minlength=n_nodes * bins)
        .reshape(n_nodes, bins)
        .cumsum(axis=1)
    )
    imbalance = np.abs(2 * n_inside - n_inside[:, -1:])
    return (
        vantage_points,
        imbalance.argmin(axis=1).astype(np.int8),
        imbalance.min(axis=1),
    )
