"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009), for maximum inner product search."""

import heapq
import math
from collections import deque
from collections.abc import Iterator

import numpy as np

from quotemill.llm.arrays import group_indices_by_key

_LLOYD_ITERATIONS = 10
# A bin's maximum inner product exceeds its mean by about this many standard deviations.
_OPTIMISM = 2.0


class KMeansTree:
    """A k-means tree fitted to a sample, split until each leaf has about `leaf_rows` rows. Leaves are identified by node id."""

    def __init__(self, sample: np.ndarray, branching_factor: int, leaf_rows: float):
        # Clustering is scale-invariant, so rescale to avoid overflow when squaring.
        self._scale = np.abs(sample).max(initial=0) or 1.0
        rng = np.random.default_rng(0)
        centroids, std_devs, self._children = [], [], []
        queue = deque([sample / self._scale])
        while queue:
            points = queue.popleft()
            centroids.append(points.mean(axis=0))
            std_devs.append(math.sqrt(points.var(axis=0).mean()))
            clusters = _fit_kmeans(
                points, min(branching_factor, round(len(points) / leaf_rows)), rng
            )
            first_child = len(centroids) + len(queue)
            self._children.append(range(first_child, first_child + len(clusters)))
            queue.extend(clusters)
        self._centres = np.array(centroids)
        self._spreads = np.array(std_devs)

    @property
    def nodes(self) -> int:
        return len(self._children)

    def depth_first_leaves(self) -> list[int]:
        """Return all leaves in depth-first order, so the leaves of each subtree are contiguous."""
        leaves, stack = [], [0]
        while stack:
            node = stack.pop()
            stack.extend(self._children[node])
            if not self._children[node]:
                leaves.append(node)
        return leaves

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self._children[node]:
                nearest = _find_nearest_centroids(
                    vectors[rows] / self._scale,
                    self._centres[children.start : children.stop],
                )
                stack.extend(
                    (children[child], rows[indices])
                    for child, indices in group_indices_by_key(nearest)
                )
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaves in best-bin-first order.

        A single priority queue ranks all unexplored branches by estimated maximum inner product: the inner product
        with the centroid, plus a margin proportional to the standard deviation of the branch's vectors.
        """
        direction = query / np.abs(query).max()
        direction /= np.linalg.norm(direction)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self._children[node]:
                rows = slice(children.start, children.stop)
                scores = (
                    self._centres[rows] @ direction + _OPTIMISM * self._spreads[rows]
                )
                for entry in zip((-scores).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _fit_kmeans(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return up to `max_clusters` k-means clusters, or an empty list if the points cannot be split."""
    distinct_rows = list(
        {point.tobytes(): row for row, point in enumerate(points)}.values()
    )
    if min(max_clusters, len(distinct_rows)) < 2:
        return []
    centroids = points[
        rng.choice(distinct_rows, min(max_clusters, len(distinct_rows)), replace=False)
    ]
    for _ in range(_LLOYD_ITERATIONS):
        clusters = [
            points[rows]
            for _, rows in group_indices_by_key(
                _find_nearest_centroids(points, centroids)
            )
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters if len(clusters) > 1 else []


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
