"""Streaming top-k inner product search for a block of queries."""

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import find_run_boundaries

_SCORE_BATCH_SIZE = 1 << 20


class TopKAccumulator:
    """Tracks the top `k` candidates per query by score, breaking ties by smaller id and excluding self-matches.

    Matrix product rounding varies between blocks, so identical vectors could get different scores. The products are
    only used to shortlist candidates within an error margin. The shortlist is rescored by summing in component order.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._rounding = (
            4 * queries.shape[1] * np.finfo(float).eps * np.abs(queries).sum(axis=1)
        )
        self._floors = np.full((len(queries), k), -np.inf)
        self._shortlist, self._shortlisted = [], 0
        self._best = np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score candidates against the queries indexed by `query_rows`."""
        step = max(_SCORE_BATCH_SIZE // len(query_rows), 1)
        for start in range(0, len(ids), step):
            self._shortlist_from(
                query_rows, ids[start : start + step], vectors[start : start + step]
            )
            if self._shortlisted > _SCORE_BATCH_SIZE:
                self._settle()

    def result(self) -> pa.RecordBatch:
        """Return the top-k matches as (query_id, vec_id, score) rows."""
        self._settle()
        rows, ids, scores = self._best
        return pa.record_batch(
            {"query_id": self._query_ids[rows], "vec_id": ids, "score": scores}
        )

    def _shortlist_from(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        scores = self._queries[query_rows] @ vectors.T
        is_self_match = self._query_ids[query_rows, None] == ids
        scores[is_self_match] = -np.inf
        margins = self._rounding[query_rows, None] * np.abs(vectors).max()
        lower_bounds = np.concatenate(
            [self._floors[query_rows], scores - margins], axis=1
        )
        self._floors[query_rows] = np.partition(lower_bounds, -self._k, axis=1)[
            :, -self._k :
        ]
        scores += margins
        rows, columns = np.nonzero(
            (scores >= self._floors[query_rows, :1]) & ~is_self_match
        )
        self._shortlist.append(
            (query_rows[rows], columns, scores[rows, columns], ids, vectors)
        )
        self._shortlisted += len(rows) + vectors.size

    def _settle(self) -> None:
        """Compute exact scores for the remaining shortlisted candidates and keep the top k per query."""
        results = [self._best]
        for rows, columns, upper_bounds, ids, vectors in self._shortlist:
            candidates = np.flatnonzero(upper_bounds >= self._floors[rows, 0])
            step = max(_SCORE_BATCH_SIZE // vectors.shape[1], 1)
            for batch in (
                candidates[start : start + step]
                for start in range(0, len(candidates), step)
            ):
                sums = np.cumsum(
                    self._queries[rows[batch]] * vectors[columns[batch]], axis=1
                )
                results.append((rows[batch], ids[columns[batch]], sums[:, -1].copy()))
        rows, ids, scores = map(np.concatenate, zip(*results))
        order = np.lexsort((ids, -scores, rows))
        boundaries = find_run_boundaries(rows[order])
        top_indices = order[
            np.arange(len(order)) - np.repeat(boundaries[:-1], np.diff(boundaries))
            < self._k
        ]
        self._best = rows[top_indices], ids[top_indices], scores[top_indices]
        self._shortlist, self._shortlisted = [], 0
