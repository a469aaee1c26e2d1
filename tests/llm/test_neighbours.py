import math

import numpy as np
import pandas as pd
import pytest

from quotemill.llm import queries
from quotemill.llm.neighbours import (
    build_index,
    calibrate,
    select_top_k_candidates,
    find_nearest_neighbours,
    search,
)
from tests.llm.support import make_df
from tests.support import assert_rows, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(ids, vectors, k):
    vectors = np.array(vectors, float)
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = np.cumsum(vectors * vectors[query_idx], axis=1)[:, -1]
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query_idx
        ][:k]
        yield from (
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        )


def recall(actual, expected):
    actual, expected = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    return len(actual & expected) / len(expected)


@pytest.fixture(scope="module")
def clustered(spark):
    """Return (index, queries, exact neighbours) for clustered vectors with widely varying norms; a third are identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 12))[rng.integers(0, 40, 4_500)] + 0.3 * rng.normal(
        size=(4_500, 12)
    )
    vectors = (vectors * rng.lognormal(0, 0.5, (4_500, 1))).astype(np.float32)
    vectors[::3] = 5 * vectors[0]
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors))
    return (
        build_index(vectors_df),
        vectors_df.where("vec_id % 20 = 0"),
        list(brute_force_neighbours(np.arange(4_500), vectors, 10)),
    )


def test_exhaustive_search_matches_brute_force_including_ties(clustered):
    index, queries_df, expected = clustered
    assert (
        sorted(collect_rows(search(index, queries_df, 10, leaf_visits=10_000)))
        == expected
    )


def test_prunes_excess_duplicate_vectors_from_candidates(clustered):
    index, _, _ = clustered
    candidate_ids = {
        vec_id
        for (vec_id,) in collect_rows(
            select_top_k_candidates(index, 10).select("vec_id")
        )
    }
    assert index.rows.count() == 4_500
    assert candidate_ids == {
        vec_id for vec_id in range(4_500) if vec_id % 3 or vec_id <= 30
    }


def test_calibration_reaches_target_recall_with_few_leaf_visits(clustered):
    index, queries_df, expected = clustered
    calibration = calibrate(index, queries_df, 10, recall=0.95, trials=100)
    assert (
        calibration.recall >= 0.95
        and calibration.leaf_visits < np.count_nonzero(index.sizes) / 3
    )
    assert (
        recall(
            collect_rows(search(index, queries_df, 10, calibration.leaf_visits)),
            expected,
        )
        >= 0.9
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (3, [1, 0]),
        (2, [1]),
        (4, [-3, 0]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 20),
    ]
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 20"), k=20
    )
    assert_rows(neighbours_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, -3.0)])


def test_handles_empty_tables(spark):
    vectors_df = make_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, k=3).count() == 0
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), k=3).count() == 0


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    embeddings = pd.read_parquet(f"{large_sample_dir}/embeddings.parquet")
    neighbours_df = queries.find_embedding_neighbours(spark, large_sample_dir)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            collect_rows(neighbours_df),
            brute_force_neighbours(
                embeddings["vec_id"].to_numpy(), list(embeddings["embedding"]), 20
            ),
        )
        >= 0.9
    )
