import re
import string

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from quotemill.llm import queries
from quotemill.llm.hamming_search import find_near_pairs, find_spanning_edges
from quotemill.llm.simhash import drop_near_duplicates, find_simhash_components
from quotemill.llm.vantage_tree import VantageTree, build_level_masks
from tests.llm.support import documents, make_df, random_text
from tests.support import LARGE_SCALE_CONF, assert_rows, configured, collect_rows

ORIGINAL = random_text(1, 2_000)
ROWS = [
    *[
        (5, ORIGINAL),
        (9, ORIGINAL.upper()),
        (7, f"{ORIGINAL} and more"),
        (None, ORIGINAL),
    ],
    *[(10, None), (11, ""), (12, " \t\x0b\n")],
    *[(13, "Éa b"), (14, "éa b"), (15, "Éa\u00a0b"), (16, "a b c d e")],
    *[(20, random_text(2))] * 3,
    (21, "x " * 70_000 + random_text(3, 300)),
    (None, random_text(4)),
]


def reference_fingerprint(text):
    lowercase_text = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def hamming_distances(fingerprints):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints)


def transitive_closure(adjacency):
    while not np.array_equal(
        adjacency, reachable := adjacency.astype(np.float32) @ adjacency > 0
    ):
        adjacency = reachable
    return adjacency


def reference_components(rows):
    ids = np.array([np.inf if doc_id is None else doc_id for doc_id, _ in rows])
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    min_ids = [
        ids[members].min()
        for members in transitive_closure(hamming_distances(fingerprints) <= 4)
    ]
    labels = [None if min_id == np.inf else int(min_id) for min_id in min_ids]
    return [
        (doc_id, fingerprint, label)
        for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels)
    ]


@pytest.fixture(scope="module")
def points():
    """Generate isolated fingerprints, small clusters and one dense cluster holding a third of the samples."""
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 400, dtype=np.uint64)
    samples = np.concatenate([rng.choice(centres, 1_600), np.repeat(centres[0], 800)])
    for _ in range(5):
        samples ^= rng.integers(0, 2, len(samples), dtype=np.uint64) << rng.integers(
            0, 64, len(samples), np.uint64
        )
    return np.unique(samples.view(np.int64))


@pytest.mark.parametrize(("max_distance", "shard_rows"), [(4, 20), (7, 10_000)])
def test_near_pairs_match_brute_force(spark, points, max_distance, shard_rows):
    distances = hamming_distances(points.view(np.uint64))
    expected = [
        (points[a], points[b], distances[a, b])
        for a, b in zip(*np.nonzero(np.triu(distances <= max_distance, 1)))
    ]
    pairs_df = find_near_pairs(
        make_df(spark, "fingerprint long", zip(points)), max_distance, shard_rows
    )
    assert sorted(collect_rows(pairs_df)) == expected


def test_spanning_edges_preserve_connectivity_with_fewer_rows(spark, points):
    edges = np.searchsorted(
        points,
        collect_rows(
            find_spanning_edges(make_df(spark, "fingerprint long", zip(points)), 4)
        ),
    )
    adjacency = np.eye(len(points), dtype=bool)
    full_adjacency = hamming_distances(points.view(np.uint64)) <= 4
    adjacency[edges[:, 0], edges[:, 1]] = True
    assert np.array_equal(
        transitive_closure(adjacency | adjacency.T), transitive_closure(full_adjacency)
    )
    assert len(edges) < np.triu(full_adjacency, 1).sum() / 5


def test_vantage_tree_prunes_most_leaves():
    fingerprints = np.random.default_rng(2).integers(0, 2**64, 200_000, dtype=np.uint64)
    tree = VantageTree(fingerprints, build_level_masks(14))
    assert (
        len(tree.visits(fingerprints[:100], np.zeros(100, np.int8), 4).leaf) / 100
        < 0.05 * tree.leaves
    )


def test_components_match_brute_force_on_edge_case_rows(spark):
    components_df = find_simhash_components(documents(spark, ROWS)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows(
        components_df,
        [
            (doc_id, int(fingerprint.view(np.int64)), label)
            for doc_id, fingerprint, label in reference_components(ROWS)
        ],
    )


def test_deduplication_keeps_one_row_per_component(spark):
    docs_df = documents(spark, ROWS)
    with configured(spark, LARGE_SCALE_CONF):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert deduplicated_df.columns == docs_df.columns
        assert_rows(
            deduplicated_df.select("doc_id"), zip([5, 10, 13, 14, 15, 16, 20, 21, None])
        )


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = pd.read_parquet(f"{sample_dir}/documents.parquet")[
        ["doc_id", "text"]
    ].values.tolist()
    expected = [
        (doc_id, f"{fingerprint:016x}", label)
        for doc_id, fingerprint, label in reference_components(rows)
    ]
    assert_rows(queries.find_near_duplicate_components(spark, sample_dir), expected)
