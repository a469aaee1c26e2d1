from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.mixing import (
    mix_sources,
    select_mixed_documents,
    schedule_pfair_period,
    compute_tempered_weights,
)
from tests.llm.support import documents, random_text
from tests.support import assert_rows, configured, collect_rows

BLOCK_SIZE = 50
ROWS = [
    *[
        (doc_id, random_text(doc_id, 3 + doc_id % 9), None, "web")
        for doc_id in range(60)
    ],
    (60, random_text(60, 150), None, "books"),
    *[(61, "twice", None, "books")] * 2,
    *[
        (doc_id, text, None, None)
        for doc_id, text in [(62, None), (63, ""), (None, random_text(64))]
    ],
    (65, "left out", None, "spam"),
]
WEIGHTS = {"web": 0.25, "books": 0.15, None: 0.1, "spam": 0, "absent": 0.5}
SHARES = {"web": Fraction(5, 10), "books": Fraction(3, 10), None: Fraction(2, 10)}


def assert_proportional(stream, shares):
    block_counts = Counter()
    for prefix_length, source in enumerate(stream, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - share * prefix_length) < 1
            for name, share in shares.items()
        )


def get_source_sequence(segments):
    blocks = sorted(
        {
            (segment["slot"], segment["source"], segment["block"])
            for segment in segments
        },
        key=lambda block: block[0],
    )
    assert [slot for slot, _, _ in blocks] == list(range(len(blocks)))
    assert all(
        segment["release"] <= segment["slot"] < segment["deadline"]
        for segment in segments
    )
    return [source for _, source, _ in blocks]


@given(st.lists(st.integers(1, 30), min_size=1, max_size=7))
def test_every_schedule_prefix_is_within_one_block_of_target_shares(quotas):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(schedule_pfair_period(quotas))
        for slot in slots
    }
    shares = {
        source: Fraction(quota, sum(quotas)) for source, quota in enumerate(quotas)
    }
    assert_proportional([source_by_slot[slot] for slot in range(sum(quotas))], shares)


def test_stream_is_proportional_and_fully_covers_each_document(spark):
    segments = (
        mix_sources(documents(spark, ROWS), WEIGHTS, BLOCK_SIZE).toArrow().to_pylist()
    )
    assert_proportional(get_source_sequence(segments), SHARES)
    first_epoch_sizes = Counter()
    block_sizes = Counter()
    expected_sizes = Counter()
    for segment in sorted(segments, key=lambda segment: segment["block_offset"]):
        assert segment["block_offset"] == block_sizes[segment["slot"]]
        block_sizes[segment["slot"]] += segment["length"]
        first_epoch_sizes[segment["doc_id"]] += segment["length"] * (
            segment["epoch"] == 0
        )
    for doc_id, text, _, _ in ROWS[:-1]:
        expected_sizes[doc_id] += len(text or "") + 1
    assert first_epoch_sizes == expected_sizes
    assert max(block_sizes.values()) == BLOCK_SIZE
    assert max(segment["epoch"] for segment in segments) > 0

    with configured(spark, {"spark.sql.shuffle.partitions": 7}):
        assert_rows(
            mix_sources(documents(spark, reversed(ROWS)), WEIGHTS, BLOCK_SIZE), segments
        )


def test_stream_without_repeats_ends_when_first_source_is_exhausted(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, "x" * 9, None, "small" if doc_id < 4 else "large")
            for doc_id in range(40)
        ],
    )
    weights = compute_tempered_weights(docs_df, block_size=10, parts=4)
    assert weights == {"large": 3, "small": 1}
    mixed_df = select_mixed_documents(docs_df, weights, block_size=10)
    assert mixed_df.columns == docs_df.columns
    ids, sources = zip(*collect_rows(mixed_df.select("doc_id", "source")))
    assert len(set(ids)) == len(ids) < 20 and set(ids) > {0, 1, 2, 3}
    assert_proportional(sources, {"large": Fraction(3, 4), "small": Fraction(1, 4)})


def test_handles_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert (
        select_mixed_documents(empty_df, compute_tempered_weights(empty_df)).count()
        == 0
    )


@pytest.mark.parametrize(
    "weights", [{"web": -1}, {"web": float("nan")}, {"web": 0.123456789, "books": 1}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(documents(spark, ROWS), weights)


def test_sample_corpus_mixture_matches_target_weights(spark, sample_dir):
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    weights = compute_tempered_weights(docs_df)
    segments = queries.build_source_mixture(spark, sample_dir).toArrow().to_pylist()
    assert_proportional(
        get_source_sequence(segments),
        {
            name: Fraction(weight, sum(weights.values()))
            for name, weight in weights.items()
        },
    )
    assert len({segment["doc_id"] for segment in segments}) == docs_df.count()


@pytest.mark.parametrize(
    "shortfall, lengths",
    [(0, range(99, 200)), (0.01, range(499, 511)), (0.2, range(1010, 1013))],
)
def test_shortfall_allows_exhausting_low_weight_sources_without_changing_schedule(
    spark, shortfall, lengths
):
    weights = {"web": 89, "books": 10, None: 1}
    sizes = {"web": 900, "books": 50, None: 1}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs_df = documents(
        spark,
        [(doc_id, "one block", "en", source) for doc_id, source in enumerate(sources)],
    )
    segments = (
        mix_sources(docs_df, weights, block_size=10, repeat=False, shortfall=shortfall)
        .toArrow()
        .to_pylist()
    )
    source_by_slot = {segment["slot"]: segment["source"] for segment in segments}
    assert (
        len(source_by_slot)
        == len({segment["doc_id"] for segment in segments})
        == len(segments)
    )
    assert max(source_by_slot) + 1 in lengths
    counts = dict.fromkeys(weights, 0)
    for slot, source in sorted(source_by_slot.items()):
        counts[source] += 1
        assert all(
            counts[name] == sizes[name]
            or abs(100 * counts[name] - weights[name] * (slot + 1)) < 100
            for name in counts
        )


def test_handles_high_source_cardinality(spark):
    docs_df = documents(
        spark, [(doc_id, "text", "en", f"site{doc_id}") for doc_id in range(30_000)]
    )
    assert (
        mix_sources(docs_df, compute_tempered_weights(docs_df))
        .select("slot")
        .distinct()
        .count()
        == 30_000
    )
