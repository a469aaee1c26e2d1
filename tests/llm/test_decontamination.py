import random
import re
from itertools import combinations

import pandas as pd
import pytest

from quotemill.llm import queries
from quotemill.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.llm.support import documents, make_df, random_text, random_words
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    configured,
    executed_plan,
    collect_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_overlaps(docs, items):
    rule = OverlapRule()
    for doc_id, doc in ((doc_id, tokenize(text)) for doc_id, text in docs):
        for item_id, item in ((item_id, tokenize(text)) for item_id, text in items):
            length = min(len(item), rule.window)
            windows = [
                (
                    start,
                    sum(
                        left != right
                        for left, right in zip(
                            doc[start : start + length], item[offset:]
                        )
                    ),
                )
                for start in range(len(doc) - length + 1)
                for offset in range(len(item) - length + 1)
            ]
            if length >= rule.span and (
                matches := [
                    window for window in windows if window[1] <= rule.allowed(length)
                ]
            ):
                yield doc_id, item_id, matches[0][0], matches[-1][0] + length - 1, min(
                    distance for _, distance in matches
                )


def test_overlaps_match_brute_force_for_all_substitution_positions(spark):
    items = [(length, random_text(length, length)) for length in (7, 8, 11, 13)]
    texts = [
        " ".join(
            [
                *random_words(count, count),
                *("other" if i in positions else word for i, word in enumerate(words)),
            ]
        )
        for words in (text.split() for _, text in items)
        for count in range(4)
        for positions in combinations(range(len(words)), count)
    ]
    # A two-word vocabulary produces many chance seed matches, which exercises the verification step.
    rng = random.Random(0)
    items += [(100 + i, " ".join(rng.choices("ab", k=16))) for i in range(3)]
    docs = list(
        enumerate(texts + [" ".join(rng.choices("ab", k=30)) for _ in range(40)])
    )
    overlaps_df = find_benchmark_overlaps(
        documents(spark, docs), make_df(spark, ITEM_SCHEMA, items)
    ).drop("text_hash")
    assert_rows(overlaps_df, list(reference_overlaps(docs, items)))
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", executed_plan(overlaps_df)
    )


def test_handles_edge_case_rows_without_broadcasting_benchmark(spark):
    passage = random_text(1, 30)
    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(None, passage), (None, passage), (2, None), (3, ""), (4, "the end")],
    )
    clean = [
        (1, None),
        (2, ""),
        (3, "the end"),
        (3, "the end"),
        (None, random_text(2)),
        (5, random_text(3)),
    ]
    contaminated = [
        (5, passage),
        (None, passage.upper().replace(" ", ",\n")),
        *[(6, f"{random_text(4, 100_000)} {passage}")] * 2,
    ]
    docs_df = documents(spark, clean + contaminated)
    with configured(spark, LARGE_SCALE_CONF):
        decontaminated_df = drop_contaminated(docs_df, benchmark_df)
        assert decontaminated_df.columns == docs_df.columns
        assert_rows(decontaminated_df.select("doc_id", "text"), clean)


def test_finds_overlap_in_text_without_spaces(spark):
    # Simulate Chinese text with random CJK characters.
    rng = random.Random(0)
    item, prefix, suffix = (
        "".join(map(chr, rng.sample(range(0x4E00, 0x9FA6), 20))) for _ in range(3)
    )
    docs_df = documents(
        spark, [(1, f"{prefix}{item[:10]}的{item[11:]}{suffix}"), (2, prefix + suffix)]
    )
    overlaps_df = find_benchmark_overlaps(
        docs_df, make_df(spark, ITEM_SCHEMA, [(7, item)])
    )
    assert_rows(overlaps_df.drop("text_hash"), [(1, 7, 20, 39, 1)])


def test_short_items_are_logged_and_require_shorter_masks(spark, caplog):
    docs_df = documents(spark, [(1, random_text(1))])
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(7, random_text(1, 4)), (8, None)])
    assert find_benchmark_overlaps(docs_df, benchmark_df).count() == 0
    assert "1 test items have fewer than 8 tokens" in caplog.text
    assert (
        find_benchmark_overlaps(
            docs_df, benchmark_df, OverlapRule(masks=("1101",))
        ).count()
        == 1
    )


def test_shared_template_matches_all_benchmark_items(spark):
    template = random_text(0, 20)
    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [
            (item_id, f"{template} {random_text(item_id, 15)}")
            for item_id in range(1, 201)
        ],
    )
    docs_df = documents(
        spark,
        [
            (1, f"{random_text(500)} {template}"),
            (2, random_text(7, 15)),
            (3, random_text(501)),
        ],
    )
    assert_rows(
        find_benchmark_overlaps(docs_df, benchmark_df).groupBy("doc_id").count(),
        [(1, 200), (2, 1)],
    )
    assert_rows(drop_contaminated(docs_df, benchmark_df).select("doc_id"), [(3,)])


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, random_text(1))])
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(1, random_text(1))])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert find_benchmark_overlaps(docs_df.limit(0), benchmark_df).count() == 0


@pytest.mark.parametrize(
    "settings", [{"substitutions": 3}, {"masks": ("11111111",)}, {"masks": ("1", "11")}]
)
def test_rejects_masks_that_allow_false_negatives(settings):
    with pytest.raises(ValueError):
        OverlapRule(**settings)


def test_sample_corpus_flags_all_verbatim_overlaps_with_few_false_positives(
    spark, sample_dir
):
    def get_ngrams(text, length):
        tokens = tokenize(text)
        return set(zip(*(tokens[start:] for start in range(length))))

    def find_overlapping_doc_ids(length):
        benchmark_ngrams = set().union(
            *(get_ngrams(text, length) for text in items["text"])
        )
        return {
            doc_id
            for doc_id, text in zip(docs["doc_id"], docs["text"])
            if get_ngrams(text, length) & benchmark_ngrams
        }

    docs, items = (
        pd.read_parquet(f"{sample_dir}/{table}.parquet")
        for table in ("documents", "benchmark")
    )
    flagged_ids = {
        row[0]
        for row in collect_rows(queries.find_contaminated_documents(spark, sample_dir))
    }
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(6)
    )
