import random
import string
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import fmean

import pyarrow as pa

from quotemill.operators.spelling import (
    generate_candidate_pairs,
    group_name_variants,
    fuzzy_join,
)
from quotemill.queries import quality, requests
from tests.brute_force import connected_components, edit_distance, read_table_rows
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    configured,
    quote,
    collect_rows,
    read_valid_quotes,
)


def fold(text: str) -> str:
    return text.lower().strip(" ")


def count_names(data_dir: str) -> Counter:
    return Counter(
        row["name"]
        for row in read_table_rows(data_dir, "master_quotes")
        if row["name"] is not None
    )


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "\U0001f345"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def test_fuzzy_join_finds_all_pairs_within_two_edits(spark):
    rng = random.Random(1)
    short_texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab", repeat=length)
    ]
    base_texts = [
        "".join(rng.choices("abc", k=length)) for length in (5, 6, 7, 8, 11, 13, 20, 60)
    ]
    texts = sorted(
        {
            *short_texts,
            *(
                add_typos(rng, text, edits)
                for text in base_texts
                for edits in (0, 1, 2, 3) * 6
            ),
        }
    )
    terms, words = (
        spark.createDataFrame(pa.table({column: texts}))
        for column in ("term_form", "word")
    )
    pairs = [
        (left, right, edit_distance(left, right))
        for left, right in product(texts, repeat=2)
    ]
    assert_rows(fuzzy_join(terms, words), [pair for pair in pairs if pair[2] <= 2])


def test_candidate_count_stays_linear_with_long_common_prefix(spark):
    rng = random.Random(2)
    prefix = "wholesale market tomato of the upland district, grade "
    suffixes = sorted(
        {"".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(500)}
    )
    misspelled = sorted({add_typos(rng, suffix, 2) for suffix in suffixes})
    terms, words = (
        spark.createDataFrame(pa.table({column: [prefix + suffix for suffix in texts]}))
        for column, texts in (("term_form", misspelled), ("word", suffixes))
    )
    candidates = generate_candidate_pairs(terms, words)
    assert candidates.count() < 150 * len(misspelled)
    expected_pairs = {
        (prefix + a, prefix + b)
        for a, b in product(misspelled, suffixes)
        if edit_distance(a, b) <= 2
    }
    assert expected_pairs <= set(collect_rows(candidates.distinct()))


def test_search_suggestions(spark, data_dir):
    names, words = count_names(data_dir), Counter()
    for name, count in names.items():
        words[fold(name)] += count
    terms = {
        row["commodity"]
        for row in read_table_rows(data_dir, "dashboard_requests")
        if row["commodity"]
    }
    expected = []
    for term in terms:
        if term.lower() not in map(str.lower, names):
            nearest = sorted(
                (edit_distance(fold(term), word), -count, word)
                for word, count in words.items()
            )[:3]
            expected += [
                (term, rank, word, edits)
                for rank, (edits, _, word) in enumerate(nearest, 1)
                if edits <= 2
            ]
    assert_rows(requests.search_suggestions(spark, data_dir), expected)


def expected_groups(counts: Counter) -> list[tuple]:
    def is_variant(left: str, right: str) -> bool:
        return (
            left == right
            or min(len(left), len(right)) >= 5
            and edit_distance(left, right) == 1
        )

    groups = connected_components(
        counts,
        [pair for pair in combinations(counts, 2) if is_variant(*map(fold, pair))],
    )
    return [
        (
            name,
            counts[name],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for name, group in groups.items()
    ]


def test_name_variant_groups(spark, data_dir):
    assert_rows(
        quality.name_variant_groups(spark, data_dir),
        expected_groups(count_names(data_dir)),
    )


def test_unified_yearly_trends(spark, data_dir):
    canonical_names = {
        name: canonical
        for name, _, canonical, _ in expected_groups(count_names(data_dir))
    }
    groups = defaultdict(list)
    for row in read_valid_quotes(data_dir, "name").itertuples():
        groups[
            row.year, canonical_names[row.name], fold(row.unit or "") or None
        ].append(row)
    expected = [
        (
            *key,
            len({row.name for row in rows}),
            len(rows),
            fmean(row.average for row in rows),
        )
        for key, rows in groups.items()
    ]
    assert_rows(quality.unified_yearly_trends(spark, data_dir), expected)


def test_variant_matching_is_transitive_but_excludes_transpositions_and_short_names(
    spark, quotes
):
    chain = ["Lemon" + "s" * suffix_length for suffix_length in range(25)]
    names = [
        *chain,
        chain[9],
        "Carrot",
        "Carort",
        "Pear",
        "Peas",
        "Pears",
        "PEAR ",
        "",
        " ",
    ]
    with configured(spark, LARGE_SCALE_CONF):
        assert_rows(
            group_name_variants(quotes(*map(quote, names))),
            expected_groups(Counter(names)),
        )
