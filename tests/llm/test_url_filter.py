import duckdb
import pytest

from quotemill.llm import queries
from quotemill.llm.bloom import BlockedBloomFilter
from quotemill.llm.url_filter import apply_url_rules
from tests.llm.support import make_df
from tests.support import assert_rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
LONG_HOST = "a." * 20_000 + "com"
LONG_PATH = "/de/" + "x" * 100_000
CASES = [
    (
        "https://WWW.Example.ORG/es/1?a=/b#c",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/10", "example.org", "/en/10", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, "allow"),
    ("x://É.com/de/\n://y", "É.com", "/de/\n://y", "com/de/", "block"),
    ("http://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "com/de/", "block"),
    ("http://m.tie.example", "m.tie.example", "", "tie.example", "block"),
    *[(url, "", "", None, "allow") for url in ("example.org/es/", "", None)],
]
EDGE_CASE_RULES = [
    ("TIE.example", None, "allow"),
    ("tie.example", "", "block"),
    (None, "/", "block"),
    ("", "", "block"),
]


@pytest.mark.parametrize(
    "max_blocks", [1, 1_000], ids=["saturated filter", "roomy filter"]
)
def test_verdicts_are_exact_despite_bloom_filter_false_positives(spark, max_blocks):
    unmatched_rules = [(f"site{i}.example", "/", "block") for i in range(500)]
    rules_df = make_df(
        spark,
        RULES,
        [
            *queries.URL_RULES * 2,
            *EDGE_CASE_RULES,
            ("org", "/ES/", None),
            *unmatched_rules,
        ],
    )
    cases = [*enumerate(CASES), (0, CASES[0]), (0, CASES[2]), (None, CASES[1])]
    pages_df = make_df(spark, PAGES, [(page_id, case[0]) for page_id, case in cases])
    assert_rows(
        apply_url_rules(pages_df, rules_df, max_blocks=max_blocks),
        [(page_id, *case[1:]) for page_id, case in cases],
    )


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages_df = make_df(spark, PAGES, [(1, "http://a.example/")])
    assert_rows(
        apply_url_rules(pages_df, make_df(spark, RULES, []), default="block"),
        [(1, "a.example", "/", None, "block")],
    )
    assert (
        apply_url_rules(
            pages_df.limit(0), make_df(spark, RULES, queries.URL_RULES)
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        apply_url_rules(pages_df, make_df(spark, RULES, [("a", "/", "maybe")]))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = BlockedBloomFilter(spark.range(10_000), "id").possible_members(
        spark.range(110_000)
    )
    assert candidates_df.filter("id < 10000").count() == 10_000
    assert candidates_df.filter("id >= 10000").count() < 1_000


def test_sample_pages_match_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT * FROM '{sample_dir}/pages.parquet'"
        )
        expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    verdicts_df = queries.compute_url_verdicts(spark, sample_dir)
    assert verdicts_df.columns == expected.column_names
    assert_rows(verdicts_df, expected)
