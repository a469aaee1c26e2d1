import html
import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.html_text import extract_main_text, extract_main_blocks
from tests.llm.support import make_df, random_text
from tests.support import assert_rows

# All pages, notices and reader comments in these tests are synthetic.
STORY = " ".join(
    ["The river was high in the spring, and the ferry could not cross to the town."] * 4
)
SECOND_STORY = STORY.replace("river", "lake")
READER_COMMENT = " ".join(
    ["I think that this is the best of all the things that you have written."] * 8
)
MEDIUM_PARAGRAPH = (
    "It was the first time in a decade that the market had to be closed for a day."
)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>All of the other stories</a></ul>"


def wrap_paragraphs(*texts):
    return "".join(text if text.startswith("<") else f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        (
            [LINKS, STORY, "Short.", SECOND_STORY, LINKS],
            [STORY, "Short.", SECOND_STORY],
        ),
        ([LINKS, "Log in", LINKS, STORY, "Share", LINKS, "© 2024"], [STORY]),
        (
            [STORY, "Short.", MEDIUM_PARAGRAPH, LINKS, MEDIUM_PARAGRAPH, LINKS],
            [STORY, "Short.", MEDIUM_PARAGRAPH],
        ),
        ([STORY, random_text(1, 60)], [STORY]),
        ([STORY, f"<p><a href=/>{SECOND_STORY}</a></p>"], [STORY]),
        ([LINKS, "<h1>Flood</h1>", STORY, "<h2>More</h2>", LINKS], ["Flood", STORY]),
        ([LINKS, "Nothing here"], []),
        (
            [LINKS, "<h1>Closed</h1>", MEDIUM_PARAGRAPH, LINKS, "Log in"],
            ["Closed", MEDIUM_PARAGRAPH],
        ),
        (
            [LINKS, STORY.replace(" ", ", "), LINKS, "-" * 300],
            [STORY.replace(" ", ", ")],
        ),
    ],
)
def test_uses_block_heuristics_without_semantic_markup(blocks, kept):
    assert extract_main_blocks(wrap_paragraphs(*blocks)) == kept


@pytest.mark.parametrize(
    "wrapper", ["article", "main", "div class='post has-sidebar'", "div"]
)
def test_removes_boilerplate_containing_prose(wrapper):
    page = f"""<html><head><title>{MEDIUM_PARAGRAPH}</title><style>p {{}}</style><script>x = "</p>{MEDIUM_PARAGRAPH}"</script>
        <body class=comments-open><header><h1>Site</h1></header><div id=cookieNotice>{READER_COMMENT}</div>
        <{wrapper}><p>{STORY}<div class=ad-slot>{MEDIUM_PARAGRAPH}</div><!-- {MEDIUM_PARAGRAPH} --><p hidden>{MEDIUM_PARAGRAPH}<p>{SECOND_STORY}
        <form><p>{MEDIUM_PARAGRAPH}<button>Send</button></form><section class=comments><article><p>{READER_COMMENT}</article></section>
        </{wrapper.split()[0]}><aside>{READER_COMMENT}</aside><footer>{READER_COMMENT}</footer>"""
    assert extract_main_blocks(page) == [STORY, SECOND_STORY]


def test_article_element_keeps_blocks_without_stop_words_and_drops_links_and_teasers():
    body = wrap_paragraphs(
        "<header><h1>Tides</h1></header>",
        random_text(2),
        LINKS,
        STORY,
        "<table><tr><td>7<td>8</table>",
    )
    page = f"<p>{MEDIUM_PARAGRAPH}</p><article>{body}</article><article><h2>Next</h2><p>A teaser.</p></article>"
    assert extract_main_blocks(page) == ["Tides", random_text(2), STORY, "7", "8"]


def test_extracts_content_and_sibling_headline_inside_page_wide_wrappers():
    body = f"<main><h1>Tides</h1><div class=entry-content>{STORY}</div></main>"
    assert extract_main_blocks(
        f"<form><div class=sidebar-layout>{body}<p>{READER_COMMENT}"
    ) == ["Tides", STORY]


def test_normalises_entities_whitespace_and_inline_markup():
    page = "<article><p> Fish&nbsp;&amp;\n\t ch<b>ip</b>s<br>&#x263A; &amp;lt;<p><b>open<p>1 < 2 &copy"
    assert extract_main_blocks(page) == ["Fish & chips ☺ &lt;", "open", "1 < 2 ©"]


FRAGMENTS = "< > </ <! <![ <!-- <? <p> </p> <a> <li> <td> <tr> <article> <script> <svg/> &#99999999; &#xD800; x ' ="


@given(st.lists(st.sampled_from([*FRAGMENTS.split(), " ", f"&#{'9' * 5_000};"])))
def test_malformed_markup_never_raises(fragments):
    assert all(block.encode() for block in extract_main_blocks("".join(fragments)))


def test_handles_edge_case_rows(spark):
    long_page = wrap_paragraphs(*[STORY] * 10_000)
    nested_page = "<div>" * 20_000 + STORY
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", long_page),
        (4, "u", nested_page),
        (4, "u", nested_page),
    ]
    pages_df = make_df(spark, "page_id long, url string, html string", rows)
    expected_texts = ["", "", "\n".join([STORY] * 10_000), STORY, STORY]
    assert_rows(
        extract_main_text(pages_df),
        [(*row[:2], text) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pd.read_parquet(f"{sample_dir}/pages.parquet").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.extract_page_texts(spark, sample_dir), expected)


def test_block_heuristics_meet_precision_and_recall_on_sample_pages(sample_dir):
    correct_chars = extracted_chars = expected_chars = 0
    for page in pd.read_parquet(f"{sample_dir}/pages.parquet")["html"]:
        non_semantic_page = re.sub(
            r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page
        )
        expected_blocks = set(extract_main_blocks(page))
        extracted_blocks = set(extract_main_blocks(non_semantic_page))
        correct_chars += sum(map(len, expected_blocks & extracted_blocks))
        extracted_chars += sum(map(len, extracted_blocks))
        expected_chars += sum(map(len, expected_blocks))
    assert (
        correct_chars / expected_chars > 0.9 and correct_chars / extracted_chars > 0.95
    )
