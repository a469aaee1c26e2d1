"""Main text extraction by two-pass block classification (based on Pomikálek, "Removing boilerplate", 2011).

The first pass labels unambiguous blocks using stop-word density, length and link density. In the second,
ambiguous blocks inherit the labels of their nearest GOOD or BAD neighbours.

Markup is used as an additional signal, because text features alone cannot separate reader comments from the
article. Blocks marked up as menus, adverts or comments are boilerplate. If a page marks up its article, extraction
is limited to it, and its boundaries count as GOOD neighbours, so poems and tables without stop words are retained.
"""

import re
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from quotemill.llm.html_blocks import Block, Region, split_blocks

# The most common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
    its more no not of on one or our she so than that the their there they this to was we were what when which who
    will with would you
    à au aux avec ce ces cette dans de des du elle en est et il ils je la le les mais ne nous on ou par pas plus pour
    que qui sa se ses son sont sur un une vous
    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in ist
    mit nach nicht noch oder sich sie sind um und von war werden wie wir wird zu zum zur
    al como con de del el en es esta este ha la las le lo los más no o para pero por que se si sin su sus un una y ya
    """.split())
_WORD_PATTERN = re.compile(r"\w+")


class Label(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.22
    max_link_density: float = 0.3
    max_article_link_density: float = 0.8


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), separator: str = "\n"
) -> DataFrame:
    """Map each (page_id, url, html) row to (page_id, url, text), joining the content blocks with `separator`.

    Pages are parsed in full, even if long or malformed. The text is empty for null, empty or boilerplate-only
    HTML. Null ids and URLs pass through, and duplicate rows are preserved.
    Other columns are dropped, and empty input produces an empty result.
    """

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                separator.join(extract_main_blocks(html.as_py() or "", rules))
                for html in htmls
            ],
            pa.string(),
        )

    return pages.select(
        "page_id", "url", extract(col("html").cast("string")).alias("text")
    )


def extract_main_blocks(html: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the text of each block in a page that is classified as content after both passes."""
    blocks = split_blocks(html)
    article_blocks = _select_article_blocks(blocks, rules)
    blocks = article_blocks or blocks
    labels = [
        _classify_block(block, rules, in_article=bool(article_blocks))
        for block in blocks
    ]
    keep_mask = _reclassify_by_context(
        blocks,
        _ensure_good_block(blocks, labels),
        edge=Label.GOOD if article_blocks else Label.BAD,
    )
    return [block.text for block, keep in zip(blocks, keep_mask) if keep]


def _select_article_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the blocks of the most specific content region with a significant share of the prose, if any.

    Containers much smaller than the largest are dropped as teasers for other pages. A headline that precedes the
    region may be included.
    """
    sizes = {}
    for block in blocks:
        is_prose = (
            block.region != Region.UNMARKED
            or _classify_block(block, rules, in_article=False) == Label.GOOD
        )
        if block.region != Region.FURNITURE and is_prose:
            key = block.region, block.container
            sizes[key] = sizes.get(key, 0) + len(block.text) * (1 - block.link_density)
    size_threshold = max(sizes.values(), default=0) / 5
    region = max(
        (region for (region, _), size in sizes.items() if size > size_threshold),
        default=Region.UNMARKED,
    )
    if region == Region.UNMARKED:
        return []
    in_region = [
        block.region == region and sizes[region, block.container] > size_threshold
        for block in blocks
    ]
    start = in_region.index(True)
    preceding_headings = [
        block
        for block in blocks[:start]
        if block.is_heading and block.region in (Region.MAIN, Region.ARTICLE)
    ]
    return ([] if blocks[start].is_heading else preceding_headings[-1:]) + list(
        compress(blocks, in_region)
    )


def _classify_block(block: Block, rules: BlockRules, in_article: bool) -> Label:
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.region == Region.FURNITURE or (
        block.link_density > max_link_density and not (in_article and block.is_heading)
    ):
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.BAD if block.link_density > 0 and not in_article else Label.SHORT
    words = _WORD_PATTERN.findall(block.text.lower())
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return Label.GOOD
    return (
        Label.NEAR_GOOD
        if in_article or stop_density >= rules.low_stop_density
        else Label.BAD
    )


def _ensure_good_block(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Promote the longest NEAR_GOOD block if none is GOOD, so short articles have a GOOD label to propagate."""
    near_good_indices = [
        index for index, label in enumerate(labels) if label == Label.NEAR_GOOD
    ]
    if Label.GOOD in labels or not near_good_indices:
        return labels
    longest_index = max(near_good_indices, key=lambda index: len(blocks[index].text))
    return [*labels[:longest_index], Label.GOOD, *labels[longest_index + 1 :]]


def _reclassify_by_context(
    blocks: list[Block], labels: list[Label], edge: Label
) -> list[bool]:
    """Resolve ambiguous labels from their neighbours and return a mask of the blocks to keep.

    NEAR_GOOD blocks are resolved first and need one GOOD neighbour. SHORT blocks then need two, or one inside a
    marked-up article. A SHORT heading is also kept if its next neighbour is GOOD.
    """

    def find_good_neighbours(labels: list[Label]) -> list[tuple[bool, bool]]:
        def forward_fill(previous: Label, label: Label) -> Label:
            return label if label in (Label.GOOD, Label.BAD) else previous

        before = list(accumulate(labels, forward_fill, initial=edge))
        after = list(accumulate(reversed(labels), forward_fill, initial=edge))[-2::-1]
        return [
            (prev_label == Label.GOOD, next_label == Label.GOOD)
            for prev_label, next_label in zip(before, after)
        ]

    labels = [
        (
            (Label.GOOD if any(good_neighbours) else Label.BAD)
            if label == Label.NEAR_GOOD
            else label
        )
        for label, good_neighbours in zip(labels, find_good_neighbours(labels))
    ]
    # Inside a marked-up article, do not drop a short block just because it is next to a list of links.
    should_keep = any if edge == Label.GOOD else all
    return [
        (
            should_keep(good_neighbours) or (block.is_heading and good_neighbours[1])
            if label == Label.SHORT
            else label == Label.GOOD
        )
        for block, label, good_neighbours in zip(
            blocks, labels, find_good_neighbours(labels)
        )
    ]
