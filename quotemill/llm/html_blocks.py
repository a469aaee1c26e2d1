"""Split HTML pages into text blocks, annotated with features from the surrounding markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in class, id or role attributes that identify page regions.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr login"
    " masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended"
    " related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar"
    " topbar widget".split()
)
_HEADER_WORDS = frozenset(["head", "header"])
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
_MAIN_WORDS = frozenset(["content", "main"])
# A label such as `has-sidebar` or `tag-social` describes the page, not the element.
_DESCRIPTIVE_LABEL_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|with|no|and|tag|category)[_-]\S*"
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate long character references: int() rejects thousands of digits, and eight already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


class Region(IntEnum):
    """Page region type indicated by the markup. When regions are nested, the highest value takes precedence."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    FURNITURE = 3
    UNSEEN = 4


@dataclass(frozen=True, slots=True)
class Block:
    """Text between two block-level tags. `container` identifies the outermost element that defines its region."""

    text: str
    link_density: float
    is_heading: bool
    region: Region
    container: int


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    block_tag: str
    region: Region
    container: int


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = []
        self._open = [_Element("", "", Region.UNMARKED, 0)]
        self._open_tags = Counter()
        self._containers = 0
        self._pieces = []
        self._linked = []
        self._owner = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._inside_unseen_element():
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self.handle_endtag(self._open[-1].block_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS:
            return
        _, block_tag, region, container = self._open[-1]
        declared_region = _classify_region(tag, dict(attrs), region)
        # Some sites wrap the whole page in a form, or in an element that is named after its sidebar.
        overrides_boilerplate = tag == "main" or (
            tag == "article" and self._open_tags["form"]
        )
        if declared_region > region or (
            overrides_boilerplate and region == Region.FURNITURE
        ):
            self._containers += 1
            region = declared_region
            container = self._containers
        self._open.append(
            _Element(tag, tag if tag in _BLOCK_TAGS else block_tag, region, container)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.region == Region.UNSEEN:
            return
        if not data.isspace():
            if self._owner and self._owner.region != element.region:
                self.end_block()
            self._owner = self._owner or element
        self._pieces.append(data)
        if self._open_tags["a"]:
            self._linked.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as a browser does; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._owner and (text := " ".join("".join(self._pieces).split())):
            link_density = len(" ".join("".join(self._linked).split())) / len(text)
            _, block_tag, region, container = self._owner
            self.blocks.append(
                Block(text, link_density, block_tag in _HEADING_TAGS, region, container)
            )
        self._pieces, self._linked, self._owner = [], [], None

    def _inside_unseen_element(self) -> bool:
        return self._open[-1].region == Region.UNSEEN and any(
            self._open_tags[tag] for tag in _INVISIBLE_TAGS
        )


def _classify_region(
    tag: str, attributes: dict[str, str | None], parent_region: Region
) -> Region:
    words = set()
    if attributes and tag not in ("html", "body"):
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            return Region.UNSEEN
        # Heading ids are generated from the heading text, so they do not indicate a page region.
        label_attrs = (
            ("class", "role")
            if tag in _HEADING_TAGS
            else ("class", "role", "id", "itemprop")
        )
        labels = _DESCRIPTIVE_LABEL_PATTERN.sub(
            "", " ".join(attributes.get(name) or "" for name in label_attrs)
        )
        words = {word.lower() for word in _LABEL_WORD_PATTERN.findall(labels)}
    if tag in _INVISIBLE_TAGS:
        return Region.UNSEEN
    is_article = tag == "article" or words & _ARTICLE_WORDS
    is_page_header = (
        (tag == "header" or words & _HEADER_WORDS)
        and parent_region < Region.ARTICLE
        and not is_article
    )
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS or is_page_header:
        return Region.FURNITURE
    if tag not in _BLOCK_TAGS:
        return Region.UNMARKED
    if is_article:
        return Region.ARTICLE
    return Region.MAIN if tag == "main" or words & _MAIN_WORDS else Region.UNMARKED
