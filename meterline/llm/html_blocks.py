"""Parse the visible text of an HTML page into blocks and classify each block using its markup."""

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple

FURNITURE = "furniture"
UNDECIDED = "undecided"
MAIN = "main"

# HTML elements, ARIA roles and common class keywords, grouped by their effect on text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_INVISIBLE_TAGS = set("button iframe noscript object select svg template".split())
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_ASIDE_KEYWORDS = set(
    "aside footer nav dialog navigation complementary contentinfo ad ads advert advertisement sponsored promo cookie "
    "cookies consent comment comments replies related".split()
)
# These keywords also appear on whole-page wrappers, so an article nested inside one still counts as content.
_LAYOUT_KEYWORDS = set(
    "form header menu banner search alert notice sidebar navbar masthead breadcrumb breadcrumbs share social "
    "newsletter subscribe popup modal widget".split()
)
_CONTENT_RANKS = {"main": 1, "article": 2, "articlebody": 2}
_NAME_WORD = re.compile(r"[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LINK_DENSITY_THRESHOLD = 0.8

# Matches a comment, declaration or tag. Unclosed markup extends to the end of the page, as in a browser, so no text
# is scanned twice. The standard library parser takes quadratic time on such pages.
_MARKUP = re.compile(
    r"<!(?=--).*?(?:-->|\Z)"
    r"|<[!?][^>]*+>?"
    r"""|<(?P<closes>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Raw text elements cannot contain markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Truncate numeric references: eight digits already exceed any code point, and int() rejects thousands of digits.
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    tag: str
    text: str
    place: str


class _Element(NamedTuple):
    """An open element, including state inherited from its ancestors. `number` is its block's index in the page."""

    tag: str = ""
    block_tag: str = "body"
    number: int = 0
    parent_number: int = 0
    content_rank: int = 0
    invisible: bool = False
    aside: bool = False
    surrounding: bool = False


class _RawBlock(NamedTuple):
    element: _Element
    text: str
    link_share: float


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with character references decoded and whitespace collapsed.

    If the markup identifies an article, its blocks are `MAIN` and everything else except a headline is `FURNITURE`
    (page chrome). Otherwise, the element with the most non-link text is `MAIN`, and the remaining blocks are
    `UNDECIDED` unless their markup identifies them as page chrome.
    """
    blocks = _BlockParser().parse(html)
    content_blocks = [block for block in blocks if not _is_page_chrome(block.element)]
    best_rank = max((block.element.content_rank for block in content_blocks), default=0)
    non_link_chars = Counter()
    for element, text, link_density in content_blocks:
        non_link_chars[element.parent_number] += len(text) * (1 - link_density)
    main_parent = max(non_link_chars, key=non_link_chars.get, default=None)

    def classify(element: _Element, link_density: float) -> str:
        if _is_page_chrome(element):
            return FURNITURE
        if best_rank:
            return (
                MAIN
                if element.content_rank == best_rank
                else UNDECIDED if element.block_tag == "h1" else FURNITURE
            )
        return (
            FURNITURE
            if link_density >= _LINK_DENSITY_THRESHOLD
            else MAIN if element.parent_number == main_parent else UNDECIDED
        )

    return [
        Block(element.block_tag, text, classify(element, link_density))
        for element, text, link_density in blocks
    ]


def _is_page_chrome(element: _Element) -> bool:
    is_headline = element.content_rank > 0 and element.block_tag == "h1"
    return element.aside or (element.surrounding and not is_headline)


class _BlockParser:
    """HTML parser that collects text between block boundaries and tolerates missing or unmatched end tags."""

    def __init__(self):
        self._blocks: list[_RawBlock] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._numbers = count(1)
        self._parts: list[str] = []
        self._link_chars = 0

    def parse(self, html: str) -> list[_RawBlock]:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closes"]:
                self._close(tag)
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
            elif tag and not (
                tag in _INVISIBLE_TAGS and markup["attributes"].endswith("/")
            ):
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])
        self._end_block()
        return self._blocks

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            current_tag = self._open[-1].block_tag
            if (
                current_tag == "p" and tag != "br"
            ) or current_tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self._close(current_tag)
        if tag not in _VOID_TAGS:
            parsed_attributes = {
                name: "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes.lower())
            }
            self._open.append(self._element(tag, parsed_attributes))
            self._open_tags[tag] += 1

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        _, block_tag, number, parent_number, rank, invisible, in_aside, in_layout = (
            self._open[-1]
        )
        keywords = {tag}
        own_rank = _CONTENT_RANKS.get(tag, 0)
        if attributes and tag not in ("html", "body"):
            own_rank = own_rank or _CONTENT_RANKS.get(
                attributes.get("role") or attributes.get("itemprop"), 0
            )
            labels = " ".join(
                attributes.get(name, "") for name in ("role", "class", "id")
            )
            # Match whole labels on content elements so an article with class "has-comments" is not treated as a comment.
            keywords.update(labels.split() if own_rank else _NAME_WORD.findall(labels))
            invisible |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style", ""))
            )
        invisible |= tag in _INVISIBLE_TAGS
        if tag in _BLOCK_TAGS:
            block_tag, number, parent_number = tag, next(self._numbers), number
            in_aside |= not keywords.isdisjoint(_ASIDE_KEYWORDS)
            in_layout = not own_rank and (
                in_layout or not keywords.isdisjoint(_LAYOUT_KEYWORDS)
            )
        return _Element(
            tag,
            block_tag,
            number,
            parent_number,
            max(rank, own_rank),
            invisible,
            in_aside,
            in_layout,
        )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].invisible:
            self._parts.append(
                unescape(_NUMERIC_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._link_chars += len(text) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._blocks.append(
                    _RawBlock(
                        self._open[-1], text, min(self._link_chars / len(text), 1)
                    )
                )
            self._parts, self._link_chars = [], 0
