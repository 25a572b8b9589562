"""Segment a web page into leaf blocks: the text runs between block-level tags, with their ancestor metadata."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

CONTENT = "content"

# HTML element categories.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section "
    "select summary table tbody td textarea tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "iframe noembed noframes noscript object script style svg template title".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)

# Elements that a start tag implicitly closes when they are the innermost block. Any block tag also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
}

# Tag names and class, id and role attribute keywords that indicate the role of a page region.
_ROLE_KEYWORDS = {
    "comment": "comment comments commentlist discussion disqus feedback replies reply respond responses",
    "advert": "ad ads adsense advert advertisement advertising banner promo sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar social tags widget",
    "form": "button fieldset form login newsletter search select signup subscribe textarea",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "header masthead top topbar",
    "byline": "author byline dateline meta",
    CONTENT: "article content entry main post story",
}
_ROLE_BY_KEYWORD = {
    word: role for role, words in _ROLE_KEYWORDS.items() for word in words.split()
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_START_OF_MARKUP = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Numeric character references this long are outside the Unicode range and can exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{1000,};?")


class Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str
    block_tag: str = "body"
    block_depth: int = 0
    container: int = 0
    outer_container: int = 0
    ancestors: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    nearest_role: str | None = None
    names: tuple[str, ...] = ()
    is_link: bool = False
    is_unread: bool = False


class Block(NamedTuple):
    """A text run with character references decoded and whitespace collapsed, and its enclosing element."""

    text: str
    link_share: float
    element: Element


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("")]
        self._open_tags: Counter[str] = Counter()
        self._containers = 0
        self._pieces: list[str] = []
        self._size = self._linked_size = 0
        self._holder: Element | None = None
        self._holder_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            self.end_block()
        if tag in _BLOCK_TAGS and not any(map(self._open_tags.get, _SKIPPED_TAGS)):
            while (
                current := self._open[-1]
            ).block_tag == "p" or current.block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(current.block_depth)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open.append(self._child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent, overrides = self._open[-1], {"tag": tag}
        if tag in _BLOCK_TAGS:
            overrides |= {
                "block_tag": tag,
                "block_depth": len(self._open),
                "ancestors": parent.ancestors | {tag},
            }
        if tag in _CONTAINERS:
            self._containers += 1
            overrides |= {
                "container": self._containers,
                "outer_container": parent.container,
            }
        if tag == "a" and "href" in attributes:
            overrides["is_link"] = True
        # Ignore classes and styles on <html> and <body>: they describe the page layout, not a specific region.
        if tag in ("html", "body"):
            return parent._replace(**overrides)
        if (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        ):
            overrides["is_unread"] = True
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        if names := tuple(word.lower() for word in _NAME_WORD.findall(attribute_text)):
            overrides["names"] = names
        if roles := {
            _ROLE_BY_KEYWORD[word] for word in (tag, *names) if word in _ROLE_BY_KEYWORD
        }:
            overrides |= {
                "roles": parent.roles | roles,
                "nearest_role": next(r for r in _ROLE_KEYWORDS if r in roles),
            }
        return parent._replace(**overrides)

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADINGS and self._open[-1].block_tag in _HEADINGS:
            tag = self._open[-1].block_tag
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            self.end_block()
        if self._open_tags[tag]:
            depth = next(
                depth
                for depth in reversed(range(len(self._open)))
                if self._open[depth].tag == tag
            )
            if depth < self._open[-1].block_depth and not self._open[-1].is_unread:
                self.end_block()
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1
        self._holder_depth = min(self._holder_depth, depth - 1)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unread:
            return
        self._pieces.append(data)
        if text_length := len(data.strip()):
            if self._holder is None:
                self._holder_depth = len(self._open) - 1
            self._holder = self._open[self._holder_depth]
            self._size += text_length
            self._linked_size += text_length * element.is_link

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, self._linked_size / self._size, self._holder)
            )
        self._pieces, self._size, self._linked_size, self._holder = [], 0, 0, None


def leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order. Tolerates missing and unmatched end tags at any nesting depth."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    # Flush buffered input as text, unless the page was truncated inside a tag or comment.
    if not _START_OF_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks
