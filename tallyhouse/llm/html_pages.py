"""Parse a web page into a stream of tag and word tokens, and into blocks of visible text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements whose content is not rendered as page text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that do not interrupt a block of text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

# Elements that group blocks within body text.
_GROUPING_TAGS = frozenset("blockquote dl figure li ol ul".split())

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies search share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)

# A numeric character reference can exceed Python's digit limit for int conversion. Eight
# significant digits are already out of Unicode range, so the rest can be truncated.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)

# Matches the words in "top-ad2" or "inlineAd", but not letters inside a hash such as "c3ad7f".
_NAME_WORD_PATTERN = re.compile(
    r"((?<![A-Za-z\d])[a-z]+|[A-Z][a-z]+|[A-Z]+)\d*(?![a-z\d])"
)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, its classification, and the range ``[first, end)`` of blocks it contains.

    ``role`` is ``article``, ``main`` or empty. ``is_furniture`` flags boilerplate and ``is_unseen``
    flags hidden content. ``path`` is a hash of the tags, classes and language from the root to
    this element, and is stable across processes. ``container`` identifies the element that its
    children are treated as paragraphs of.
    """

    tag: str
    role: str = ""
    is_furniture: bool = False
    is_unseen: bool = False
    path: int = 0
    container: int = -1
    first: int = 0
    end: int = 0

    @property
    def blocks(self) -> slice:
        """The slice of the page's blocks contained in this element."""
        return slice(self.first, self.end)


class Block(NamedTuple):
    """A block of text spanning the range ``[start, end)`` of its page's tokens."""

    start: int
    end: int
    tag: str
    path: int
    container: int
    is_mostly_links: bool


@dataclass
class Page:
    """A parsed page.

    ``tokens`` holds the block-level tags and visible words in document order, ``blocks`` the text
    blocks, and ``marked`` the visible boilerplate, article and main elements.
    """

    tokens: list[str] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    marked: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML leniently. Unclosed elements end with their parent; stray end tags are dropped."""
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._open = [Element("")]
        self._open_tags: dict[str, int] = {}
        self._unseen_depth = self._article_depth = 0
        self._texts: list[str] = []
        self._link_chars = 0
        self._has_break = False
        self._link_parent: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._link_parent = self._open[-1] if "href" in dict(attrs) else None
        if tag in _VOID_TAGS:
            if tag not in _INLINE_TAGS:
                self.handle_data(" ")
                self._has_break |= tag == "br"
            return
        element = _build_element(tag, dict(attrs), in_article=self._article_depth > 0)
        if not _is_block_boundary(element):
            if element.is_unseen or self._open_tags.get(tag):
                self._push(element)
            return
        self._end_block()
        while _is_implicitly_closed_by(self._open[-1].tag, tag):
            self._pop()
        self._push(element)
        # The space ensures that a tag token never collides with a word token.
        self.page.tokens.append(f"< {tag}")

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_parent = None
        if self._open_tags.get(tag):
            while self._pop().tag != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._texts.append(data)
            self._link_chars += len(data) if self._link_parent else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()

    def _push(self, element: Element) -> None:
        parent = self._open[-1]
        is_grouping = element.tag in _GROUPING_TAGS
        element.path = hash((parent.path, element.path))
        element.container = parent.container if is_grouping else len(self.page.tokens)
        element.first = len(self.page.blocks)
        self._open.append(element)
        self._count(element, 1)
        if (element.is_furniture or element.role) and not self._unseen_depth:
            self.page.marked.append(element)

    def _pop(self) -> Element:
        element = self._open[-1]
        if _is_block_boundary(element):
            self._end_block()
            self.page.tokens.append(f"</ {element.tag}")
        element.end = len(self.page.blocks)
        self._count(element, -1)
        if element is self._link_parent:
            self._link_parent = None
        return self._open.pop()

    def _count(self, element: Element, delta: int) -> None:
        self._open_tags[element.tag] = self._open_tags.get(element.tag, 0) + delta
        self._unseen_depth += delta * element.is_unseen
        self._article_depth += delta * bool(element.role)

    def _end_block(self) -> None:
        if not self._texts or self._unseen_depth:
            return
        text = "".join(self._texts).strip()
        if text:
            tokens = self.page.tokens
            start = len(self.page.tokens)
            tokens += text.split()
            parent = self._open[-2:][0]
            current = self._open[-1]
            # An element with earlier blocks, or a non-<p> with line breaks, is itself the container.
            is_container = (
                current.first < len(self.page.blocks)
                or self._has_break
                and current.tag != "p"
            )
            container = current.container if is_container else parent.container
            path = hash((current.path, is_container))
            is_mostly_links = 2 * self._link_chars > len(text)
            self.page.blocks.append(
                Block(start, len(tokens), current.tag, path, container, is_mostly_links)
            )
        self._texts, self._link_chars, self._has_break = [], 0, False


def _is_implicitly_closed_by(open_tag: str, new_tag: str) -> bool:
    if open_tag == "p":
        return new_tag not in _INLINE_TAGS
    return new_tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ())


def _is_block_boundary(element: Element) -> bool:
    return not element.is_unseen and (
        element.is_furniture or element.tag not in _INLINE_TAGS
    )


def _build_element(tag: str, attrs: dict[str, str | None], in_article: bool) -> Element:
    # Only the page-level language distinguishes layouts, so ignore lang on other elements.
    path_segment = (
        f"{tag} {attrs.get('class')} {attrs.get('lang') if tag == 'html' else ''}"
    )
    element = Element(
        tag,
        is_unseen=tag in _HIDDEN_TAGS,
        path=xxh3_64_intdigest(path_segment.encode()),
    )
    role = (
        "article"
        if attrs.get("itemprop") == "articleBody"
        else attrs.get("role") or tag
    )
    element.role = role if role in ("article", "main") else ""
    markers = {tag} & _BOILERPLATE_TAGS
    if attrs and tag not in ("html", "body"):
        attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        markers |= _BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _NAME_WORD_PATTERN.findall(attr_text))
        )
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""):
            element.is_unseen = True
    # A header inside an article holds its title, so it is not boilerplate.
    element.is_furniture = bool(markers - {"header"} if in_article else markers)
    return element
