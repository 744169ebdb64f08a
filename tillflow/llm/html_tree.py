"""A lenient HTML parser that extracts a page's elements, their inferred roles and its text blocks."""

import re
from collections import defaultdict
from html import unescape

# HTML tags grouped by how they structure text.
CONTAINER_TAGS = frozenset("article center div form main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr
        legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = frozenset("body head html".split())
# Open elements that each start tag implicitly closes, in addition to paragraphs.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags, and keywords in the class, id or role attributes, used to classify an element.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
DISCUSSION_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline complementary
    consent contentinfo cookie cookies copyright foot footer gdpr header login masthead menu meta modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# FURNITURE (boilerplate) is never part of an article. Neither is SUSPECT (likely boilerplate), but it may wrap one.
PLAIN, CONTENT, SUSPECT, FURNITURE = range(4)

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
      | !--(?:-?>|.*?(?:-->|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Skip generated names (digits between letters), which contain keywords only by accident.
_READABLE_NAME = re.compile("(?<![A-Za-z0-9])[A-Za-z]++(?=[0-9]*+(?![A-Za-z]))")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe the page or a state rather than the element itself.
_MODIFIER = re.compile(
    "(?:category|format|has|is|no|status|tag|with)[-_]|.*[-_](?:closed|disabled|enabled|open)$"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Element:
    """An HTML element.

    ``block`` is the element itself, or its enclosing block if it is inline. ``children`` holds only block elements.
    """

    __slots__ = "tag names role number parent block children links in_link muted is_open".split()

    def __init__(self, tag: str, attributes: str, parent: "Element | None", index: int):
        self.tag = tag
        self.parent = parent
        self.number = index
        self.is_open = True
        self.names, self.role = _classify_element(tag, attributes)
        self.children: list[Element] = []
        self.links = 0
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.in_link = parent is not None and (
            parent.in_link or tag == "a" and "href" in attributes.lower()
        )
        self.muted = parent is not None and (
            parent.muted or self.block is not self and self.role >= SUSPECT
        )


class Page:
    """A parsed HTML page.

    ``elements`` is in document order, starting with the root. ``blocks`` holds (element, text, link text length).

    Missing end tags are implied and unmatched ones are ignored. Scripts, styles, comments and inline boilerplate
    produce no text. A single ``<br>`` is whitespace, and two in a row end a block. Time and memory are linear in
    the page size.
    """

    def __init__(self, html: str):
        self.root = self._current = Element("body", "", None, 0)
        self.elements = [self.root]
        self.blocks: list[tuple[Element, str, int]] = []
        self._open: defaultdict[str, list[Element]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked, self._after_break = 0, False

        parts = _MARKUP.split(html)
        self._text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in DOCUMENT_TAGS:
                if closing:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, attributes)
            if text:
                self._text(text)
        self._close(self.root)

    def _text(self, text: str) -> None:
        if not self._current.muted:
            self._pieces.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._after_break = self._after_break and text.isspace()
            if self._current.in_link:
                self._linked += len(self._pieces[-1].strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._current.block)
        elif tag == "a":
            if self._current.tag == "a":
                self._close(self._current)
            self._current.block.links += 1
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            parent_block = self._current.block
            self._current = element = Element(
                tag, attributes, self._current, len(self.elements)
            )
            self._open[tag].append(element)
            if element.block is element:
                self.elements.append(element)
                parent_block.children.append(element)

    def _end_tag(self, tag: str) -> None:
        element = self._open[tag][-1] if self._open[tag] else None
        # An inline formatting end tag does not close blocks that were opened inside it.
        if element and (
            tag in BLOCK_TAGS
            or tag == "a"
            or element.muted
            or element.block is self._current.block
        ):
            self._close(element)
        elif tag == "p":
            self._end_block()

    def _close(self, element: Element) -> None:
        while element.is_open:
            closed = self._current
            if closed.block is closed:
                self._end_block()
            closed.is_open, self._current = False, closed.parent
            del self._open[closed.tag][-1:]

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    (self._current.block, text, min(self._linked, len(text)))
                )
            self._pieces, self._linked, self._after_break = [], 0, False


def _classify_element(tag: str, attributes: str) -> tuple[tuple[str, ...], int]:
    """Return an element's CSS class and ID selectors, and its inferred role."""
    if tag in BOILERPLATE_TAGS:
        return (), FURNITURE
    tag_role = (
        CONTENT
        if tag in ("article", "main")
        else SUSPECT if tag in ("form", "header") else PLAIN
    )
    if not attributes:
        return (), tag_role
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE.findall(attributes))
    }
    names = sorted(
        {
            f".{name}"
            for name in attrs.get("class", "").split()
            if not _MODIFIER.match(name)
        }
    )
    # A heading's ID is usually a slug of its text, which says nothing about its role.
    names += [
        f"#{name}" for name in attrs.get("id", "").split() if tag not in HEADING_TAGS
    ]
    role_hints = " ".join([*names, attrs.get("role", ""), attrs.get("itemprop", "")])
    words = {
        word.lower()
        for name in _READABLE_NAME.findall(role_hints)
        for word in _NAME_WORD.findall(name)
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    if is_hidden or words & DISCUSSION_WORDS:
        return tuple(names), FURNITURE
    if words & BOILERPLATE_WORDS and tag != "main":
        return tuple(names), SUSPECT
    return tuple(names), tag_role or (CONTENT if words & CONTENT_WORDS else PLAIN)
