"""Parse HTML pages into leaf blocks: the runs of text between block-level tags."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# In training pages, this attribute labels whether the text under an element is main content.
LABEL_ATTRIBUTE = "data-main-text"

# HTML tags grouped by parsing behavior.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_PAGE_TAGS = frozenset(["html", "head", "body"])

# Start tag -> (tags it implicitly closes, scope tags). The nearest open tag in the first list is
# closed, unless a scope tag is nearer.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Python rejects integers with thousands of digits, which are not valid code points anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A DOM node with character counts for its subtree."""

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = None
    depth: int = 0
    label: str | None = None
    chars: int = 0
    link_chars: int = 0

    def common_ancestor(self, other: "Element") -> "Element":
        node = self
        while node is not other:
            node, other = (
                (node.parent, other)
                if node.depth >= other.depth
                else (node, other.parent)
            )
        return node


@dataclass
class Block:
    """Whitespace-normalized text and the innermost element that contains all of it."""

    text: str
    element: Element
    link_chars: int


@dataclass
class Page:
    """Elements and blocks in document order. The first element is a synthetic root."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones."""
    parser = _BlockParser()
    # The standard parser fails on unknown marked sections, which browsers treat as comments.
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("�", html).replace("<![", "<! ["))
    parser.close()
    return parser.page


def _names(attributes: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """Extract lowercase words from class, id, role and itemprop, plus `hidden` for hidden elements."""
    words = []
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            words += re.findall("[A-Z]?[a-z]+|[A-Z]+", value or "")
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display:\s*none", value or "")
        ):
            words.append("hidden")
    return tuple(map(str.lower, words))


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([Element("page")], [])
        self._open = [self.page.elements[0]]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._textless = 0
        self._parts = []
        self._holder = None
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._textless:
            self._end_block()
            self._close_nearest(["p"])
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(*_IMPLIED_END_TAGS[tag])
        elif tag in ("a", "br"):
            self.handle_endtag(tag)
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            return
        parent, depth = self._open[-1], len(self._open)
        label = dict(attrs).get(LABEL_ATTRIBUTE, parent.label)
        self._open.append(Element(tag, _names(attrs), parent, depth, label))
        self.page.elements.append(self._open[-1])
        self._depths[tag].append(depth)
        if tag in _BLOCK_TAGS:
            self._block_depths.append(depth)
        self._textless += tag in _NON_TEXT_TAGS

    def handle_endtag(self, tag):
        depths = self._depths[tag]
        if tag == "br":
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS and not self._textless:
            self._end_block()
        # An inline element's end tag does not close a block that was opened inside it.
        may_close_blocks = tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or "-" in tag
        if depths and (may_close_blocks or depths[-1] > self._block_depths[-1]):
            self._close_from(depths[-1])

    def handle_data(self, data):
        if self._textless:
            return
        self._parts.append(data)
        if data.strip():
            container = self._holder or self._open[-1]
            while container not in self._open[container.depth : container.depth + 1]:
                container = container.parent
            self._holder = container
            self._link_chars += len(data) if self._depths["a"] else 0

    def close(self):
        # A page may be truncated inside a tag or comment, which must not be flushed as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()
        for element in reversed(self.page.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars

    def _end_block(self):
        if self._holder:
            text = " ".join("".join(self._parts).split())
            block = Block(text, self._holder, min(self._link_chars, len(text)))
            self.page.blocks.append(block)
            self._holder.chars += len(text)
            self._holder.link_chars += block.link_chars
        self._parts, self._holder, self._link_chars = [], None, 0

    def _close_nearest(self, tags, scope_tags=()):
        def max_open_depth(tag_names):
            return max(
                (self._depths[tag][-1] for tag in tag_names if self._depths[tag]),
                default=0,
            )

        if (depth := max_open_depth(tags)) and depth > max_open_depth(scope_tags):
            self._close_from(depth)

    def _close_from(self, depth):
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in _BLOCK_TAGS:
                self._block_depths.pop()
            self._textless -= tag in _NON_TEXT_TAGS
