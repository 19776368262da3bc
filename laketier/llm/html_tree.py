"""A lenient HTML parser that builds an element tree with a hash of each subtree.

Parsing takes linear time and does not recurse, even on deeply nested or malformed markup.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from html import unescape

from xxhash import xxh3_64_intdigest

# Tag names grouped by their role in the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
LIST_TAGS = set("dl figure hgroup ol table tbody tfoot thead tr ul".split())
CONTAINER_TAGS = set(
    "address article aside body center details dialog div fieldset footer form header html main "
    "menu nav section summary".split()
)
BLOCK_TAGS = PROSE_TAGS | LIST_TAGS | CONTAINER_TAGS
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_MAIN_ROLE_PATTERN = re.compile(r"""\srole\s*=\s*["']?main(?![\w-])""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


class Element:
    """An HTML element whose ``children`` are elements and decoded text, in document order.

    ``chars`` is the text length of the whole subtree, and ``own_chars`` that of the element itself.
    ``digest`` hashes the subtree's tag names and text. Attributes are excluded, so a menu keeps its
    digest regardless of which entry is marked as active. ``heading`` is the heading that starts the
    subtree's text, and ``article`` is the closest ``<article>`` element, including this one.
    """

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.children: list[Element | str] = []
        self.chars = self.own_chars = self.link_chars = self.links = self.digest = 0
        self.article = self if tag == "article" else parent and parent.article
        self.heading = self if tag in HEADING_TAGS else None
        self.is_code = tag == "span" and (
            parent.is_code or parent.tag in ("code", "pre")
        )
        self.is_main = tag == "main" or (
            "main" in attributes and bool(_MAIN_ROLE_PATTERN.search(attributes))
        )
        self.holds_title = tag == "h1" or self.is_main
        self.is_deleted = False

    @property
    def plain_chars(self) -> int:
        """The number of characters in the subtree, excluding link text."""
        return self.chars - self.link_chars

    @cached_property
    def wording(self) -> str:
        """The result of ``text()``, cached on first access and unaffected by later deletions."""
        return self.text()

    def kept(self) -> Iterator["Element"]:
        """Yield this element and its descendants in document order, skipping deleted subtrees.

        Deleting a yielded element during iteration also skips its descendants.
        """
        stack = [self]
        while stack:
            element = stack.pop()
            if not element.is_deleted:
                yield element
            if not element.is_deleted:
                stack += [
                    child
                    for child in element.children[::-1]
                    if not isinstance(child, str)
                ]

    def text(self) -> str:
        """Return the non-deleted text, with single spaces between words and between blocks."""
        parts, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                sep = " " if node.block is node else ""
                stack += [sep] if node.is_deleted else [sep, *node.children[::-1], sep]
        return " ".join("".join(parts).split())

    def finish(self) -> None:
        """Aggregate child statistics and compute the digest, once all children are parsed."""
        parts = [self.tag]
        for child in self.children:
            if isinstance(child, str):
                if text := " ".join(child.split()):
                    self.chars += len(text)
                    self.own_chars += len(text)
                    parts.append(text)
            elif child.chars:
                if not (self.chars or self.heading):
                    self.heading = child.heading
                self.chars += child.chars
                self.link_chars += child.link_chars
                self.links += child.links
                self.holds_title |= child.holds_title
                parts.append(str(child.digest))
        if self.tag == "a":
            self.link_chars, self.links = self.chars, 1
        self.digest = xxh3_64_intdigest("\0".join(parts).encode()) >> 1


def parse(html: str) -> Element:
    """Parse a page into a tree with one root, dropping comments, scripts, styles and the title."""
    root = current = Element("", "", None)
    open_tags: Counter[str] = Counter()

    def close_tag(tag: str) -> None:
        nonlocal current
        while True:
            closed, current = current, current.parent
            closed.finish()
            open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    for tag, is_end_tag, content in _tokenize(html):
        if not tag:
            current.children.append(content)
        elif tag in VOID_TAGS:
            current.children.append(" " if tag in ("br", "hr") else "")
        elif is_end_tag:
            # An inline end tag never closes a block, as in "<b><p>one</b> two</p>".
            if open_tags[tag] and (tag in BLOCK_TAGS or current.block is not current):
                close_tag(tag)
        else:
            if tag in BLOCK_TAGS and current.block.tag == "p":
                close_tag("p")
            for implied_end_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if implied_end_tag in (current.tag, current.block.tag):
                    close_tag(implied_end_tag)
            current = Element(tag, content, current)
            current.parent.children.append(current)
            open_tags[tag] += 1
            if content.endswith("/") and tag not in BLOCK_TAGS and tag != "a":
                close_tag(tag)
    close_tag("")
    return root


def _tokenize(html: str) -> Iterator[tuple[str, bool, str]]:
    """Yield tags as (name, is_end_tag, attributes) and text as ("", False, text)."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield "", False, unescape(html[position : match.start()])
        position = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in RAW_TEXT_TAGS and not slash and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            yield tag, bool(slash), attributes
    yield "", False, unescape(html[position:])
