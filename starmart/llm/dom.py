"""A lenient HTML parser that extracts only the block structure and the visible text."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their role in text extraction, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tokens in a class, id or role attribute that indicate boilerplate around the main content.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

TEXT_NODE_TAG = "#text"

_MAX_DEPTH = 100
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """A block element with ``children``, or adjacent text-only siblings sharing a tag and names."""

    tag: str
    names: str
    """The sorted, space-separated tokens of the class, id and role attributes."""
    blocks: list[tuple[str, int]]
    """The text and link character count of each merged text-only element."""
    children: list["Node"]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    @classmethod
    def restored(cls, serialised: list) -> "Node":
        """Deserialise a tree from its nested-list JSON representation."""
        tag, names, blocks, children = serialised
        return cls(tag, names, blocks, [cls.restored(child) for child in children])


def parse_page(html: str) -> Node:
    """Parse HTML into a tree, tolerating unclosed or unmatched tags and flattening deep nesting."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    return builder.finish()


class _OpenElement(NamedTuple):
    tag: str
    is_node: bool
    is_unread: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._path = [Node("body", "", [], [])]
        self._open: list[_OpenElement] = []
        self._open_tags: Counter[str] = Counter()
        self._unread = 0
        self._text: list[str] = []
        self._in_link = False
        self._linked = 0

    def finish(self) -> Node:
        self.close()
        while self._open:
            self._close_last()
        self._end_text()
        return self._path[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        attributes = dict(attrs)
        is_block = tag in _BLOCK_TAGS
        raw_names = " ".join(
            attributes.get(attr) or "" for attr in ("class", "id", "role")
        )
        name_tokens = {token.lower() for token in _NAME_PART.findall(raw_names)}
        if is_block and not self._unread:
            while self._path[-1].tag == "p" or self._path[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_last()
            self._end_text()
        is_ignored = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
            or (not is_block and not name_tokens.isdisjoint(BOILERPLATE_NAMES))
        )
        self._unread += is_ignored
        is_node = is_block and not self._unread and len(self._path) < _MAX_DEPTH
        if is_node:
            self._path.append(Node(tag, " ".join(sorted(name_tokens)), [], []))
        if tag == "a":
            self._in_link = "href" in attributes
        self._open.append(_OpenElement(tag, is_node, is_ignored))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        is_block = tag in _BLOCK_TAGS
        if not self._open_tags[tag]:
            self.handle_data(" " if is_block or tag == "br" else "")
            return
        while is_block or not self._open[-1].is_node:
            if self._close_last() == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._text.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, because the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def _close_last(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in _BLOCK_TAGS and not self._unread:
            self._end_text()
        self._unread -= element.is_unread
        self._in_link &= element.tag != "a"
        if element.is_node:
            node = self._path.pop()
            if len(node.children) == 1 and node.children[0].tag == TEXT_NODE_TAG:
                self._append(Node(node.tag, node.names, node.children[0].blocks, []))
            elif node.children:
                self._append(node)
        return element.tag

    def _end_text(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self._append(
                Node(TEXT_NODE_TAG, "", [(text, min(self._linked, len(text)))], [])
            )
        self._text, self._linked = [], 0

    def _append(self, node: Node) -> None:
        siblings = self._path[-1].children
        if (
            node.blocks
            and siblings
            and siblings[-1].blocks
            and siblings[-1][:2] == node[:2]
        ):
            siblings[-1].blocks.extend(node.blocks)
        else:
            siblings.append(node)
