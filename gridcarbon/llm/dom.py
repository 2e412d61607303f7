"""Lenient DOM parser for a page's visible content, built on the standard library's HTML tokenizer."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tag names grouped by HTML parsing and rendering behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = (HEADING_TAGS | CONTAINER_TAGS).union(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strong sub sup tt u".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Maps a start tag to the open block elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
}


@dataclass(slots=True, eq=False, repr=False)
class Node:
    """An element, or a text node if `tag` is empty. `number` is its index in document order."""

    number: int
    parent: Node | None
    tag: str = ""
    text: str = ""
    attributes: dict[str, str | None] = field(default_factory=dict)
    block: Node | None = None

    def path(self) -> Iterator[Node]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_html(html: str) -> list[Node]:
    """Return the visible nodes in document order, body first. Tolerates malformed markup."""
    builder = _TreeBuilder()
    # Browsers parse a marked section as a comment, but some versions of the tokenizer raise on it.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Node(0, None, "body")
        self.current.block = self.current
        self.nodes = [self.current]
        self.open_by_tag: dict[str, list[Node]] = defaultdict(list)
        self.hiding: Node | None = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag == "a":
            self.handle_endtag("a")
        elif (
            tag in BLOCK_TAGS
            and tag != "br"
            and not (self.hiding and self.hiding.tag in _INVISIBLE_TAGS)
        ):
            self.handle_endtag("p")
            while self.current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(self.current.block)
        node = Node(len(self.nodes), self.current, tag, attributes=dict(attrs))
        node.block = node if tag in BLOCK_TAGS else self.current.block
        is_hidden = tag in _INVISIBLE_TAGS or (attrs and _is_hidden(node.attributes))
        if not (is_hidden or self.hiding):
            self.nodes.append(node)
        if tag not in _VOID_TAGS:
            self.open_by_tag[tag].append(node)
            self.current = node
            if is_hidden and not self.hiding:
                self.hiding = node

    def handle_endtag(self, tag: str) -> None:
        open_nodes = self.open_by_tag.get(tag)
        if open_nodes and (
            tag not in _FORMATTING_TAGS or open_nodes[-1].block is self.current.block
        ):
            self._close_through(open_nodes[-1])

    def handle_data(self, data: str) -> None:
        if not self.hiding:
            parent = self.current
            self.nodes.append(
                Node(len(self.nodes), parent, text=data, block=parent.block)
            )

    def _close_through(self, target: Node) -> None:
        while self.current is not target.parent:
            if self.open_by_tag[self.current.tag].pop() is self.hiding:
                self.hiding = None
            self.current = self.current.parent


def _is_hidden(attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
