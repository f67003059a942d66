"""Lenient HTML parser that builds a flat node list, so deep nesting cannot overflow the stack."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML element categories: void (no content), never rendered as text, and block-level.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)

# Elements a start tag implicitly closes when they are the innermost block. Any block closes a "p".
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# int() rejects strings with thousands of digits, and a reference this long is not a valid character.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element or, if ``tag`` is empty, a text node whose ``block`` identifies its text block.

    Nodes are stored in document order. Node ``i`` has descendants ``i + 1`` to ``end``, exclusive.
    """

    tag: str
    attributes: dict[str, str | None]
    parent: int
    end: int
    text: str = ""
    block: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into its visible nodes. The first is always the body, even if the tag is absent."""
    parser = _DomParser()
    # The trailing space flushes the final text. Calling close() instead would rescan the page for
    # every unterminated tag or comment, which browsers simply drop.
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html) + " ")
    while parser.open:
        parser.end_innermost()
    return parser.nodes


class _DomParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", {}, 0, 0)]
        # Stack of open elements: (tag, node index or None if invisible, innermost block tag).
        self.open: list[tuple[str, int | None, str]] = [("body", 0, "body")]
        self.n_open = Counter()
        self.block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            while self.open[-1][2] == "p" or self.open[-1][2] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(self.open[-1][2])
        elif tag == "a":
            self.handle_endtag("a")
        _, parent, innermost_block = self.open[-1]
        attributes = dict(attrs)
        is_visible = (
            parent is not None
            and tag not in INVISIBLE_TAGS
            and not _is_hidden(attributes)
        )
        self.block += is_visible and (tag in BLOCK_TAGS or tag == "br")
        if tag in VOID_TAGS:
            return
        innermost_block = (
            tag if tag in BLOCK_TAGS or tag in INVISIBLE_TAGS else innermost_block
        )
        self.open.append(
            (tag, len(self.nodes) if is_visible else None, innermost_block)
        )
        self.n_open[tag] += 1
        if is_visible:
            self.nodes.append(Node(tag, attributes, parent, 0))

    def handle_endtag(self, tag: str) -> None:
        if self.n_open[tag]:
            while self.end_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        parent = self.open[-1][1]
        if parent is not None:
            self.nodes.append(
                Node("", {}, parent, len(self.nodes) + 1, data, self.block)
            )

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The base implementation rejects most variants."""
        return self.parse_bogus_comment(i)

    def end_innermost(self) -> str:
        tag, node_idx, _ = self.open.pop()
        self.n_open[tag] -= 1
        if node_idx is not None:
            self.nodes[node_idx].end = len(self.nodes)
            self.block += tag in BLOCK_TAGS
        return tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDING_STYLE.search(style))
