"""Parse HTML, including malformed markup, into a tree of block elements with text blocks as leaves."""

import re
from dataclasses import dataclass
from html import unescape

# Inline tags do not split a text block, void tags have no content, and text inside non-content tags is skipped.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby "
    "s samp select small span strike strong sub sup svg time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas label object select svg video".split()
)
CONTROL_TAGS = frozenset("button input select".split())
_IGNORED_TAGS = frozenset(("html", "head", "body"))

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# These numeric entities are far outside the Unicode range, and Python rejects integers with thousands of digits.
_OVERSIZED_ENTITY_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_PATTERN = re.compile(
    r"""\A(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|aria-hidden=["']?true|display:\s*none|visibility:\s*hidden""",
    re.IGNORECASE,
)


@dataclass(slots=True)
class Node:
    """A block element, or a text block if ``text`` is set. Nodes are stored in document order, root first."""

    parent: int
    depth: int
    tag: str
    attributes: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, 0, "body")]
        # Stack of open elements: (tag, index of the nearest block element, skip_text, in_link).
        self.open = [("body", 0, False, False)]
        self.open_counts: dict[str, int] = {}
        self.pieces: list[str] = []
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        _, _, skip_text, in_link = self.open[-1]
        if not skip_text:
            self.pieces.append(
                unescape(_OVERSIZED_ENTITY_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if in_link:
                self.link_chars += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                parent_index = self.open[-1][1]
                parent = self.nodes[parent_index]
                self.nodes.append(
                    Node(
                        parent_index,
                        parent.depth + 1,
                        parent.tag,
                        "",
                        text,
                        min(self.link_chars, len(text)),
                    )
                )
            self.pieces, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in CONTROL_TAGS:
            self.nodes[self.open[-1][1]].controls += 1
        if tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or (tag in NON_CONTENT_TAGS and attributes.endswith("/")):
            return
        hidden = tag in NON_CONTENT_TAGS or bool(
            attributes and _HIDDEN_PATTERN.search(attributes)
        )
        # Inside a skipped element, only a start tag matching the current block can implicitly close it.
        is_block = tag not in INLINE_TAGS and (
            not self.open[-1][2] or self.nodes[self.open[-1][1]].tag == tag
        )
        if is_block:
            self.end_block()
            while (
                current_tag := self.nodes[self.open[-1][1]].tag
            ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.end(current_tag)
        _, block_index, skip_text, in_link = self.open[-1]
        if is_block:
            self.nodes.append(
                Node(block_index, self.nodes[block_index].depth + 1, tag, attributes)
            )
            block_index = len(self.nodes) - 1
        self.open.append(
            (
                tag,
                block_index,
                skip_text or hidden,
                in_link or (tag == "a" and "href" in attributes.lower()),
            )
        )
        self.open_counts[tag] = self.open_counts.get(tag, 0) + 1

    def end(self, tag: str) -> None:
        if not self.open_counts.get(tag):
            return
        while True:
            current_tag, block_index, _, _ = self.open[-1]
            if block_index != self.open[-2][1]:
                if tag in INLINE_TAGS:
                    return
                self.end_block()
            self.open.pop()
            self.open_counts[current_tag] -= 1
            if current_tag == tag:
                return


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes, skipping the content of scripts, styles, comments, controls and hidden elements.

    Entities are decoded, whitespace within a block is collapsed, and ``<br>`` ends a block. Missing end tags are
    inferred and unmatched ones are ignored.
    """
    builder, offset = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        start, end = match.span()
        if start > offset:
            builder.add_text(html[offset:start])
        offset = end
        _, closing, tag, attributes = match.groups()
        if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
            if closing:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
    builder.add_text(html[offset:])
    builder.end_block()
    return builder.nodes
