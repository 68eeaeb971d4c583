"""A small tolerant HTML reader that keeps what text extraction needs: the tree, classes and text."""

from __future__ import annotations

import re
from html import unescape

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""",
    re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stay within a line of text; all others separate blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements whose content is not HTML.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: An element that its own kind, or a block in the case of a paragraph, ends.
ENDS_ITSELF = frozenset("li dt dd tr td th option p".split())
KEEPS_PARAGRAPH = INLINE | VOID | frozenset("button object map ruby rt rp svg".split())
#: Elements that a page has around or above its own text.
MAIN = frozenset(["h1", "main"])
#: Elements nested deeper than this become neighbours.
DEEPEST = 200
#: No end tag and no implied end reaches past these.
SCOPES = frozenset("table ul ol dl article main section aside nav body html div".split())


class Node:
    """An element: its tag, the words of each class, id and role, and its children, which are nodes and strings."""

    __slots__ = ("tag", "names", "symbol", "children", "holds_heading")

    def __init__(self, tag: str, names: frozenset[tuple[str, ...]] = frozenset(), symbol: str = ""):
        self.tag, self.names, self.symbol, self.children = tag, names, symbol or tag, []
        #: Whether the page's main heading or main element lies within.
        self.holds_heading = False


def _element(tag: str, rest: str) -> Node:
    names, classes = [], ""
    if rest and not rest.isspace():
        for name, *values in ATTRIBUTE.findall(rest):
            value = "".join(values).lower()
            names += [tuple(re.findall("[a-z]+", n)) for n in value.split()] if value else [(name.lower(),)]
            if name.lower() == "class":
                classes = ".".join(sorted(value.split()))
    return Node(tag, frozenset(filter(None, names)), f"{tag}.{classes}" if classes else tag)


def parse(html: str) -> Node:
    """The tree of a page; unclosed, misplaced and unknown tags never fail."""
    root = Node("#page")
    stack, at = [root], 0

    def close(tag: str, up_to: frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                del stack[i:]
                return
            if stack[i].tag in up_to:
                return

    while found := TOKEN.search(html, at):
        if found.start() > at:
            stack[-1].children.append(unescape(html[at : found.start()]))
        at = found.end()
        if found["tag"] is None:
            continue
        tag = found["tag"].lower()
        if found["end"]:
            # The end of a container closes what is open in it; that of a lesser element stays within its container.
            close(tag, frozenset() if tag in SCOPES else SCOPES)
            continue
        if tag not in KEEPS_PARAGRAPH:
            close("p", SCOPES)
        if tag in ENDS_ITSELF:
            close(tag, SCOPES)
        node = _element(tag, found["rest"])
        stack[-1].children.append(node)
        if tag in MAIN:
            for around in stack:
                around.holds_heading = True
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>|\Z", re.I).search(html, at)
            at = end.end()
        elif tag not in VOID and len(stack) < DEEPEST:
            stack.append(node)
    stack[-1].children.append(unescape(html[at:]))
    return root
