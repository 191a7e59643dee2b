"""Parse a web page into a tree of block elements and their visible text.

Inline markup creates no nodes; it only contributes text and links. Real pages omit and misplace end tags,
so elements are closed roughly as a browser would. Nothing here recurses, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

from lobbygraph.llm.element_names import (
    BOILERPLATE_WORDS,
    BoilerplateHint,
    classify_element,
    tokenize_element_names,
)
from lobbygraph.llm.plain_tags import PlainTagParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is excluded from the page text: code, embedded objects and controls.
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
TABLE_PART_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
BLOCK_TAGS = (HEADING_TAGS | TABLE_PART_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup legend li main menu nav ol p pre section summary table ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NEVER_OPEN_TAGS = VOID_TAGS | {"html", "head", "body"}
# For each start tag: the open elements it implicitly closes, and the containers that limit its scope.
_LISTS = ("ul", "ol", "dl", "menu", "table")
_CELLS = ("td", "th")
IMPLIED_END_TAGS = {
    "li": (("li",), _LISTS),
    "dd": (("dd", "dt"), _LISTS),
    "dt": (("dd", "dt"), _LISTS),
    "tr": (("tr",), ("table",)),
    "td": (_CELLS, ("table",)),
    "th": (_CELLS, ("table",)),
}
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
SENTENCE_ENDS = tuple(".!?…。！？؟।")
CLOSING_MARKS = "\"'’”»)] "


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text node between blocks if ``tag`` is empty. Counts cover the whole subtree.

    ``tags`` counts blocks and links. ``texts`` counts text nodes, ``sentences`` those that end a sentence,
    and ``headings`` those in a heading. ``headlines`` and ``mains`` count ``h1`` and ``main`` elements.
    """

    tag: str
    parent: Node | None = field(default=None, repr=False)
    hint: BoilerplateHint = BoilerplateHint.NONE
    is_header: bool = False
    classes: str = ""
    text: str = ""
    children: list[Node] = field(default_factory=list, repr=False)
    first_text: Node | None = field(default=None, repr=False)
    last_text: Node | None = field(default=None, repr=False)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    texts: int = 0
    sentences: int = 0
    headings: int = 0
    headlines: int = 0
    mains: int = 0

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars

    def path_to_body(self) -> list[Node]:
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with parents before children. The first node is the body."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but some versions of the parser reject them.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    for node in builder.nodes[1:]:
        node.parent.children.append(node)
    for node in reversed(builder.nodes[1:]):
        _add_counts_to_parent(node)
    return builder.nodes


def _add_counts_to_parent(node: Node) -> None:
    """Add a node's counts to its parent. Children must be visited in reverse document order."""
    parent = node.parent
    parent.first_text, parent.last_text = (
        node.first_text or parent.first_text,
        parent.last_text or node.last_text,
    )
    parent.chars += node.chars
    parent.link_chars += node.link_chars
    parent.tags += node.tags + bool(node.tag)
    parent.links += node.links
    parent.texts += node.texts
    parent.sentences += node.sentences
    parent.headings += node.headings
    parent.headlines += node.headlines
    parent.mains += node.mains


@dataclass(slots=True)
class _OpenElement:
    """An open element. ``block`` receives its content (None if hidden), and ``label`` flags inline boilerplate."""

    tag: str
    block: Node | None
    label: bool = False


class _TreeBuilder(PlainTagParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body")]
        self._open = [_OpenElement("", self.nodes[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._link_chars = self._links = self._before_labels = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            if tag in IMPLIED_END_TAGS:
                self._close_innermost(*IMPLIED_END_TAGS[tag])
            if self._depths["p"]:
                self._close_innermost(
                    ("p",), ("button", "noscript", "object", "svg", "template")
                )
            self._end_text()
        elif tag in NEVER_OPEN_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        elif tag == "a" and self._depths[tag]:
            self._close_inline(tag)
        self._depths[tag].append(len(self._open))
        self._open.append(
            self._opened(tag, {name: value or "" for name, value in attrs})
        )

    def handle_endtag(self, tag: str) -> None:
        if tag == self._open[-1].tag:
            self._close_last()
        elif tag in BLOCK_TAGS:
            self._close_innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        elif self._depths[tag]:
            self._close_inline(tag)
        if tag in BLOCK_TAGS:
            self._end_text()

    def handle_data(self, data: str) -> None:
        if self._open[-1].block is not None:
            self._text.append(data)
            if not (self._open[-1].label or data.isspace()):
                self._before_labels = len(self._text)
            if self._depths["a"]:
                self._link_chars += len(data.strip())

    def close(self) -> None:
        super().close()
        self._close_from(1)
        self._end_text()

    def _opened(self, tag: str, attributes: dict[str, str]) -> _OpenElement:
        block = self._open[-1].block
        is_label = self._open[-1].label
        if (
            block is None
            or tag in INVISIBLE_TAGS
            or attributes
            and _is_hidden(attributes)
        ):
            return _OpenElement(tag, None)
        # Class and ID names inside a heading often just repeat its text, and in a code block "comment" marks code.
        has_names = "class" in attributes or "id" in attributes or "role" in attributes
        names = (
            tokenize_element_names(attributes)
            if has_names and not self._innermost((*HEADING_TAGS, "pre", "code"))
            else []
        )
        if tag not in BLOCK_TAGS:
            self._links += tag == "a"
            if names and not is_label:
                is_label = (
                    any(tokens & BOILERPLATE_WORDS for tokens in names)
                    and classify_element(tag, names) == BoilerplateHint.FURNITURE
                )
            return _OpenElement(tag, block, is_label)
        hint = classify_element(tag, names)
        if tag in TABLE_PART_TAGS:
            hint = min(hint, BoilerplateHint.FAINT)
        semantic_tag = (
            attributes["role"] if attributes.get("role") in ("main", "article") else tag
        )
        is_header = hint > BoilerplateHint.FAINT and (
            tag == "header" or any("header" in tokens for tokens in names)
        )
        node = Node(
            semantic_tag,
            block,
            hint,
            is_header and hint < BoilerplateHint.FURNITURE,
            attributes.get("class", ""),
        )
        node.headlines, node.mains = int(semantic_tag == "h1"), int(
            semantic_tag == "main"
        )
        self.nodes.append(node)
        return _OpenElement(tag, node)

    def _close_inline(self, tag: str) -> None:
        """Close an inline element. If its end tag is misnested, blocks that started inside it stay open."""
        depth = self._depths[tag][-1]
        block = self._open[depth].block
        if block is None or block is self._open[-1].block:
            self._close_from(depth)
        else:
            self._open[self._depths[tag].pop()] = _OpenElement("", block)

    def _close_innermost(
        self, tags: Iterable[str], scope_tags: Iterable[str] = ()
    ) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            self._close_from(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        max_depth = 0
        for depths in map(self._depths.get, tags):
            if depths and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._close_last()

    def _close_last(self) -> None:
        tag = self._open[-1].tag
        if tag in BLOCK_TAGS:
            self._end_text()
        self._open.pop()
        if tag:
            self._depths[tag].pop()

    def _end_text(self) -> None:
        """Flush buffered text. Trailing inline boilerplate, e.g. a share label, is split off only after a sentence."""
        if not (self._text or self._links) or (block := self._open[-1].block) is None:
            return
        if self._before_labels == len(self._text):
            self._add_text(
                block, _join_and_collapse_whitespace(self._text), BoilerplateHint.NONE
            )
        else:
            text = _join_and_collapse_whitespace(self._text[: self._before_labels])
            labels = _join_and_collapse_whitespace(self._text[self._before_labels :])
            if text and labels and not _is_sentence(text):
                text = _join_and_collapse_whitespace(self._text)
                labels = ""
            self._add_text(block, text, BoilerplateHint.NONE)
            self._add_text(block, labels, BoilerplateHint.FURNITURE)
        self._text.clear()
        self._link_chars = self._links = self._before_labels = 0

    def _add_text(self, block: Node, text: str, hint: BoilerplateHint) -> None:
        if text:
            node = Node(
                "",
                block,
                hint,
                text=text,
                chars=len(text),
                tags=self._links,
                links=self._links,
                texts=1,
            )
            node.first_text = node.last_text = node
            node.link_chars = min(self._link_chars, len(text))
            node.headings = int(block.tag in HEADING_TAGS)
            node.sentences = int(not node.headings and _is_sentence(text))
            self.nodes.append(node)


def _join_and_collapse_whitespace(fragments: list[str]) -> str:
    return " ".join("".join(fragments).split())


def _is_sentence(text: str) -> bool:
    return text.rstrip(CLOSING_MARKS).endswith(SENTENCE_ENDS)


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(HIDDEN_STYLE.search(attributes["style"]))
