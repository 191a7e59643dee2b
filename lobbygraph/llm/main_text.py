"""Main text extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Main content has
many characters per tag and little link text. It is located at the node with the highest sum of child
densities. The minimum density on the path from that node to the body is the threshold that any
additional content must meet.

Densities are computed on the full page. Naming and structural patterns that suggest boilerplate only
reduce a block's weight in the density sum (``block_weights``). The selected content node and its
ancestors are never removed.
"""

import math
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame

from lobbygraph.llm.block_weights import (
    DOUBTED,
    FULL,
    BlockWeights,
    find_repeated_children,
)
from lobbygraph.llm.documents import nondeterministic_udf, sanitize_text
from lobbygraph.llm.page_tree import HEADING_TAGS, Node, parse_page

# Minimum density sum for a subtree to qualify as content, as a fraction of the highest sum.
MIN_SHARE = 0.25
# Elements that can be part of an article but never the whole article.
FRAGMENT_TAGS = HEADING_TAGS.union("blockquote dd dl figure li ol p pre ul".split())
# Minimum link count and link text ratio for a menu. Blocks above the density threshold are exempt.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8
# At or above this link text ratio, a block with a boilerplate-like name must meet the density threshold.
SUSPECT_LINK_RATIO = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article text extracted from each page's full ``html``.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in document order. Null pages, empty pages and pages without an article yield
    an empty string. Malformed markup is parsed on a best-effort basis. Density ties go to the first
    subtree. Rows are processed independently, in linear time and memory, with no shuffle. An existing
    ``text`` column is overwritten, and empty input returns an empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html.as_py()) for html in batch], pa.string()
        )

    return pages.withColumn(
        "text", nondeterministic_udf(extract_batch, "string")(sanitize_text("html"))
    )


def html_to_main_text(html: str) -> str:
    return " ".join(
        node.text for node in DensityTree(parse_page(html)).content() if node.text
    )


class DensityTree:
    """DOM tree with each node's composite ``density`` and weighted sum of child densities (``sums``)."""

    def __init__(self, nodes: list[Node]) -> None:
        self._nodes = nodes
        self._body = nodes[0]
        self._weights = BlockWeights(nodes)
        self.density = {node: _composite_density(node, self._body) for node in nodes}
        self.sums = dict.fromkeys(nodes, 0.0)
        for node in nodes[1:]:
            self.sums[node.parent] += self._weights.least[node] * self.density[node]

        # The node with the highest density sum in each subtree, with ties broken by document order.
        self._best = {}
        for node in reversed(nodes):
            self._best[node] = max(
                [node, *map(self._best.get, node.children)], key=self.sums.get
            )

        headlines = [
            node
            for node in nodes
            if node.tag == "h1" and self._weights.least[node] >= DOUBTED
        ]
        self._headline_path = headlines[0].path_to_body() if len(headlines) == 1 else []

    def content(self) -> list[Node]:
        """The nodes of the chosen subtrees in page order, without the furniture inside them."""
        path = self._winner().path_to_body()
        threshold = min(map(self.density.get, path))
        path_nodes = set(path)
        container = _find_container(path)
        roots = {
            container,
            *self._dense_kin(container, path_nodes, threshold),
            *self._under_title(container),
        }
        # Include the low-density parts of an enclosing <article>, such as its tables.
        roots.update([node for node in path if node.tag == "article"][-1:])

        selected = {}
        for node in self._nodes:
            if node in roots or node.parent in selected:
                is_protected = node in path_nodes and node.plain_chars > 0
                if is_protected or not (
                    self._is_menu(node, threshold)
                    or self._is_furniture(node, path[0], threshold)
                ):
                    selected[node] = None
        return list(selected)

    def _winner(self) -> Node:
        """Return the node with the highest density sum, preferring a comparable one under the headline.

        A lead paragraph alone does not qualify, and a candidate never overrides a denser sibling block.
        """
        best = self._best[self._body]
        container = _find_enclosing_block(best.path_to_body())
        for ancestor in self._headline_path[1:]:
            if ancestor.parent is container.parent:
                break
            candidate = self._best[ancestor]
            has_body = ancestor.texts > self._headline_path[0].texts + 1
            if has_body and self.sums[candidate] >= MIN_SHARE * self.sums[best]:
                return candidate
        return best

    def _dense_kin(
        self, container: Node, path_nodes: set[Node], threshold: float
    ) -> list[Node]:
        """Find other containers with the same tag and classes whose whole path from the body meets the threshold.

        Sibling sections and sibling blocks of the same class are included regardless of density.
        """
        is_distinctive = container.classes or container.tag == "section"
        dense_nodes, matches = {None}, []
        for node in self._nodes:
            is_eligible = node in path_nodes or self._weights.own[node] >= DOUBTED
            if (
                node.parent in dense_nodes
                and self.density[node] >= threshold
                and is_eligible
            ):
                dense_nodes.add(node)
            if (node.tag, node.classes) == (
                container.tag,
                container.classes,
            ) and node not in path_nodes:
                best = self._best[node]
                is_significant = (
                    node in dense_nodes
                    and self.sums[best] >= MIN_SHARE * self.sums[self._best[container]]
                )
                if (
                    is_significant
                    and best.chars == node.chars
                    or is_distinctive
                    and node.parent is container.parent
                ):
                    matches.append(node)
        return matches

    def _under_title(self, container: Node) -> list[Node]:
        """If a title precedes the container, return the siblings from the title up to it and any later paragraphs."""
        if container.parent is None or not container.chars:
            return []
        siblings = container.parent.children
        headline_nodes = set(self._headline_path)
        index = siblings.index(container)
        container_level = _leading_heading_level(container)

        def is_title(node: Node) -> bool:
            is_heading = node.tag in HEADING_TAGS or node in self._weights.heads
            return (
                node in headline_nodes
                or node.tag == "h1"
                or is_heading
                and _leading_heading_level(node) < container_level
            )

        leading = list(dropwhile(lambda node: not is_title(node), siblings[:index]))
        if not leading or container.parent is self._body:
            return leading
        return leading + [
            node
            for node in siblings[index + 1 :]
            if node.tag in FRAGMENT_TAGS or node.tag == "table"
        ]

    def _is_furniture(self, node: Node, content_node: Node, threshold: float) -> bool:
        """Check for boilerplate: a conclusive name, a sparse link-heavy suspect block, or low-scoring trailing posts."""
        weight = self._weights.own[node]
        if weight < FULL:
            is_sparse = (
                weight * self.density[node] < threshold
                and node.link_chars >= SUSPECT_LINK_RATIO * node.chars
            )
            return weight < DOUBTED or is_sparse
        ends_article = (
            node.parent
            and node.parent.tag == "article"
            and node.last_text is node.parent.last_text
        )
        posts = find_repeated_children(node) if ends_article else []
        has_low_score = (
            self.sums[self._best[node]] < MIN_SHARE * self.sums[content_node]
        )
        return (
            len(posts) > 1 and has_low_score and all(post.sentences for post in posts)
        )

    def _is_menu(self, node: Node, threshold: float) -> bool:
        is_link_heavy = (
            node.links >= MENU_LINKS and node.link_chars >= MENU_LINK_SHARE * node.chars
        )
        return is_link_heavy and self.density[node] <= threshold


def _find_enclosing_block(path: list[Node]) -> Node:
    return next(node for node in path if node.tag and node.tag not in FRAGMENT_TAGS)


def _find_container(path: list[Node]) -> Node:
    """Return the block enclosing the content node, expanded to any wrappers that add no text."""
    char_count = _find_enclosing_block(path).chars
    return [node for node in path if node.chars == char_count][-1]


def _leading_heading_level(node: Node) -> int:
    """Return the level of the block's leading heading, or 7 if it does not start with one."""
    return (
        int(node.first_text.parent.tag[1])
        if node.chars and node.first_text.headings
        else 7
    )


def _composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, scaled by a log factor that is large for plain text and near 0 for link-only text.

    Zero counts are clamped to 1 to avoid division by zero or a logarithm base of 1.
    """
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    links = max(node.links, 1)
    link_penalty = node.chars / max(node.plain_chars, 1) * node.link_chars
    base = math.log(
        link_penalty + max(body.link_chars / body.chars * node.chars, 1) + math.e
    )
    return node.chars / tags * math.log(node.chars / link_chars * tags / links, base)
