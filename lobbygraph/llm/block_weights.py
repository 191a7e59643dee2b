"""Weight each block's density by how strongly its names and structure suggest boilerplate.

Names alone are not conclusive. Articles also appear inside forms, widgets and blocks named
``sidebar-layout``, so a block structured like an article keeps enough weight to be selected.
"""

import re

from lobbygraph.llm.element_names import BoilerplateHint
from lobbygraph.llm.page_tree import Node

# A block weighted below DOUBTED counts as content only if it contains the densest subtree.
FULL = 1.0
DOUBTED = 0.5
POSSIBLE = 0.25
UNLIKELY = 0.02
NOTHING = 0.0

MAIN_CONTENT_TAGS = ("article", "main")
WRAPPER_TAGS = ("article", "div", "section")
# Maximum characters in an author line, and maximum links in a header before it counts as a menu.
SIGNATURE_CHARS, HEAD_LINKS = 60, 2
BYLINE = re.compile(r"(?:by|von|par|por) ", re.IGNORECASE)
COMMENT_SECTION_TITLE = re.compile(
    r"(?:\d+ |reader |user )?(?:comments|responses|replies|kommentare|commentaires|comentarios)[\W\d]*"
    r"|1 (?:comment|response|reply)|(?:leave|add|post) a (?:comment|reply)",
    re.IGNORECASE,
)


class BlockWeights:
    """Density weights for the nodes of a page.

    ``own`` maps each node to its weight, and ``least`` to the minimum weight on its path to the body.
    ``heads`` is the set of article headers.
    """

    def __init__(self, nodes: list[Node]) -> None:
        self._body = nodes[0]
        text_nodes = [node for node in nodes if node.text]
        self._next_text = dict(zip(text_nodes, text_nodes[1:]))
        main_nodes = _collect_subtree_nodes(
            nodes, {node for node in nodes if node.tag in MAIN_CONTENT_TAGS}
        )
        self.heads = {
            node
            for node in nodes
            if node.hint and self._is_head(node, node.parent in main_nodes)
        }
        self._bylines = {
            node
            for node in _collect_subtree_nodes(nodes, self.heads)
            if node.text and _is_signature(node)
        }

        hinted_nodes = _collect_subtree_nodes(
            nodes,
            {node for node in nodes if node.hint > BoilerplateHint.FAINT} - self.heads,
        )
        has_main = any(
            node.text or node.tag in MAIN_CONTENT_TAGS and not node.chars
            for node in main_nodes - hinted_nodes
        )
        self._article_elsewhere = has_main or any(
            self._titles(node, hinted_nodes) for node in nodes if node.tag == "h1"
        )

        comments = {
            block
            for node in nodes
            if len(node.children) > 1
            for block in _find_trailing_comments(node)
        }
        self.own = {
            node: min(self._weight(node), UNLIKELY if node in comments else FULL)
            for node in nodes
        }
        self.least = {}
        for node in nodes:
            self.least[node] = min(self.own[node], self.least.get(node.parent, FULL))

    def _weight(self, node: Node) -> float:
        if not node.hint or node in self.heads:
            return NOTHING if node in self._bylines else FULL
        is_section = node.texts > node.headings > 0 or node.tag in (
            *MAIN_CONTENT_TAGS,
            "section",
        )
        if (
            node.hint == BoilerplateHint.FAINT
            or node.hint == BoilerplateHint.PARTLY
            and is_section
        ):
            return DOUBTED
        if (
            node.mains
            or node.headlines == self._body.headlines == 1
            and node.texts > 1
            and not node.is_header
        ):
            return DOUBTED
        if node.texts < 2 or not node.sentences and (node.is_header or not is_section):
            return NOTHING
        if node.hint == BoilerplateHint.FURNITURE:
            return (
                UNLIKELY
                if node.tag in WRAPPER_TAGS and not self._article_elsewhere
                else NOTHING
            )
        if self._article_elsewhere:
            return UNLIKELY
        return DOUBTED if 2 * node.plain_chars > self._body.plain_chars else POSSIBLE

    def _is_head(self, node: Node, in_article: bool) -> bool:
        """Return whether the node is an article header (title and lead) rather than the site header."""
        if in_article:
            return node.is_header or node.headlines > 0 and node.texts <= 2
        if (
            not (node.is_header and node.headings and node.links <= HEAD_LINKS)
            or node.parent is self._body
        ):
            return False
        next_text = self._next_text.get(node.last_text)
        return next_text is not None and not (
            next_text.headings or next_text.link_chars == next_text.chars
        )

    def _titles(self, node: Node, hinted_nodes: set[Node]) -> bool:
        """Return whether a sentence directly follows the headline and neither is hinted as boilerplate."""
        next_text = self._next_text.get(node.last_text)
        return (
            next_text is not None
            and next_text.sentences > 0
            and hinted_nodes.isdisjoint((node, next_text))
        )


def find_repeated_children(block: Node) -> list[Node]:
    """Return a wrapper's non-empty children if they share a wrapper tag and have no headings, as in a comment list."""
    children = [child for child in block.children if child.chars]
    same_wrapper_tag = (
        len({child.tag for child in children}) == 1 and children[0].tag in WRAPPER_TAGS
    )
    return (
        children
        if block.tag in WRAPPER_TAGS and same_wrapper_tag and not block.headings
        else []
    )


def _collect_subtree_nodes(nodes: list[Node], roots: set[Node]) -> set[Node]:
    subtree_nodes = set(roots)
    for node in nodes:
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


def _find_trailing_comments(parent: Node) -> list[Node]:
    """Return trailing children after prose that are user posts or fall under a title such as "3 comments"."""
    blocks = [child for child in parent.children if child.chars]
    comments = []
    sentences_before, at_end = parent.sentences, True
    for index, block in reversed(list(enumerate(blocks))):
        sentences_before -= block.sentences
        if not sentences_before:
            break
        if (
            not block.first_text.links
            and COMMENT_SECTION_TITLE.fullmatch(block.first_text.text)
            and _may_be_title(block)
        ):
            return blocks[index:]
        if at_end and _contains_posts(block):
            comments.append(block)
        elif block.headings and not block.hint:
            break
        else:
            at_end = at_end and bool(block.hint)
    return comments


def _may_be_title(block: Node) -> bool:
    return (
        block.first_text.headings > 0 or block.tag in WRAPPER_TAGS and block.texts > 1
    )


def _contains_posts(block: Node) -> bool:
    """Detect user posts: either the first has a linked author line, or there are several and all have author lines."""
    posts = find_repeated_children(block) or [block]
    first_line = block.first_text
    signed_posts = [
        post
        for post in posts
        if post.texts > 1 and post.sentences and _is_signature(post.first_text)
    ]
    has_author_link = (
        posts[0] in signed_posts
        and first_line.links > 0
        and not BYLINE.match(first_line.text)
    )
    return (
        block.tag in WRAPPER_TAGS
        and not block.headings
        and (has_author_link or len(signed_posts) == len(posts) > 1)
    )


def _is_signature(line: Node) -> bool:
    is_heading_or_item = line.headings > 0 or line.parent.tag in (
        "li",
        "td",
        "th",
        "dt",
    )
    return (
        line.chars <= SIGNATURE_CHARS and not line.sentences and not is_heading_or_item
    )
