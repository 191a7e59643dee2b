"""Classify HTML elements as boilerplate based on their tag, class, id and role."""

import re
from enum import IntEnum

# In order: words that always indicate boilerplate, words for containers that may also wrap the article,
# words that could equally be an article's topic, and words that only describe position or layout.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alertdialog breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer menubar nav navbar navigation newsletter pager "
    "pagination popup promo replies respond share sharing signup sponsor sponsored subscribe toolbar topbar".split()
)
FRAME_WORDS = frozenset("banner dialog header masthead modal sidebar widget".split())
AMBIGUOUS_WORDS = frozenset("alert menu notice related search social".split())
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons col column container content entry form global "
    "icons inner item items left link links list main outer page panel post posts primary right secondary section "
    "site slot stories text thread top unit wrap wrapper".split()
)
# Names that describe a state or a topic, such as has-sidebar and tag-social, say nothing about the element.
DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S+")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BoilerplateHint(IntEnum):
    """Strength of the boilerplate signal, from weakest to strongest.

    Examples for the levels above NONE, in order: ``related-work``, ``comments-open``, ``left-sidebar``, ``ad-slot``.
    """

    NONE = 0
    FAINT = 1
    PARTLY = 2
    FRAME = 3
    FURNITURE = 4


TAG_HINTS = dict.fromkeys(("form", "header"), BoilerplateHint.FRAME) | dict.fromkeys(
    ("aside", "dialog", "footer", "menu", "nav"), BoilerplateHint.FURNITURE
)


def tokenize_element_names(attributes: dict[str, str]) -> list[set[str]]:
    """Split each class name, the id and the role into a set of lowercase words."""
    names = " ".join(attributes.get(attr, "") for attr in ("class", "id", "role"))
    return [
        {word.lower() for word in NAME_WORD.findall(name)}
        for name in DESCRIPTIVE_NAME.sub("", names).split()
    ]


def classify_element(tag: str, names: list[set[str]]) -> BoilerplateHint:
    tag_hint = TAG_HINTS.get(tag, BoilerplateHint.NONE)
    return max(tag_hint, *map(_classify_name, names)) if names else tag_hint


def _classify_name(words: set[str]) -> BoilerplateHint:
    keywords = words - LAYOUT_WORDS
    unknown = keywords - BOILERPLATE_WORDS - FRAME_WORDS - AMBIGUOUS_WORDS
    if keywords == unknown:
        return BoilerplateHint.NONE
    if unknown:
        # "widget" is a weak signal because page builders apply it to ordinary paragraphs.
        return (
            BoilerplateHint.FAINT
            if keywords - unknown <= AMBIGUOUS_WORDS | {"widget"}
            else BoilerplateHint.PARTLY
        )
    return (
        BoilerplateHint.FRAME if keywords <= FRAME_WORDS else BoilerplateHint.FURNITURE
    )
