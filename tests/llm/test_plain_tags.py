"""Tests for the parser's fast path for well-formed tags. The markup is synthetic and often deliberately malformed."""

import random
from html.parser import HTMLParser

import pytest

from lobbygraph.llm.main_text import html_to_main_text
from lobbygraph.llm.plain_tags import PlainTagParser

TAGS = "p DIV a br x-y script style title textarea".split()
ATTRIBUTES = [
    " hidden",
    ' CLASS="a&amp;b"',
    " id='a>b'",
    " href=/a/",
    ' x=""',
    " x=",
    ' x = "1"',
    ' x="',
    "/",
    "\xa0",
]
MARKUP_FRAGMENTS = [
    "<",
    ">",
    "</",
    "</>",
    "</ p>",
    "<!--",
    "-->",
    "<?x>",
    "&#",
    "&amp",
    " word ",
    "\n",
    '"',
    "\x00",
]


def collect_parser_events(parser: HTMLParser, markup: str) -> list[tuple]:
    events = []
    for kind in ("starttag", "startendtag", "endtag", "data", "comment", "pi"):
        setattr(
            parser,
            f"handle_{kind}",
            lambda *args, kind=kind: events.append((kind, *args)),
        )
    parser.feed(markup)
    parser.close()
    return events


def test_events_match_stdlib_parser_on_random_markup():
    for seed in range(1500):
        rng = random.Random(seed)
        start_tags = [
            f"<{tag}{''.join(rng.choices(ATTRIBUTES, k=rng.randrange(3)))}>"
            for tag in TAGS
        ]
        markup = "".join(
            rng.choices(
                [*start_tags, *(f"</{tag}>" for tag in TAGS), *MARKUP_FRAGMENTS],
                k=seed % 30,
            )
        )
        assert collect_parser_events(PlainTagParser(), markup) == collect_parser_events(
            HTMLParser(), markup
        )


def test_only_raw_text_and_malformed_tags_fall_back_to_stdlib_parser(monkeypatch):
    fallback_tags = []
    original_parse = HTMLParser.parse_starttag

    def parse_starttag_spy(parser: HTMLParser, start: int) -> int:
        fallback_tags.append(parser.rawdata[start:].partition(">")[0])
        return original_parse(parser, start)

    monkeypatch.setattr(HTMLParser, "parse_starttag", parse_starttag_spy)
    page = '<script>"<p>"</script><div id = "x"><p class="lead">One.<br/>Two.</p><p><b>Three.</b></p></div>'
    assert html_to_main_text(page) == "One. Two. Three."
    assert fallback_tags == ["<script", '<div id = "x"']


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<p></p><a></a>", ""),
        ("<p>Cut <b", "Cut <b"),
        ("<p>Seen <i hidden><p>unseen</i>", "Seen unseen"),
    ],
)
def test_handles_empty_and_malformed_pages(page, text):
    assert html_to_main_text(page) == text
