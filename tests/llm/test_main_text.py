"""Tests for main text extraction. The pages are synthetic, and some are deliberately malformed."""

import html
import math
import random
import re

import pytest

from lobbygraph.llm import queries
from lobbygraph.llm.__main__ import main
from lobbygraph.llm.main_text import DensityTree, extract_main_text, html_to_main_text
from lobbygraph.llm.page_tree import parse_page
from lobbygraph.llm.tables import load_table
from tests.llm.samples import (
    assert_columns_preserved,
    generate_prose,
    with_clashing_columns,
)

FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 50)
CHATTER = generate_prose(3, 200)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(12))
H2_ARTICLE_HTML = ARTICLE_HTML.replace("h1", "h2")
POSTS = f'<div><a href="/u">Reader</a><p>{CHATTER}</p></div><div><p>Agreed.</p></div>'
LAYOUTS = {
    "state in a class": f'<article class="post comments-open">{H2_ARTICLE_HTML}</article><footer>{CHATTER}</footer>',
    "frame without a headline": f'<div class="sidebar-layout">{H2_ARTICLE_HTML}</div><div>All rights reserved.</div>',
    "widgets": (
        f'<div class="header"><h1>Site</h1></div><div class="widget Blog"><h3>Title</h3><div><p>{FIRST}<p>Yes.'
        f'<p>{SECOND}</div></div><div class="widget Profile"><h2>About</h2><p>I write.</p></div>'
    ),
    "form without a headline": f"<nav>{LINKS}</nav><form>{H2_ARTICLE_HTML}</form><div id=comments>{POSTS}</div>",
    "widget in the main element": f'<main><div class="widget">{H2_ARTICLE_HTML}</div></main><div>{generate_prose(5, 12)}</div>',
    "page builder": "".join(
        f'<div class="maker-widget">{part}</div>' for part in ARTICLE_HTML.split("<p>")
    ),
    "advert around it all": f'<ul>{LINKS}</ul><div class="ad-wrapper">{H2_ARTICLE_HTML}</div>',
    "topics in ids": (
        f'<article><h1>Title</h1><p>{FIRST}</p><section id="related-work"><p>Yes.</p></section>'
        f'<section id="binary-search"><p>{SECOND}</p></section><div class="related-reads">{LINKS[:70]}</div></article>'
    ),
    "lead and header row": (
        f"<article><header><h1>Title</h1><p>{FIRST}</p></header>"
        f'<table><tr class="header"><th>Yes.</th></tr></table><p>{SECOND}</p></article>'
    ),
    "own header without an article": (
        f'<div><div class="post-header"><h2>Title</h2></div><div><p>{FIRST}<p>Yes.</div><p>{SECOND}</p></div>'
    ),
    "signed comments in the article": f"<article><div>{ARTICLE_HTML}</div><div>{POSTS}</div></article>",
    "titled comments in the article": f"<article>{ARTICLE_HTML}<h3>2 comments</h3><p>{CHATTER}</p><p>Agreed.</p></article>",
    "readers in the article": f"<article>{ARTICLE_HTML}<div>{f'<div><b>Reader</b><p>{CHATTER}</div>' * 2}</div></article>",
    "bare comments in the article": f"<article>{ARTICLE_HTML}<div><div><p>Great post!</div><div><p>No.</div></div></article>",
    "semantic": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE_HTML}</article>"
        f'<section id="comments"><article><p>{CHATTER}</p></article></section></main>'
        f"<aside><p>{CHATTER}</p></aside><footer>{CHATTER}</footer>"
    ),
    "named blocks": (
        f'<div class="cookieNotice"><p>{CHATTER}</div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div>'
        f'<div class="left_sidebar">{CHATTER}</div></div><div role="contentinfo">{CHATTER}</div>'
    ),
    "no hints": (
        f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div><div><p>Buy now, pay later.</p><ul>{LINKS}</ul></div></div>"
        '<div>All rights reserved. <a href="/">Imprint</a></div>'
    ),
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Last changed in May</table>",
    "furniture inside": (
        f"<article><header><h1>Title</h1><p>By somebody</p></header><div><p>{FIRST}</p>"
        f'<div class="ad">{CHATTER}</div><p>Yes.<span class="share">Share</span></p><p hidden>No.</p></div>'
        f"<form><p>Sign up</p><input></form><p>{SECOND}</p><ul>{LINKS}</ul></article>"
    ),
    "wrapped in a form": f"<form><ul>{LINKS}</ul><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "misleading wrapper": f'<div class="sidebar-layout"><article>{ARTICLE_HTML}</article><aside>{CHATTER}</aside></div>',
    "misleading name": f'<div id="header"><h1>Site</h1><p>Motto</div><div class="content sidebar-right">{ARTICLE_HTML}</div>',
    "unnamed comments": (
        f'<main><div class="c1">{ARTICLE_HTML}</div><div class="c2"><div class="c3"><a href="/u">Reader</a>'
        f'<p>{CHATTER}</p></div><div class="c3"><p>Agreed.</p></div></div></main>'
    ),
    "lead and sections": (
        f"<ul>{LINKS}</ul><div><h1>Title</h1><section><ul><li>{FIRST.replace('. ', '.<li>')}</ul></section>"
        f"<section>Yes.</section><section><ul><li>{SECOND.replace(' ', '<li>')}</ul></section></div>"
    ),
    "in two parts": (
        f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{FIRST}</p><p>Yes.</p></div><ul>{LINKS}</ul>"
        f"<div><p>{SECOND}</p></div></div>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>let end = "</p>";</script></head>'
    assert (
        html_to_main_text(f"{head}<body>{LAYOUTS[layout]}")
        == f"Title {FIRST} Yes. {SECOND}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b&#233; &lt;i&gt;\n\t c&nbsp;d</p>", "a &amp; bé <i> c d"),
        (
            "<article><p>un<b>bro</b>ken<br>line<p><b>next<p>one <a href=x>link</a>.",
            "unbroken line next one link.",
        ),
        (
            "<article><b>one<p>two</b> three</p>four<!-- <p>no</p> --></div>",
            "one two three four",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            '<p>Do <mark class="search-hit">not</mark> use <a class="search-link">this</a>',
            "Do not use this",
        ),
        (
            '<p>An <span class="ad">advert</span> or a <span class="comment">comment</span>',
            "An advert or a comment",
        ),
        (f"<ul>{LINKS}</ul><p>Yes.</p><p>No.</p>", "Yes. No."),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        (f"<nav>Home</nav><ul>{LINKS}</ul><footer>Bye</footer>", ""),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert html_to_main_text(page) == text


@pytest.mark.parametrize("lead_words", [8, 40, 100])
@pytest.mark.parametrize("byline", ["", "By somebody "])
def test_keeps_body_in_sibling_of_article_with_headline(lead_words, byline):
    lead = generate_prose(4, lead_words)
    body = f"<div><p>{FIRST}</p><p>{SECOND}</p><p>{CHATTER}</p></div>"
    page = (
        f"<ul>{LINKS}</ul><article><h1>Title</h1>{byline}<p>{lead}</p></article>{body}"
    )
    assert html_to_main_text(page) == f"Title {byline}{lead} {FIRST} {SECOND} {CHATTER}"


def test_keeps_lead_without_full_stop_and_body_with_linked_byline():
    lead = generate_prose(4, 16)[:-1]
    body = f"<div><p>By <a>Somebody Else</a><p>{FIRST}<p>{SECOND}</div>"
    page = f"<article><header><h1>Title</h1><p>{lead}</p></header><p>Yes.</p>{body}</article>"
    assert (
        html_to_main_text(page)
        == f"Title {lead} Yes. By Somebody Else {FIRST} {SECOND}"
    )


def random_block(rng: random.Random, depth: int) -> tuple[str, list[tuple]]:
    """Return random HTML and, per block in preorder, its character, tag, link-character and link counts and children."""
    if not depth or rng.random() < 0.3:
        plain_chars = rng.randrange(1, 300)
        link_chars = rng.choice([0, 0, rng.randrange(1, 90)])
        link = f"<a>{'y' * link_chars}</a>" * bool(link_chars)
        return f"<p>{'x' * plain_chars}{link}</p>", [
            (
                plain_chars + link_chars,
                bool(link_chars),
                link_chars,
                bool(link_chars),
                [],
            )
        ]
    fragments, subtrees = zip(
        *(random_block(rng, depth - 1) for _ in range(rng.randint(1, 4)))
    )
    children = [subtree[0] for subtree in subtrees]
    chars, tags, link_chars, links = (
        sum(child[field] for child in children) for field in range(4)
    )
    return f"<div>{''.join(fragments)}</div>", sum(
        subtrees, [(chars, tags + len(children), link_chars, links, children)]
    )


def test_densities_and_best_block_match_recursive_reference_on_random_trees():
    def compute_density(block: tuple, body: tuple) -> float:
        chars, tags, link_chars, links, _ = block
        base = math.log(
            chars / (chars - link_chars) * link_chars
            + max(body[2] / body[0] * chars, 1)
            + math.e
        )
        return (
            chars
            / (tags or 1)
            * math.log(chars / (link_chars or 1) * (tags or 1) / (links or 1), base)
        )

    for seed in range(200):
        markup, blocks = random_block(random.Random(seed), 4)
        nodes = parse_page(markup)
        tree, elements = DensityTree(nodes), [node for node in nodes[1:] if node.tag]
        density_sums = [
            sum(compute_density(child, blocks[0]) for child in block[4] or [block])
            for block in blocks
        ]
        assert [tree.density[node] for node in elements] == pytest.approx(
            [compute_density(block, blocks[0]) for block in blocks]
        )
        assert [tree.sums[node] for node in elements] == pytest.approx(density_sums)
        assert elements[density_sums.index(max(density_sums))] in tree.content()


def test_density_finds_most_sample_articles_without_semantic_hints(spark, data_dir):
    pages = [page.html for page in load_table(spark, data_dir, "pages").collect()]
    stripped_pages = [
        re.sub(r"<(/?)(?:nav|footer|article|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        html_to_main_text(original) == html_to_main_text(stripped)
        for original, stripped in zip(pages, stripped_pages)
    ) > 0.8 * len(pages)


def test_parser_handles_random_malformed_html():
    tags = (
        "p div a b li td tr table article nav form header h1 svg button span ul".split()
    )
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += ["<![x", "<", "&#", " word ", "<i class=ad>", "</i>"]
    for seed in range(500):
        text = html_to_main_text("".join(random.Random(seed).choices(fragments, k=60)))
        assert text == " ".join(text.split())


def test_returns_text_for_every_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>twice"),
        (None, "<p>twice"),
        (3, "<p>long</p>" * 30_000),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string").selectExpr(
            "*", "1 AS text"
        )
    )
    result_df = extract_main_text(pages_df)
    assert [row.text for row in result_df.collect()] == [
        "",
        "",
        "twice",
        "twice",
        " ".join(["long"] * 30_000),
    ]
    assert_columns_preserved(result_df, pages_df, {"text"})
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, any_data_dir):
    expected = {}
    for page in load_table(spark, any_data_dir, "pages").collect():
        article = "".join(
            re.findall("<article>(.*)</article>", page.html or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page.page_id] = (page.page_id, page.url, text, len(text))
    assert {
        row.page_id: tuple(row)
        for row in queries.page_texts(spark, any_data_dir).collect()
    } == expected


def test_cli_writes_query_result(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("lobbygraph.llm.__main__.build_session", lambda: spark)
    main(["page_texts", "--data", data_dir, "--output", f"{tmp_path}/texts"])
    assert (
        spark.read.parquet(f"{tmp_path}/texts").count()
        == load_table(spark, data_dir, "pages").count()
    )
