"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sojourn.llm import html_extraction, queries
from sojourn.llm.html_extraction import extract_article_text, dense_lines, extract_pages
from tests.builders import table
from tests.llm.corpus import prose
from tests.support import assert_rows

# TITLE and BODY are the article placeholders. JUNK is replaced with boilerplate text, and LINKS with a link list.
LAYOUTS = {
    "semantic": """<header><h1><a href=/>Site</a></h1><p>JUNK</header><nav>LINKS</nav><main><article><header>TITLE
        <p class=byline>JUNK</p></header>BODY<aside>JUNK</aside><footer>JUNK</footer></article>
        <section id=comments><article><p>JUNK JUNK</p></article></section></main><footer><p>JUNK</footer>""",
    "named": """<div id=cookieNotice>JUNK <button>OK</button></div><div class="top-menu">LINKS</div>
        <div class="wrap has-sidebar"><div class=post>TITLE BODY<div class=ad-slot>JUNK</div></div>
        <div class=sidebar><p>JUNK JUNK</p></div></div><div class=comment-list><p>JUNK JUNK</p></div>""",
    "unnamed": """<div class=a1>LINKS</div><div class=b2>JUNK</div><div class=c3><div class=d4>TITLE BODY</div>
        <div class=e5>LINKS<p>JUNK</p></div></div><div class=f6><div class=g7><a href=u>Ann</a><p>JUNK JUNK</p></div>
        <div class=g7><a href=u>Bo</a><p>JUNK</p></div></div><div class=h8>JUNK</div>""",
    "headline apart": """<div>LINKS</div><div class=t>TITLE</div><div class=b>BODY</div><div class=f>JUNK</div>""",
    "site name as headline": """<div class=x><h1>Site</h1>LINKS</div><article>TITLE BODY</article><div>JUNK</div>""",
    "table": """<table><tr><td colspan=2>LINKS<tr><td>LINKS<td>TITLE BODY<td>JUNK<tr><td>JUNK</table>""",
    "one form": """<form><div class=nav>LINKS</div><div>TITLE BODY</div><form><label>JUNK<input></form></form>""",
    "inserts": """<div class=k>TITLE BODY<div class=q>Buy now</div><div class=r><h3>More</h3>LINKS</div></div>""",
    "hashed names": """<div class="c4ad91 with-sidebar"><div class=e3>TITLE BODY</div></div><div>JUNK</div>""",
    "bare": """LINKS TITLE BODY LINKS""",
    "teasers": """<article>TITLE BODY LINKS</article><div><article><h2>Next</h2><p>JUNK</p></article></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    rng = random.Random(layout)
    for _ in range(50):
        title, *blocks = [
            prose(rng, 4),
            prose(rng, 60),
            *(prose(rng, rng.choice([1, 9, 90])) for _ in range(4)),
        ]
        rng.shuffle(blocks)
        links = (
            "<ul>"
            + "".join(f"<li><a href='/{n}'>{prose(rng, 2)}</a>" for n in range(5))
            + "</ul>"
        )
        page = re.sub(
            "JUNK", lambda _: prose(rng, rng.randrange(3, 25)), LAYOUTS[layout]
        ).replace("LINKS", links)
        page = page.replace("TITLE", f"<h1>{title}</h1>").replace(
            "BODY", "".join(f"<p>{b}</p>" for b in blocks)
        )
        assert extract_article_text(
            f"<html><head><title>{title}</title><body>{page}"
        ) == "\n".join([title, *blocks])


# The expected article is all LONG, SHORT and HEAD placeholders in order. CLOUD is a long line of boilerplate
# with each word wrapped in tags.
ARTICLE_LAYOUTS = {
    "tag as class": """LINKS<article class="post tag-cookies"><h2>HEAD</h2><p>LONG<p>LONG</article>""",
    "category as class": """<h1>HEAD</h1><article class="post category-social-media"><p>LONG<p>LONG</article>""",
    "topic as class": """LINKS<h1>HEAD</h1><div class="social-policy"><p>LONG<p>LONG</div><div>JUNK</div>""",
    "misnamed": """LINKS<h1>HEAD</h1><div class=notice><p>LONG<p>SHORT<p>LONG</div><div>JUNK</div>""",
    "topics as ids": """<article><h1>HEAD</h1><p>LONG<section id="side-effects"><h2>HEAD</h2><p>LONG</section>
        <div class=ad>JUNK</div><section id="related-work"><h2>HEAD</h2><p>LONG<p>SHORT</section>
        <div class=shop-promo>JUNK</div><div id=comments><p>JUNK JUNK JUNK</div></article>""",
    "lead and body": """LINKS<main><h1>HEAD</h1><div class=lead><p>LONG</div>
        <div class=body><p>LONG<p>LONG<p>LONG</div><div class=end><p>SHORT</div></main><div><p>JUNK</div>""",
    "parts without a wrapper": """LINKS<h1>HEAD</h1><div class=a><p>LONG</div><div class=b><p>LONG<p>SHORT</div>
        <div class=c><h2>HEAD</h2><p>LONG</div><div>LINKS</div><div><p>JUNK JUNK JUNK</div>""",
    "standfirst": """<div><div><h1>HEAD</h1><p>SHORT</div><div><div><p>LONG<p>LONG</div></div></div><div>JUNK</div>""",
    "bare blocks": """<article><h1>HEAD</h1><p>LONG</p><div>LONG</div><div>SHORT</div><p>LONG</p><div>LONG</div>""",
    "section with links": """<article><p>LONG<p>LONG<section><h2>HEAD</h2>LINKS<p>LONG</section></article>""",
    "flat": """LINKS<p>JUNK</p>LINKS<p>SHORT<p>LONG<p>SHORT<p>LONG<p>SHORT</p>LINKS<p>JUNK""",
    "line breaks": """CLOUD<br>CLOUD<br>CLOUD<br>LINKS LONG<br>SHORT<br><br>LONG LINKS CLOUD<br>CLOUD<br>JUNK""",
    "only divs": """<div><div>CLOUD</div><div>CLOUD</div>LINKS</div>
        <div><div><div>HEAD</div><div>LONG</div><div>SHORT</div><div>LONG</div></div></div>LINKS""",
    "more junk than text": """<div><p>CLOUD<p>CLOUD<p>CLOUD<p>CLOUD<p>CLOUD</p>LINKS</div><div><p>LONG<p>LONG</div>""",
    "note among links": """<div><h1>HEAD</h1><p>LONG<p>LONG</p><div>LINKS<p>or see</p>LINKS</div></div>""",
    "linked items": """<article><p>LONG<ul><li><a href=x>HEAD</a><li>LONG</ul>LINKS
        <table><tr><td><a href=x>HEAD</a><td>LONG</table></article>""",
    "remarks in the wrapper": """<div><h1>HEAD</h1><p>LONG<p>LONG</p><div><h3>JUNK</h3>
        <div><a href=u>Ann</a><p>JUNK JUNK JUNK</div><div><a href=u>Bo</a><p>JUNK JUNK JUNK</div></div></div>""",
    "parts without a headline": """<div>LINKS</div>
        <div><h2>HEAD</h2><div><p>SHORT</div><div class=b><p>LONG<p>LONG</div><div><p>SHORT</div></div>LINKS JUNK""",
    "sections in the body": """<nav>LINKS</nav><h1>HEAD</h1><section><p>LONG</section>
        <section id=comments-on-method><h2>HEAD</h2><p>LONG</section><div><h2>HEAD</h2><p>LONG</div><div>JUNK</div>""",
    "two article elements": """<main><h1>HEAD</h1><article><p>LONG</article><article><p>LONG</article></main>""",
    "details and tables": """LINKS<h1>HEAD</h1><p>LONG</p><details><summary>HEAD</summary><p>SHORT</details>
        <table><tr><td>HEAD<td>HEAD</table>LINKS""",
    "header of a post": """<nav>LINKS</nav><div><div class=post-header><h1>HEAD</h1><p>JUNK</div><p>LONG</div>""",
    "form without a headline": """<form><div>LINKS</div><div><h2>HEAD</h2><p>LONG<p>LONG</div></form>""",
    "parts of main": """<main><div><h1>HEAD</h1><p>LONG</div><div class=b><p>SHORT<p>SHORT</div>
        <div class=reader-comments><p>JUNK JUNK JUNK JUNK JUNK JUNK JUNK JUNK JUNK JUNK</div></main>""",
    "signed remarks": """<div><h1>HEAD</h1><p>LONG</div>
        <div><div><div>Ann</div><p>JUNK JUNK JUNK</div><div><div>Bo</div><p>JUNK JUNK JUNK</div></div>""",
    "post in a widget": """<div class=header>LINKS</div><div class="widget blog"><div><h3>HEAD</h3>
        <div>LONG<br><br>LONG</div></div></div><div class=sidebar><div class=widget>JUNK</div></div>""",
    "article in a widget": """<div class=widget><article><h2>HEAD</h2><div>LONG</div><div class=ad>JUNK</div>
        <div>LONG</div></article></div><footer><p>JUNK</footer>""",
    "form beside a notice": """<form><div>LINKS</div><div><h2>HEAD</h2><p>LONG<p>LONG</div></form>
        <div class=copyright>JUNK</div>""",
    "form without a heading": """<form><div>LINKS</div><div><p>LONG<p>LONG</div></form>""",
    "unclosed header": """<header>LINKS<main><h1>HEAD</h1><p>LONG<p>LONG</main><footer>JUNK</footer>""",
    "page builder": """<header>LINKS</header><div><div class=kit-widget><h1>HEAD</h1></div>
        <div class=kit-widget><p>LONG</div><div class=kit-widget><h2>HEAD</h2></div>
        <div class=kit-widget><p>LONG</div><div class=kit-widget><p>LONG</div></div><footer>JUNK</footer>""",
    "form in main": """<nav>LINKS</nav><main><h1>HEAD</h1><form><p>LONG<p class=ad>JUNK<p>LONG</form></main>""",
    "widget in main": """<main><div class=widget><h2>HEAD</h2><div>LONG</div><div>LONG</div></div></main>""",
    "article of widgets": """<article><h1>HEAD</h1><div class=text-widget><p>LONG</div>
        <div class=text-widget><p>LONG</div><div class=text-widget><p>LONG</div></article>""",
    "lead in the header": """<article><header><h1>HEAD</h1><p>LONG</p><p>JUNK</header><p>LONG<p>LONG</article>""",
    "inline adverts": """<article><h1>HEAD</h1><p>LONG</p><span class=ad>JUNK</span><p><span class=notice>LONG</span>
        </p><ins class=advert>JUNK</ins><p>LONG</p></article>""",
    "advert longer than the article": """<article><h1>HEAD</h1><p>SHORT</p>
        <div class=ad><p>JUNK JUNK JUNK JUNK</p></div><p>SHORT</p></article>""",
    "notices longer than the article": """<div class=cookie-banner><p>JUNK JUNK JUNK JUNK JUNK JUNK</p></div>
        <nav>LINKS</nav><div><div><h1>HEAD</h1><p>SHORT</p></div><div class=sidebar><p>JUNK JUNK</p></div></div>""",
    "paragraphs only beside it": """<div><div><h2>HEAD</h2><div>LONG</div><div>LONG</div></div>
        <div class=sidebar><p>JUNK</p></div></div><footer>JUNK</footer>""",
}


def render_page(layout, rng):
    """Render one of the ``ARTICLE_LAYOUTS`` and return the page HTML and its expected article text."""
    article_blocks = []
    length_ranges = {
        "LONG": (60, 120),
        "SHORT": (3, 9),
        "HEAD": (2, 5),
        "JUNK": (3, 25),
    }

    def fill_placeholder(match):
        if match[0] == "LINKS":
            return (
                "<ul>"
                + "".join(f"<li><a href='/{n}'>{prose(rng, 2)}</a>" for n in range(5))
                + "</ul>"
            )
        if match[0] == "CLOUD":
            return " ".join(
                f"<span><b><i>{word}</i></b></span>"
                for word in prose(rng, 70, 1_000).split()
            )
        text = prose(rng, rng.randrange(*length_ranges[match[0]]))
        article_blocks.extend([text] * (match[0] != "JUNK"))
        return text

    return re.sub(
        "LONG|SHORT|HEAD|JUNK|LINKS|CLOUD", fill_placeholder, ARTICLE_LAYOUTS[layout]
    ), "\n".join(article_blocks)


@pytest.mark.parametrize("layout", ARTICLE_LAYOUTS)
def test_extracts_complete_article(layout):
    rng = random.Random(layout)
    for _ in range(50):
        page, article = render_page(layout, rng)
        assert extract_article_text(page) == article


@pytest.mark.parametrize(
    "page",
    [
        "<nav><a href=/>Home</a></nav><div class=ad>{}</div>",
        "<div class=ad>{0}<br>{0}</div><article></article>",
        "<footer>Legal</footer><div id=comments><article><h3>Ann</h3><p>{0}<p>{0}</article></div>",
        "<article><div class=ad>{}</div></article>",
        "<footer>Legal</footer><aside><h3>About</h3><p>{0}<p>{0}</aside>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_article_text(page.format(prose(random.Random(0), 90))) == ""


@pytest.mark.parametrize("layout", ["more junk than text", "note among links"])
@pytest.mark.parametrize("verdict", [np.ones_like, np.zeros_like, np.logical_not])
def test_uses_text_density_without_semantic_markup(layout, verdict, monkeypatch):
    page, article = render_page(layout, random.Random(0))
    monkeypatch.setattr(
        html_extraction, "dense_lines", lambda *args: verdict(dense_lines(*args))
    )
    assert extract_article_text(page) != article


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text", "just text"),
        (
            "<p> a &amp;\n\tb&#233;&nbsp;&lt;p&gt; <b>bo</b>ld<br>next",
            "a & bé <p> bold\nnext",
        ),
        (
            "<p>a<script>'</p>x'</script><style>p{}</style><!-- y -->b <span hidden>z</span>c",
            "ab c",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d</table><pre> e\n f</pre>",
            "a\nb\nc\nd\ne f",
        ),
        (
            "<article><p>Read <a href=x>all of this report</a></p><p>More text</p>",
            "Read all of this report\nMore text",
        ),
        (
            "<div class=x><p>part one</div><div class=ad>buy</div><div class=x><p>part two</div>",
            "part one\npart two",
        ),
        (
            "<div><h1>Hi</h1><div>one long line</div><h2>So</h2><div>2</div></div><p>x",
            "Hi\none long line\nSo\n2",
        ),
        pytest.param(f"<p>a &#{'1' * 5_000}; b", "a \ufffd b", id="absurd reference"),
        (
            "<div class=x><h1>Hi</h1><p>part one</div><div>buy</div><div class=x><p>two</div>",
            "Hi\npart one\ntwo",
        ),
        (
            "<main><h1>Hi</h1><section><p>a b c<p>d e f</section><section><p>g</section>",
            "Hi\na b c\nd e f\ng",
        ),
        (
            "<title>News</title><div><b>News</b><p>short text</div><div>a far longer remark",
            "News\nshort text",
        ),
        ("<![bogus[ x ]]></div></p><p>after stray markup", "after stray markup"),
        ("<nav><a href=/>Home</a></nav><footer>Legal</footer>", ""),
        (
            "<main><p>We bake.<section id=cookies><h2>Cookies</h2><p>Mix.</section>",
            "We bake.\nCookies\nMix.",
        ),
        pytest.param(
            "<article><p>tie one</article><article><p>tie two</article>",
            "tie one",
            id="tie",
        ),
    ],
)
def test_blocks_are_decoded_trimmed_and_joined(page, text):
    assert extract_article_text(page) == text


def test_smoothing_keeps_short_line_between_long_lines():
    ratios = np.array([2, 1, 2, 1, 0, 0, 300, 200, 2, 250, 300, 0, 0, 1, 2, 1])
    assert np.flatnonzero(dense_lines(ratios, 1.0)).tolist() == [6, 7, 8, 9, 10]


_MARKUP = "<p> </p> <div> </div> <h1> <article> <header> <a\thref=x> <i\thidden> <svg> <li> <![ <!-- &# < a".split(
    " "
)
_MARKUP += [
    "</a>",
    "</h1>",
    "</article>",
    "<main>",
    "<td>",
    "<table>",
    "<div class=ad>",
    "<p id=my-ad>",
    "word " * 60,
]


@given(st.lists(st.sampled_from(_MARKUP)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_article_text("".join(fragments)).splitlines()
    )


def test_sample_page_text_matches_article_element(spark, given_plant):
    expected = []
    for page in pq.read_table(f"{given_plant}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, given_plant), expected)


def test_extract_pages_preserves_edge_case_rows(spark):
    schema = "page_id bigint, url string, html string, text string"
    deep = "<div>" * 5_000 + "😀"
    long = "<p>" + "</p><p>".join(["many words"] * 20_000)
    rows = [
        (None, None, None, "x"),
        (1, "u", "", "x"),
        (2, "u", deep, "x"),
        (2, "u", deep, "x"),
        (3, "u", long, "x"),
    ]
    texts = ["", "", "😀", "😀", "\n".join(["many words"] * 20_000)]
    assert_rows(
        extract_pages(table(spark, schema, rows)),
        [(*row[:2], t, len(t)) for row, t in zip(rows, texts)],
    )
    assert_rows(extract_pages(table(spark, schema, [])), [])
