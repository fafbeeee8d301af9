"""Tests for main text extraction from synthetic sites, with and without semantic markup."""

import re
from html import unescape

import pytest

from saldoflow.llm import plans
from saldoflow.llm.html_article import article_text
from saldoflow.llm.html_extraction import extract_main_text
from saldoflow.llm.html_page import PageParser
from saldoflow.llm.html_templates import TemplateToken, Template
from tests.llm.corpus import random_text, table, with_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
MENU = '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
COOKIE_NOTICE = (
    "This site stores small files on your device, and by reading on you agree to that. "
    * 3
)
LAYOUTS = {
    "marked": """<header><h1>The Site</h1><nav>{menu}</nav></header>
        <div id="cookie-bar">{notice}</div>
        <main><article><header><h1>{title}</h1><p>By {name}</p></header>{paragraphs}
        <div class="ad-slot">{advert}</div><footer>{menu}</footer></article>
        <section id="comments">{comments}</section></main><aside><p>{teaser}</p></aside>""",
    "obscure": """<div class="k1">{menu}</div><div class="k2"><p>{notice}</p></div><div class="k3">
        <div class="k4"><h1>{title}</h1><div class="k5">Posted by {name}</div>{paragraphs}
        <div class="k6">{advert}</div><p>Tell a friend about us.</p>
        <div class="k7">{comments}</div></div>
        <div class="k8"><h3>More</h3><p>{teaser}</p></div></div>
        <div class="k9">All rights kept.</div>""",
    "bare": """<div>{menu}</div><div><h2>{title}</h2>{paragraphs}</div><div>{comments}</div>
        <div>{advert}</div><div>{notice}</div>""",
    "split": """<form><div class="page has-sidebar"><div class="top"><h1>{title}</h1></div>
        <div class="text">{paragraphs}</div><div class="below">{comments}</div>
        <div class="sidebar">{teaser}</div></div></form>""",
    "sectioned": """<div class="r"><h1>The Site</h1>{menu}</div><div class="r"><div class="s1">
        <h1>{title}</h1>{sections}<div class="s2"><h3>Letters</h3><p>{teaser}</p></div></div></div>
        <div class="r">{notice}</div>""",
    "table": """<table><tr><td>{menu}<td><b>{title}</b><br>{lines}
        <td>{advert}<br>{notice}</table>""",
}


def make_page(layout, page_id, article_id=None):
    """Return a page's HTML and its article text. Comments can be much longer than the article."""
    seed = 100 * (page_id if article_id is None else article_id)
    title, *blocks = [
        random_text(seed, 5),
        *(random_text(seed + n, 40) for n in range(1, 2 + seed // 100 % 5)),
    ]
    sections = "".join(
        f'<div class="s"><h2>{block[:9]}</h2>{block}</div>' for block in blocks
    )
    if layout == "sectioned":
        blocks = [text for block in blocks for text in (block[:9].strip(), block)]
    comment_template = '<div class="c"><div class="n">{}</div><p>{}</p></div>'
    html = LAYOUTS[layout].format(
        menu=MENU,
        notice=COOKIE_NOTICE,
        title=title,
        name=random_text(-page_id, 2),
        paragraphs="".join(f"<p>{block}</p>" for block in blocks),
        sections=sections,
        lines="<br><br>".join(blocks),
        advert=random_text(f"advert {page_id % 3}", 30),
        teaser=random_text(f"teaser {page_id}", 25),
        comments="".join(
            comment_template.format(
                random_text(n, 2), random_text(f"{page_id} {n}", 45)
            )
            for n in range(page_id % 7)
        ),
    )
    return html, "\n".join([title, *blocks])


def assert_extracts(spark, cases):
    """Check the extracted text for each (page id, URL, HTML, expected text) tuple in `cases`."""
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    assert_same_rows(
        extract_main_text(pages),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )


def test_plan_extracts_article_from_each_sample_page(spark, sample_dir, sample_sql):
    expected = []
    for page_id, url, html in sample_sql("SELECT page_id, url, html FROM pages"):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(plans.extract_main_text(spark, sample_dir), expected)


def test_templates_locate_article_in_every_layout(spark):
    cases = [
        (n, f"https://{layout}.example/{n}", *make_page(layout, n))
        for layout in LAYOUTS
        for n in range(30)
    ]
    assert_extracts(spark, cases)
    html, article = make_page("obscure", 1)
    assert article_text(PageParser().parse(html), Template()) != article


def test_duplicated_article_is_not_treated_as_boilerplate(spark):
    partly_duplicated = [
        (n, f"http://a.example/{n}", *make_page("obscure", n, n if n % 3 else 4))
        for n in range(30)
    ]
    fully_duplicated = [
        (n, f"http://b.example/{n}", *make_page("marked", n, 4)) for n in range(30)
    ]
    assert_extracts(spark, partly_duplicated + fully_duplicated)


def test_token_class_with_inconsistent_order_is_still_boilerplate(spark):
    def make_case(page_id):
        article = [random_text(page_id, 5), random_text(page_id + 100)]
        parts = [
            f"<p>{article[1]}</p>",
            '<p class="x">Call us.</p>',
            "<h3>Our promise</h3>",
        ]
        html = f"<div><h1>{article[0]}</h1>{''.join(parts[:: (-1) ** page_id])}</div>"
        return page_id, "http://a.example/", html, "\n".join(article)

    assert_extracts(spark, [make_case(page_id) for page_id in range(20)])


def test_handles_edge_case_rows(spark):
    paragraphs = [random_text(n, 20) for n in range(15_000)]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, None, "<p>No address", "No address"),
        (None, "not a url", "No markup", "No markup"),
        *[(4, "HTTP://user@B.example:80/", *make_page("marked", 3))] * 3,
        (
            5,
            "//b.example",
            "<article><p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
        (6, "c.example", "<div>" * 20_000 + "Deep", "Deep"),
    ]
    assert_extracts(spark, cases)
    assert_extracts(spark, [])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t b&nbsp;c &amp;lt; &#233;&eacute; <B>d</b><i>e</i> 1 < 2",
            "a b c &lt; éé de 1 < 2",
        ),
        (
            '<p title="a>b">x<script>"</p><p>no"</SCRIPT >y<!-- <p>no -->z<style>p{}</style>',
            "xyz",
        ),
        (
            "<h1>T</h1><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            "T\na\nb\nc\nd\ne",
        ),
        (
            '<p>a<i hidden><i>no</i>no</i>b<button>no</button><p style="display: none">no',
            "ab",
        ),
        (
            '<article><p>See <a href="/x">this long piece of linked text</a></article>',
            "See this long piece of linked text",
        ),
        ("<nav>Menu</nav><form><p>Sign up</form><footer>Bye</footer>", ""),
        ('<title>no</title><p>Cut <a href="/x', "Cut"),
    ],
)
def test_extracts_text_without_template(html, text):
    assert article_text(PageParser().parse(html), Template()) == text


def test_detects_misordered_and_misnested_token_classes():
    class_by_token = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20}
    template = Template(
        TemplateToken(token, 0, class_id, token, 9, False, 0, 0)
        for token, class_id in class_by_token.items()
    )
    assert template.misnested_classes([1, 4, 99, 5, 4, 5, 2, 3]) == set()
    assert template.misnested_classes([1, 3, 2]) == {10}
    assert template.misnested_classes([1, 4, 2, 5, 3]) == {20}
