"""Tests for HTML main-text extraction. The sites and pages are synthetic, some with deliberately malformed markup."""

from __future__ import annotations

import html
import random
import re

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_values_by_id,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tideweir.llm.dom import PageParser
from tideweir.llm.html_extraction import extract_main_text, build_site_style_tree
from tideweir.llm.jobs import main_texts


def pages(spark, rows):
    rows_with_ids = [
        (page_id, url, markup) for page_id, (url, markup) in enumerate(rows)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows_with_ids, "page_id bigint, url string, html string")
    )


def extract_texts(pages_df) -> list[str]:
    return collect_values_by_id(extract_main_text(pages_df), "text", "page_id")


def build_unlabelled_page(paragraphs: list[str]) -> str:
    """Build a page with no semantic tags or attributes identifying the article."""
    return f"""<div class=a><div>Welcome to the finest site for everything under the sun</div>
        <div><h1>{paragraphs[0]}</h1>{"".join(f"<p>{text}" for text in paragraphs[1:])}
        <div>Tell your friends</div></div>
        <div><p>{"The same long small print on every page. " * 30}</div></div>"""


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\te<p>f&nbsp;&amp;lt; &#x1F600;&copy",
            ["a bc d e", "f &lt; 😀©"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p><p>y"</Script ><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="a>b" x=\'<\'>1 < 2 <3</p></div></p>tail<img alt="x"><p',
            ["1 < 2 <3", "tail"],
        ),
        (
            "<ul><li>a<li><p>b<li>c</ul><table><tr><td>d<td>e<tr><td>f</table>g<hr>h",
            list("abcdefgh"),
        ),
        (
            'a<svg><text>x</text></svg><span class="ad">x</span><p hidden>x<p>b<button><p>x</p></button>',
            ["a", "b"],
        ),
        ("<p>&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";<!-- open", ["A �"]),
    ],
    ids=range(6),
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [text for _, text in PageParser().read(markup).blocks] == blocks


def test_parses_random_tag_soup():
    rng = random.Random(17)
    tags = "p /p div /div li td tr b /b a /a h1 svg /svg /body x-y/".split()
    fragments = [*(f"<{tag}>" for tag in tags), *'ww<="&']
    for _ in range(3000):
        page = PageParser().read("".join(rng.choices(fragments, k=30)))
        assert sum(element.n_chars for element in page.elements) == sum(
            len(text) for _, text in page.blocks
        )


def test_removes_unlabelled_boilerplate_by_entropy(spark):
    rng = random.Random(18)
    articles = [
        [generate_random_text(rng, 12) for _ in range(rng.randint(2, 6))]
        for _ in range(8)
    ]
    site_pages = [
        (f"https://user@News.example:8080/{n}", build_unlabelled_page(article))
        for n, article in enumerate(articles)
    ]
    pages_df = pages(spark, [*site_pages, ("https://other.example/", site_pages[0][1])])
    *site_texts, single_page_text = extract_texts(pages_df)
    assert site_texts == ["\n".join(article) for article in articles]
    assert "small print" in single_page_text

    tree = build_site_style_tree(pages_df).collect()
    page_counts_by_site = {
        node.label: node.n_pages for node in tree if node.parent is None
    }
    assert page_counts_by_site == {"news.example": 8, "other.example": 1}
    assert sorted(
        node.content for node in tree if node.label == "p" and node.n_pages == 8
    ) == [0.125, 1]
    assert (
        max(
            node.presentation
            for node in tree
            if node.label == "div" and node.n_pages == 8
        )
        > 0.5
    )


def test_extracts_unlabelled_article_from_headline_to_last_section(spark):
    story = "A long paragraph of the story, and then some more of it."
    template = "<div>An advert</div><div><h1>Head</h1>{}<div><div><p>A reader's remark</div></div></div><div>Today</div>"
    bodies = [
        f"<div class=lead>Lead</div><section><p>{story}</section><h2>More</h2><section><p>End</section>",
        f"<div><div>Lead</div><div>{story}</div><div>More</div><div>End</div></div>",
    ]
    pages_df = pages(spark, [(None, template.format(body)) for body in bodies])
    assert extract_texts(pages_df) == [f"Head\nLead\n{story}\nMore\nEnd"] * 2


def test_removes_labelled_boilerplate_even_when_not_repeated(spark):
    markup = """<body class="has-sidebar"><form id="all"><header><h1>Site</h1></header>
        <div id="cookieNotice">Accept?</div>
        <div><a href="/">Home</a> | <a href="/x">Elsewhere</a></div>
        <main><article class="post tag-social"><header><h1><a href="#">Head</a></h1></header>
        <p>The first paragraph of the story, with <a href="/y">a link</a> in the middle of all its words.</p>
        <div class="ad-slot">Buy now</div><ul><li>A point</li></ul><form><p>Your name</p></form>
        <section id="comments"><article><p>Nice one</p></article></section></article><div>Read next</div></main>
        <aside>More</aside><footer>Imprint</footer></form>"""
    story = (
        "The first paragraph of the story, with a link in the middle of all its words."
    )
    assert extract_texts(pages(spark, [("http://a.example", markup)])) == [
        f"Head\n{story}\nA point"
    ]


def test_preserves_article_on_duplicate_and_near_duplicate_pages(spark):
    duplicates = [("http://a.example/1", "<div><p>One story</p></div>")] * 20
    near_duplicates = [
        (f"http://b.example/{n}", f"<article><h1>Same</h1><p>{'Again ' * 50}<p>{n}")
        for n in range(20)
    ]
    expected = ["One story"] * 20 + [
        f"Same\n{'Again ' * 49}Again\n{n}" for n in range(20)
    ]
    assert extract_texts(pages(spark, duplicates + near_duplicates)) == expected


def test_edge_case_rows(spark):
    large_markups = ["<div>" * 20_000 + "deep", "<p>word " * 50_000, '<a "' * 99_999]
    markups = [None, "", "<nav>Only a menu</nav>", "plain", *large_markups]
    pages_df = pages(
        spark,
        [
            *(("http://odd.example", markup) for markup in markups),
            (None, "<p>no address"),
        ],
    )
    assert extract_texts(pages_df) == [
        "",
        "",
        "",
        "plain",
        "deep",
        "\n".join(["word"] * 50_000),
        "",
        "no address",
    ]
    assert_conflicting_columns_preserved(extract_main_text(pages_df.limit(1)))
    assert extract_texts(pages_df.limit(0)) == []


def test_job_extracts_exact_article_text(spark, data_root):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_sample_rows(data_root / "sf0.01", "pages")
    }
    rows = main_texts(spark, data_root / "sf0.01").collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
