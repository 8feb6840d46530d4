"""All pages in this file are synthetic test data."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakescope.llm import queries
from lakescope.llm.dom import parse
from lakescope.llm.main_text import extract_main_text
from lakescope.llm.wrappers import ShapeRegistry, extract_main_blocks
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import documents, apply_random_edits, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = (
    "<div> </div> <p> </p> <li> <ul> <td> <article> <nav> <a> <![x <!-- < & x y".split()
)


def extracted(*pages):
    return extract_main_blocks([parse(page) for page in pages])


def to_html_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


def article(seed):
    return [
        f"Title {seed}",
        *(generate_text(seed * 10 + i, 20) for i in range(1 + seed % 4)),
    ]


def unlabelled_page(seed):
    """Build a page with a short article and long boilerplate that only cross-page comparison can detect."""
    title, *body = article(seed)
    advert = f"<section>Offer {seed}</section>" * (seed % 2)
    return f"""<div><p>{generate_text(-1, 200)}</p></div>{advert}
        <div class="c1"><div class="c2"><h1>{title}</h1>{to_html_paragraphs(body)}<div>Tell a friend</div></div>
        <div class="c3">Visitor {seed}</div></div><div>All rights reserved.</div>"""


def test_tree_matching_pairs_nodes_by_level_and_order():
    shapes = ShapeRegistry()
    first = shapes.number(parse("<ul>a</ul><div><ol>b</ol></div><section>c</section>"))
    second = shapes.number(
        parse("<section>c</section><div><dl></dl><ol>x</ol></div><ol>b</ol>")
    )
    assert shapes.match(first, second) == (4, {1: 1})


@pytest.mark.parametrize("count", [2, 3, 12])
def test_induces_template_without_markup_hints(count):
    assert extracted(*map(unlabelled_page, range(count))) == list(
        map(article, range(count))
    )


def test_removes_varying_adverts_and_long_comments_without_markup_hints():
    def make_page(seed):
        title, *body = article(seed)
        comments = "".join(
            f"<div><p>{generate_text(-seed * 9 - n, 20)}</p></div>" for n in range(4)
        )
        content = f"<div>Offer {seed}</div><div><h1>{title}</h1>{to_html_paragraphs(body)}</div><div>Visitor {seed}</div>"
        return f"<div class=a>{content}</div><div class=b>{comments}</div>"

    assert extracted(*map(make_page, range(8))) == list(map(article, range(8)))


def test_single_page_uses_structural_heuristics():
    page = """\ufeff<html><head><title>Site</title><style>p{}</style><script>var t="</p>";</script><body>
        <header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div><div><a href=/a>Home</a></div>
        <form><div class="has-sidebar"><main><article><header><h1>Caf&eacute; &amp; more</h1></header>
        <p>First\n   <b>pa</b>rt<br>goes <a href=x>on</a> &#x263A;<p>1 &lt; 2<!-- note --><div class="ad">Buy</div>
        <ul><li>one<li>two</ul><p hidden>secret</p><table><tr><td>a<td>b</table><form>Mail <input></form>last</article>
        <section id="comments"><article><p>A comment that is longer than the whole article, and then longer still,
        and longer again.</article></section></main><aside>More</aside></div></form><footer>Legal</footer>"""
    assert extracted(page) == [
        ["Café & more", "First part goes on ☺", "1 < 2", "one", "two", "a", "b", "last"]
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>{}</h1><p>{}</p><p>{}</p></main><div><article>Read on</article></div>",
        '<div><div class="entry-header"><h1>{}</h1></div><div><p>{}</p><p>{}</p></div></div><article>Next</article>',
        "<table><tr><td><a href=/>Home</a><td><h1>{}</h1><div>{}</div><blockquote>{}</blockquote></table>",
        "<div><h1>{}</h1><section><p>{}</p></section><section><p>{}</p></section></div>",
    ],
)
def test_extracts_articles_from_alternative_layouts(layout):
    articles = [article(seed) for seed in (1, 5, 9)]
    assert extracted(*(layout.format(*blocks) for blocks in articles)) == articles
    assert extracted(layout.format(*articles[0])) == articles[:1]


@pytest.mark.parametrize("container", ["article", "div"])
def test_duplicates_and_shared_lines_are_not_treated_as_boilerplate(container):
    paragraphs = [generate_text(i, 30) for i in range(4)]
    near_duplicates = [
        [*paragraphs[:3], apply_random_edits(paragraphs[3], 1, seed)]
        for seed in range(8)
    ]
    with_shared_quote = [
        ["A much quoted line.", *article(seed)][seed % 4 == 0 :] for seed in range(12)
    ]
    for articles in ([paragraphs] * 8, near_duplicates, with_shared_quote):
        assert (
            extracted(
                *(
                    f"<{container}>{to_html_paragraphs(blocks)}</{container}>"
                    for blocks in articles
                )
            )
            == articles
        )


@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS))))
def test_handles_arbitrary_markup(pages):
    assert all(
        block == block.strip() != ""
        for blocks in extracted(*map("".join, pages))
        for block in blocks
    )


def test_skewed_host_and_edge_case_rows(spark):
    long_article = [generate_text(i, 30) for i in range(5000)]
    rows = [
        (i, f"http://hot.example/{i}", unlabelled_page(i), "\n\n".join(article(i)))
        for i in range(150)
    ]
    rows += [
        (200, None, None, ""),
        (201, "nonsense", "", ""),
        (None, "http://a.example/", "plain  text", "plain text"),
        (202, "http://b.example/", "<div>" * 5000 + "deep", "deep"),
        (
            203,
            "http://c.example/",
            to_html_paragraphs(long_article),
            "\n\n".join(long_article),
        ),
        rows[0],
    ]
    result = extract_main_text(
        documents(spark, [row[:3] for row in rows], PAGES_SCHEMA), cohort_pages=20
    )
    assert_same_rows(result, [(page_id, url, text) for page_id, url, _, text in rows])


def test_learns_rare_layout_from_all_pages_of_large_host(spark):
    pages = [
        (
            unlabelled_page(i)
            if i < 3
            else f"<article>{to_html_paragraphs(article(i))}</article>"
        )
        for i in range(600)
    ]
    rows = [(i, f"http://large.example/{i}", page) for i, page in enumerate(pages)]
    expected = [(i, url, "\n\n".join(article(i))) for i, url, _ in rows]
    assert_same_rows(extract_main_text(documents(spark, rows, PAGES_SCHEMA)), expected)


def test_matches_in_memory_extraction_per_host(spark):
    rng, rows, expected = random.Random(0), [], []
    for host in range(12):
        boilerplate = "".join(rng.choices(HTML_FRAGMENTS, k=20))
        pages = [
            boilerplate
            + unlabelled_page(i % 7) * (i % 3)
            + "".join(rng.choices(HTML_FRAGMENTS, k=9))
            for i in range(host * 9)
        ]
        for page, blocks in zip(pages, extracted(*pages)):
            rows.append((len(rows), f"http://site{host}.example/", page))
            expected.append((*rows[-1][:2], "\n\n".join(blocks)))
    assert_same_rows(extract_main_text(documents(spark, rows, PAGES_SCHEMA)), expected)


def test_empty_table(spark):
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).count() == 0


def test_page_main_texts_query(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, sample_dir), expected)
