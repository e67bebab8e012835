import math

import pytest
from pyspark.sql.functions import lit

from newsdesk.cluster import create_local_df
from newsdesk.llm.html_blocks import select_main_subtree, parse_blocks
from newsdesk.llm.shuffles import intermediate_tables
from newsdesk.llm.style_tree import (
    extract_main_text,
    extract_page_nodes,
    build_style_tree,
)
from tests.comparing import collect_rows
from tests.llm.corpora import make_prose

PAGE_SCHEMA = "page_id long, url string, html string"

# All pages and URLs in this file are synthetic test data.
ARTICLE_HTML = """<!DOCTYPE html><html><head><title>Tab</title><style>p{color:red}</style>
<script>var end = "</p><p>script";</script></head><body class="has-sidebar"><form id="all">
<header>Site name</header><nav><ul><li><a href="/">Home<li><a href="/x">Next</a></ul></nav>
<div id="cookieNotice">We use cookies.</div><div class="sidebar-layout"><main><article>
<header><h1><a href="/self">Fish &amp; chips</a></h1></header><!-- <p>comment</p> -->
<p title="a > b">One\n  <b>bold</b>er&nbsp;<a href="/w">word</a> &lt;p&gt;.<button>Like</button>
<p>1 < 2<br>&#233;&#x1F642;<div class="ad ad-7">Buy now</div><p hidden>Unseen</p>
<ul><li>First<li>Second</ul><form><label>Mail</label></form></article>
<section id="comments"><article><p>A reader writes.</p></article></section></main>
<div>Loose teaser</div></div><aside>More</aside><footer>Imprint</footer></form>"""
ARTICLE_TEXT = "Fish & chips\nOne bolder word <p>.\n1 < 2\né🙂\nFirst\nSecond"
UNMARKED_COMMENTS_HTML = """<div class="k"><h1>Title</h1><div class="b">The whole story</div></div>
<div class="z"><div class="c">First!</div><div class="c">Well said</div></div>"""


def make_plain_page(page_number: int) -> tuple[str, str]:
    """Return HTML without semantic markup and its article text, which has a fixed last line."""
    lines = [
        *make_prose(page_number, 24 + 12 * (page_number % 3)).split("\n"),
        "Thanks for reading.",
    ]
    html = (
        "<div><div>Welcome to our site</div><div><p>"
        + "<p>".join(lines)
        + "<div>Sign up!</div>"
        f"</div><div><div>Visitor {page_number * 37}</div><div>All rights reserved</div></div></div>"
    )
    return html, "\n".join(lines)


@pytest.mark.parametrize("max_broadcast_nodes", [1000, 0])
def test_extracts_only_article_text(spark, max_broadcast_nodes):
    long_text = make_prose(1, 60_000)
    cases = [(f"https://Plain.test:80/{n}", *make_plain_page(n)) for n in range(6)]
    cases += [("http://copies.test/", "<p>Same</p><nav>Menu</nav>", "Same")] * 5
    cases += [
        ("http://single.test", ARTICLE_HTML, ARTICLE_TEXT),
        (
            "http://other.test",
            "<div><div>Welcome to our site</div></div>",
            "Welcome to our site",
        ),
        (
            "http://links.test",
            "<div><a href=/a>A</a> <a href=/b>B</a></div>Body",
            "Body",
        ),
        ("http://long.test", "<p>" + long_text.replace("\n", "</p><p>"), long_text),
        ("http://menus.test", "<nav>Only a menu</nav>", ""),
        (
            "http://named.test",
            '<div class="ad-free"><h1>Title</h1>Body</div>',
            "Title\nBody",
        ),
        ("http://masthead.test", "<header><h1>Site</h1>Motto</header>", ""),
        ("http://replies.test", UNMARKED_COMMENTS_HTML, "Title\nThe whole story"),
        (
            "http://parts.test",
            "<section><h1>T</h1>Longer</section><section>End",
            "T\nLonger\nEnd",
        ),
        (None, "No markup", "No markup"),
        ("no address", None, ""),
        ("", "", ""),
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    pages = create_local_df(spark, [*rows, rows[0]], PAGE_SCHEMA).withColumn(
        "text", lit(0)
    )
    actual = collect_rows(
        extract_main_text(pages, max_broadcast_nodes=max_broadcast_nodes)
    )
    assert len(actual) == len(cases) + 1
    for row in actual:
        assert (row["text"], row["n_chars"]) == (
            text := cases[row["page_id"]][2],
            len(text),
        )


def test_detects_rotating_ads_by_entropy_alone(spark):
    def make_page(n):
        return f"<div>{make_prose(('advert', n % 10), 12)}</div><div>{make_prose(n, 12)}</div>"

    pages = create_local_df(
        spark, [(n, "http://a.test", make_page(n)) for n in range(30)], PAGE_SCHEMA
    )
    for row in collect_rows(extract_main_text(pages)):
        assert row["text"] == make_prose(row["page_id"], 12)


@pytest.mark.parametrize("max_broadcast_nodes", [1000, 0])
def test_duplicate_page_retains_list_content(spark, max_broadcast_nodes):
    def make_page(n, extra_html=""):
        return f"<div>Welcome to our site</div><article><p>{make_prose(n, 12)}</p>{extra_html}</article>"

    cases = [(make_page(n), make_prose(n, 12)) for n in range(6)]
    cases += [
        (
            make_page(6, "<ul><li>Flour<li>Salt</ul>"),
            make_prose(6, 12) + "\nFlour\nSalt",
        )
    ] * 2
    rows = [(n, f"http://a.test/{n}", html) for n, (html, _) in enumerate(cases)]
    pages = create_local_df(spark, rows, PAGE_SCHEMA)
    actual = collect_rows(
        extract_main_text(pages, max_broadcast_nodes=max_broadcast_nodes)
    )
    expected = {n: text for n, (_, text) in enumerate(cases)}
    assert {row["page_id"]: row["text"] for row in actual} == expected


def test_entropies_match_hand_computed_values(spark):
    bodies = ["<p>same<p>one", "<p>same<p>two", "<p>same"]
    pages = create_local_df(
        spark,
        [(n, "http://a.test", body) for n, body in enumerate(bodies)],
        PAGE_SCHEMA,
    )
    with intermediate_tables(pages) as store:
        (node,) = collect_rows(
            build_style_tree(store(extract_page_nodes(pages)), store)
        )
    presentation = -(2 / 3 * math.log(2 / 3, 4) + 1 / 3 * math.log(1 / 3, 4))
    content = math.exp(-math.log(3) / 3)
    assert (node["presentation"], node["content"]) == pytest.approx(
        (presentation, content)
    )
    assert node["importance"] == pytest.approx(
        content + (1 - content) * presentation / 2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(extract_main_text(create_local_df(spark, [], PAGE_SCHEMA))) == []
    )


@pytest.mark.parametrize(
    "page",
    [
        "<div>" * 20_000 + "x",
        "</p></div>x<!-- open",
        "x<script>open",
        "x<a href='",
        "<svg/>x",
    ],
    ids=["deep", "comment", "script", "tag", "empty element"],
)
def test_parses_malformed_html(page):
    assert [block.text for block in parse_blocks(page)] == ["x"]


def test_article_header_and_table_cells_count_as_content():
    site, title = parse_blocks(
        '<div id="header">Site</div><div class="post"><header><h1>Title'
    )
    assert site.container.is_furniture and not title.container.is_furniture
    cells = parse_blocks("<article><table><tr><td>1<td>2<tr><td>3</table>")
    assert len(cells) == 3 and len({cell.container for cell in cells}) == 1


def test_teaser_in_article_tag_does_not_replace_main_content():
    blocks = parse_blocks(
        "<div><h1>Title</h1>The whole story</div><article>Teaser</article>"
    )
    assert not any(block.container.is_furniture for block in blocks)
    assert [block.text for block in select_main_subtree(blocks)] == [
        "Title",
        "The whole story",
    ]


def test_oversized_character_reference_becomes_replacement_character():
    assert parse_blocks("&#" + "9" * 5000 + ";")[0].text == "\ufffd"
