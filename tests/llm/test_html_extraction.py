"""Tests for the minimum cut against brute force, and for content extraction from synthetic page layouts."""

import html
import random
import re
import time
from itertools import product

import pytest

from forecourt.llm import queries
from forecourt.llm.html_blocks import parse
from forecourt.llm.html_extraction import BlockModel
from forecourt.llm.min_cut import find_source_partition
from tests.brute_force import make_df
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
MENU_HTML = "<ul>" + "<li><a href=/x>Section name</a>" * 6 + "</ul>"

# {0} to {3} are article blocks; {x} is non-article text.
LAYOUTS = {
    "landmarks": "<header><h1>Site</h1>{menu}</header><div class=cookie-notice>{x}</div><main><article><header>"
    "<h1>{0}</h1><p>By someone</header><p>{1}<div class='ad'>{x}</div><p><a href=/y>{2}</a><p>{3}<form><p>{x}</form>"
    "<footer>{x}</footer></article><section id=comments><article><p>{x}<p>{x}<p>{x}</article></section></main>"
    "<aside><p>{x}</aside><footer>{x}</footer>",
    "classes": "<div class='page has-sidebar'><div id=topNav>{menu}</div><div class=post-content><h2>{0}</h2><p>{1}"
    "<ul><li>{2}</ul><p>{3}</div><div class=sidebar><div class=text>{x}</div></div><div class=comment-list>"
    "<div class=content><p>{x}<p>{x}<p>{x}</div></div><div>{x}</div></div>",
    "no hints": "<div>{menu}</div><div class=k1><div>{0}</div><div>{1}</div><div>{2}</div><div>{3}</div></div>"
    "<div class=k2><div>Copyright by someone.</div>{menu}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{0}</h1><p>{1}<p>{2}<p>{3}<td>Buy this now</table>",
    "lines in a cell": "<table><tr><td>{menu}<td>{0}<br>{1}<br><br>{2}<br>{3}<td>Buy this now, it is good.</table>",
    "unnamed comments": "<div class=k0>{x}</div><div class=k1><h1>{0}</h1><p>{1}<div><a href=/z>Buy now</a></div>"
    "<p>{2}<p>{3}</div><div class=k2><h3>Readers say</h3><p>{x}<p>{x}<p>{x}<p>{x}<p>{x}</div>",
    "in parts": "<div>{menu}</div><div class=k1><h1>{0}</h1><p>{1}</div><div class=k2>{x}</div>"
    "<div class=k1><p>{2}<p>{3}</div>",
    "wrapped paragraphs": "<div>{x}</div><div><h1>{0}</h1><div><p>{1}</div><div><p>{2}</div><div><p>{3}</div></div>",
    "all in a form": "<form><nav>{menu}</nav><div><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><footer>Imprint</footer></form>",
}


@pytest.fixture(scope="module")
def trained(spark, small) -> BlockModel:
    return BlockModel.fit(queries.table(spark, small, "pages"))


def test_min_cut_finds_minimum_cost_labelling():
    rng = random.Random(1)
    for _ in range(400):
        gains = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 6))
            for _ in range(rng.randint(0, 14))
        ]
        costs = {
            mask: sum(w for a, b, w in edges if mask[a] != mask[b])
            - sum(g for g, keep in zip(gains, mask) if keep)
            for mask in product((False, True), repeat=7)
        }
        assert tuple(find_source_partition(gains, edges)) == min(
            costs, key=lambda mask: (costs[mask], sum(mask))
        )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<title>t</title><script>a='</p><p>'</script><STYLE>p{}</style><p>one<!-- <p>x -->",
            ["one"],
        ),
        (
            "<p><b>un</b>clos<i>ed<br>line<p a='>' b=c>next\n\t one",
            ["unclosed", "line", "next one"],
        ),
        ("1 < 2 &amp;amp; &#233;&#x41;&nbsp;&lt;p&gt; &am", ["1 < 2 &amp; éA <p> &am"]),
        (
            "<p>a<span hidden>x</span><button>x</button>b</p><div style='display: none'><p>x</div></i>c",
            ["ab", "c"],
        ),
        ("<p>a<svg/>b<script src='x'/><img src=y>c<a href='cut", ["abc"]),
        ("<p>kept<script>never closed <p>x", ["kept"]),
    ],
)
def test_parser_handles_malformed_and_hidden_markup(page, blocks):
    assert [block.text for block in parse(page)[1]] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_content(trained, layout):
    rng = random.Random(2)
    article = [generate_text(rng, size) for size in (5, 60, 2, 45)]
    page = LAYOUTS[layout].format(*article, menu=MENU_HTML, x=generate_text(rng, 50))
    assert trained != BlockModel()
    assert trained.content(page) == BlockModel().content(page) == article


@pytest.mark.parametrize(
    "piece",
    ["<p>some words here.", "<div>deep ", "<b><li>x", "<a ", "<!--", "<x y='", "</p>"],
)
def test_runtime_is_linear_in_page_size(piece):
    start_time = time.process_time()
    BlockModel().content("<article>" + piece * 20_000)
    assert time.process_time() - start_time < 5


def test_edge_case_rows_and_empty_input(spark, tmp_path):
    long_text = "word " * 200_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<nav>menu</nav>"),
        *[(4, "u", f"<article><p>😀 {long_text}")] * 2,
    ]
    input_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA)
    ).withColumnRenamed("whole", "text")
    input_df.write.parquet(f"{tmp_path}/odd/pages.parquet")
    input_df.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    actual = sorted(
        map(tuple, queries.main_texts(spark, f"{tmp_path}/odd").collect()), key=repr
    )
    long_row = (4, "u", f"😀 {long_text.strip()}", len(long_text) + 1)
    assert actual == [
        (1, None, "", 0),
        (2, "u", "", 0),
        long_row,
        long_row,
        (None, "u", "", 0),
    ]
    assert queries.main_texts(spark, f"{tmp_path}/none").collect() == []


def test_extracts_articles_from_sample_pages(spark, medium):
    expected = {}
    for page in queries.table(spark, medium, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected[page.page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert {
        row.page_id: row.text for row in queries.main_texts(spark, medium).collect()
    } == expected
