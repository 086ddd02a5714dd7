"""Tests for main text extraction, using synthetic pages with layouts not seen in training."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelsync.llm.html_text.dom import Forest
from keelsync.llm.html_text.extraction import (
    extract_main_text,
    fit_extractor,
    generate_labelled_pages,
)
from keelsync.llm.html_text.features import feature_columns
from keelsync.llm.html_text.tree_model import TreeModel, sum_product
from keelsync.llm.queries import PAGE_EXAMPLES, html_extraction
from keelsync.llm.tables import SCHEMAS, read_table
from keelsync.session import create_local_dataframe
from tests.llm.corpus import (
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)

LINE = generate_prose(7_000, 25)
# In these pages, a block is article content if and only if it starts with "Keep".
PAGES = {
    "anonymous divs": f"""
        <div id=a1><a href=/>Home</a> <a href=/>News</a></div><div class=x><div class=k>
        <h1>Keep title</h1><p>Keep {LINE * 3}<p>Keep.</p><div class=q><a href=/>Buy it now</a></div>
        <p>Keep {LINE}</div><div class=z><h3>2 Antworten</h3><div class=y><b>bob</b><p>{LINE}</div>
        <div class=y><b>ann</b><p>{LINE}</div></div></div><div class=f>Example Ltd</div>""",
    "semantic tags": f"""
        <header><h1>Site</h1><nav><a href=/>Home</a></nav></header><div class=cookieBar>{LINE}</div>
        <main><article><header><h1>Keep title</h1></header><p>Keep {LINE}</p><aside>{LINE}</aside>
        <h2>Keep too</h2><ul><li>Keep one<li>Keep two</ul><form><label>Mail</label><input></form>
        <section id=comments><p>{LINE * 9}</section></article></main><footer>Imprint</footer>""",
    "table layout": f"""
        <table><tr><td><a href=/>Home</a> | <a href=/>About</a><tr><td><a href=/>One</a><br>
        <a href=/>Two</a><td><h2>Keep title</h2>Keep {LINE * 2}<br><br>Keep {LINE}<br>Keep this.
        <tr><td>Copyright 2001</table>""",
    "longer sidebar": f"""
        <div class="page with-sidebar"><div class=content><h1>Keep</h1><div>Keep {LINE}</div></div>
        <div class=sidebar><p>{LINE * 4}</div></div>""",
    "bare text": "Keep just this",
    "no article": "<nav><a href=/>Home</a></nav><div class=ad>Cheap</div><footer>Imprint</footer>",
}
HTML_FRAGMENTS = "<p>,</p>,<div>,</div>,<a href>,</a>,<li>,<td>,</tr>,<br>,<svg>,<script>,<![,<!--,<,&#,x"


@pytest.fixture(scope="module")
def model(spark) -> TreeModel:
    texts = (
        "".join(f"<p>{generate_prose(n + 9 * size, size)}" for size in (3, 20, 70))
        for n in range(40)
    )
    rows = [(page_id, None, text) for page_id, text in enumerate(texts)]
    return fit_extractor(
        generate_labelled_pages(
            create_local_dataframe(spark, rows, SCHEMAS["pages"]), PAGE_EXAMPLES
        )
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c &amp;lt;&#233;&nbsp;\n d", ["a bc &lt;é d"]),
        ("<p>a<br>b<p><b>c<p>d</b>", ["a", "b", "c", "d"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        (
            "<p>a<span hidden>b</span><i style='display: none'>c</i> < d &e",
            ["a < d &e"],
        ),
        ("<p hidden>a<p>b</div></span><![if x]>c<a href='cut off", ["bc"]),
        ("\ufeff<head><meta><body>a<div>b</div>c", ["a", "b", "c"]),
    ],
)
def test_blocks_contain_only_visible_text(page, blocks):
    assert Forest([page]).texts == blocks


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS.split(","))).map("".join)))
def test_batched_features_match_per_page_features_for_any_markup(pages):
    per_page_features = [feature_columns(Forest([page])) for page in ["", *pages]]
    assert (feature_columns(Forest(["", *pages])) == np.hstack(per_page_features)).all()


def test_sum_product_matches_brute_force_enumeration():
    forest = Forest(["<div><p>a</p>b</div>c", ""])
    rng = np.random.default_rng(0)
    nodes = np.arange(len(forest))
    parent = forest.nodes.parent
    potentials = rng.normal(size=(len(nodes), 3))
    couplings = rng.normal(size=(len(nodes), 3, 3))
    states = np.array(list(product(range(3), repeat=len(nodes))))
    edge_scores = couplings[nodes, states[:, parent], states] * (parent != nodes)
    weights = np.exp((potentials[nodes, states] + edge_scores).sum(axis=1))

    beliefs = sum_product(forest, potentials, couplings)
    assert beliefs.log_partition == pytest.approx(np.log(weights.sum()))
    assert beliefs.nodes == pytest.approx(
        np.average(np.eye(3)[states], axis=0, weights=weights)
    )


@pytest.mark.parametrize("layout", PAGES)
def test_separates_article_from_boilerplate(model, layout):
    forest = Forest([PAGES[layout]])
    (content_blocks,) = forest.blocks_by_page(model.content_marginals(forest) > 0.5)
    assert content_blocks == [text for text in forest.texts if text.startswith("Keep")]


def test_handles_null_long_deeply_nested_and_duplicate_pages(spark, model):
    paragraphs = [generate_prose(n, 30) for n in range(5_000)]
    expected = {
        None: "",
        "": "",
        f"<article><p>{'<p>'.join(paragraphs)}": "\n".join(paragraphs),
        "<div>" * 3_000 + f"<article><h1>Deep</h1><p>{LINE}": f"Deep\n{LINE}",
    }
    pages_df = create_local_dataframe(
        spark, [(None, None, page) for page in expected] * 2, SCHEMAS["pages"]
    )
    result_rows = extract_main_text(with_clashing_columns(pages_df), model).collect()
    assert [row.text == expected[row.html] for row in result_rows] == [True] * 8
    assert preserves_clashing_columns(result_rows)


def test_extracts_exact_article_text_from_standard_pages(spark, large_dir):
    def extract_article(page: str) -> str:
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(map(" ".join, filter(None, block_words)))

    result_df = html_extraction(spark, large_dir).join(
        read_table(spark, large_dir, "pages"), "page_id"
    )
    assert [
        row.page_id
        for row in result_df.collect()
        if row.text != extract_article(row.html)
    ] == []
