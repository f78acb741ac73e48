"""Tests for main text extraction on pages outside the classifier's training set. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandyard.llm import queries
from demandyard.llm.decision_tree import DecisionTree
from demandyard.llm.html_blocks import BlockFeatures, page_blocks
from demandyard.llm.html_examples import generate_example_pages
from demandyard.llm.html_extraction import (
    default_tree,
    extract_main_text,
    fit_block_tree,
    extract_main_text_batch,
)
from demandyard.operators.frames import literal_dataframe
from tests.comparing import collect_tuples
from tests.llm.corpora import prose, with_conflicting_columns

FIRST, SECOND, OTHER = (prose(seed, 45).replace("\n", " ") for seed in range(3))
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport", "About")
)
ARTICLE = f"<h1>Piers mended</h1><p>{FIRST}</p><h2>Costs</h2><p>{SECOND}</p>"
HTML_FRAGMENTS = """word < > </ <! <![ <![CDATA[ ]]> <? <!-- --> & &#x0; &#xD800; " = <p> </p> <a href <li> <td> </tr> <br> <hr>
    <h1> <article> </article> <nav> <svg> </svg> <script> </script> <div hidden> </body> </> \x00""".split()
LAYOUTS = {
    "tags": f"""<header><h1>The Gazette</h1><p>{OTHER}</p></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE}
        <aside>{OTHER}</aside><form><p>{OTHER}</p></form></article><section id="comments"><article><p>{OTHER} {OTHER}
        {OTHER}</p></article></section></main><footer>{OTHER}</footer>""",
    "classes": f"""<div class="cookieBanner">{OTHER}</div><div id="wrap" class="has-sidebar"><div class="post-body">
        {ARTICLE}<div class="ad-slot">{OTHER}</div></div><div class="sidebar"><p>{OTHER}</p></div></div>""",
    "nameless": f"""<div><ul>{LINKS}</ul></div><div><div>{ARTICLE}</div><div><h3>More</h3><p>{OTHER}</p></div></div>
        <div><div><b>Ann</b></div><p>{OTHER}</p></div><div>Harbour Press, Quay Street</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td colspan=2>&copy; Harbour Press</table>""",
    "one form": f"""<form id="page"><div class="menu"><ul>{LINKS}</ul></div><div>{ARTICLE}</div></form>""",
    "unwrapped": f"""<nav>{LINKS}</nav>{ARTICLE}<aside><p>{OTHER}</p><ul>{LINKS}</ul></aside>""",
    "sections": f"""<main><h1>Piers mended</h1><div><p>{FIRST}</div><div><h2>Costs</h2><p>{SECOND}</div></main>""",
    "flat": f"""<ul>{LINKS}</ul>{ARTICLE}<ul>{LINKS}</ul><p>&copy; Harbour Press. All rights reserved.</p>""",
}


def main_text(page):
    return extract_main_text_batch([page], default_tree())[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Piers</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page) == f"Piers mended\n{FIRST}\nCosts\n{SECOND}"


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<article><h1> Fish &amp;\n chips </h1><script>var end = "</p>";</script><style>p {}</style><!-- <p>no -->
        <p><b>Un<i>closed</i> &lt;b&gt; &#233;&#x20AC;<br>same block<br> <br>next block<p hidden>unseen
        <ul><li>one<li title="a>b">two</ul>loose <span style="display: none">unseen</span>end<![><a hre"""
    assert (
        main_text(page)
        == "Fish & chips\nUnclosed <b> é€ same block\nnext block\none\ntwo\nloose end"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "&#" + "9" * 5000]), max_size=25)
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_features_include_word_count_and_link_density_of_adjacent_blocks():
    _, features = page_blocks(
        '<p><a href="/">one two</a></p><p>one <a href="/">two</a> three four</p><p>one</p>'
    )
    assert [block[:6] for block in features] == [
        (2, 1, 0, 0, 4, 0.25),
        (4, 0.25, 2, 1, 1, 0),
        (1, 0, 4, 0.25, 0, 0),
    ]


def test_default_tree_is_accurate_on_held_out_pages_and_uses_adjacent_blocks():
    def get_features(tree):
        return (
            {BlockFeatures._fields[tree.feature]}.union(
                *map(get_features, tree.branches)
            )
            if tree.branches
            else set()
        )

    pages = generate_example_pages(200, seed=1)
    expected = {
        (page_id, line)
        for page_id, (_, text) in enumerate(pages)
        for line in text.split("\n")
    }
    actual = {
        (page_id, line)
        for page_id, (page, _) in enumerate(pages)
        for line in main_text(page).split("\n")
    }
    assert len(actual & expected) > 0.96 * len(actual | expected)
    assert {"words", "link_density"} <= get_features(default_tree())
    assert any(
        name.startswith(("previous_", "next_")) for name in get_features(default_tree())
    )


def test_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(10, size=(300, 3))
    labels = (features[:, 0] > 3) & (features[:, 2] <= 6)
    assert (
        DecisionTree.fit(features[:200], labels[:200], 4, 2).predict(features[200:])
        == labels[200:]
    ).all()


def test_fit_block_tree_learns_from_custom_labels(spark):
    make_page = '<p><a href="/">link {0}</a></p><p>plain {0}</p>'.format
    training_rows = [*((make_page(i), f"link {i}") for i in range(9)), (None, None)]
    tree = fit_block_tree(
        literal_dataframe(spark, training_rows, "html string, main_text string")
    )
    assert extract_main_text_batch([make_page("x")], tree) == ["link x"]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href='/'>Home</a></nav>", ""),
        ("</p></div><!--", ""),
        (FIRST, FIRST),
        (FIRST, FIRST),
        ("<div>" * 20_000 + FIRST, FIRST),
        ("<article>" + f"<p>{FIRST}" * 5000, "\n".join([FIRST] * 5000)),
    ]
    pages = with_conflicting_columns(
        literal_dataframe(spark, [(page,) for page, _ in cases], "html string"), "TEXT"
    )
    assert [row.text for row in extract_main_text(pages).collect()] == [
        text for _, text in cases
    ]
    assert extract_main_text(pages.where("false")).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = collect_tuples(queries.read_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_tuples(queries.page_texts(spark, sample_dir)) == expected
