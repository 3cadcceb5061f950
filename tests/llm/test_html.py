"""Tests for HTML parsing and main content extraction. All pages and user comments are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_same_rows, table
from tidyloom.llm.html.dom import parse_page
from tidyloom.llm.html.extraction import (
    generate_labelled_pages,
    extract_main_text,
    fit_content_model,
)
from tidyloom.llm.html.features import NodeBatch
from tidyloom.llm.html.layouts import generate_page
from tidyloom.llm.html.tree_model import TreeBatch, sum_product

FIRST, SECOND, OTHER = (prose(Random(seed), 60) for seed in range(3))
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
ARTICLE_HTML = f"<h1>Tides &amp; moons</h1><p>{FIRST}</p><p>Yes.<p>{SECOND}</p>"
HANDWRITTEN_PAGES = [
    f"""<header><h1>Site</h1><nav><ul>{MENU_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}</article>
    <section id="comments"><h2>Comments</h2><p>{OTHER * 9}</p></section></main><footer>{OTHER}</footer>""",
    f"""<div class="cookieBar">We use cookies. {OTHER}</div><div class="content with-sidebar"><div id="story">{ARTICLE_HTML}
    <div class="ad-slot">{OTHER}</div></div><div class="sidebar"><p>{OTHER}</p></div></div>""",
    f"""<div class="q1"><ul>{MENU_HTML}</ul></div><div class="q2">{ARTICLE_HTML}</div>
    <div class="q3">{f'<div class="q4"><span>ann</span><p>{OTHER * 3}</p></div>' * 4}</div><div>© Site</div>""",
    f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td>© Site</table><form><p>{OTHER}</p><input></form>",
    ARTICLE_HTML,
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, html string, text string", rows)
    )


def extract_text_blocks(html):
    return [node.text for node in parse_page(html).nodes if node.text]


@pytest.fixture(scope="module")
def model(spark):
    pages_df = make_pages_df(
        spark, [(seed, f"<p>{prose(Random(seed), 300)}") for seed in range(100, 140)]
    )
    return fit_content_model(generate_labelled_pages(pages_df))


def test_sum_product_matches_brute_force():
    rng = np.random.default_rng(17)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    edge_types = rng.integers(3, size=7)
    unary_scores = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3, 3))
    states = np.array(list(product(range(3), repeat=7)))
    has_parent = parents >= 0
    pairwise_scores = transitions[
        edge_types[has_parent], states[:, parents[has_parent]], states[:, has_parent]
    ]
    weights = np.exp(
        unary_scores[np.arange(7), states].sum(axis=1) + pairwise_scores.sum(axis=1)
    )
    beliefs = sum_product(
        TreeBatch(parents, depths, edge_types, None), unary_scores, transitions
    )
    assert beliefs.log_partition == pytest.approx(np.log(weights.sum()))
    assert beliefs.nodes == pytest.approx(
        np.tensordot(weights / weights.sum(), np.eye(3)[states], 1)
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>un<b>bro</b>ken&nbsp; &#x41;&lt;\n x<br>y<p><i>next",
            ["unbroken A< x y", "next"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- c -->seen',
            ["seen"],
        ),
        (
            '<div hidden><p>no</div><p>a<span style="display: none">no</span> b<button>no</button>',
            ["a b"],
        ),
        (
            "<ul><li>one<li>two<ul><li>three</ul></ul>after</div></p>",
            ["one", "two", "three", "after"],
        ),
        (
            "<b><p>kept</b> whole</p><![if x]>&#" + "9" * 5000 + ";",
            ["kept whole", "\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=["inline", "unseen", "hidden", "unclosed", "damaged"],
)
def test_extracts_visible_text_blocks(html, expected):
    assert extract_text_blocks(html) == expected


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <button> <![ <!-- < > & x".split()
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = parse_page("".join(fragments)).nodes
    for i, node in enumerate(nodes[1:], 1):
        assert 0 <= node.parent < i and node.depth == nodes[node.parent].depth + 1


def test_model_is_accurate_on_held_out_layouts(model):
    batch = NodeBatch(
        [parse_page(generate_page(FIRST + SECOND, seed)) for seed in range(400)]
    )
    is_correct = (model.marginals(batch.trees()) >= 0.5) == [
        node.is_main for node in batch.nodes
    ]
    assert np.average(is_correct, weights=batch.chars) > 0.96


def test_removes_boilerplate_from_handwritten_pages(spark, model):
    result_df = extract_main_text(
        make_pages_df(spark, enumerate(HANDWRITTEN_PAGES)), model
    ).drop("confidence")
    assert_same_rows(
        result_df,
        [
            (page_id, f"Tides & moons {FIRST} Yes. {SECOND}")
            for page_id in range(len(HANDWRITTEN_PAGES))
        ],
    )


def test_keeps_content_sections_regardless_of_id_and_removes_inline_ads(spark, model):
    anchors = "dosage side-effects related-work discussion social-impact legal-status search-strategy immune-response"
    text_by_fragment = {
        f'<section id="{anchor}"><h2>On it</h2><p>{OTHER}</section>': f"On it {OTHER} "
        for anchor in anchors.split()
    }
    text_by_fragment |= {
        f'<section id="{anchor}"><p>{OTHER}</p></section>': f"{OTHER} "
        for anchor in anchors.split()
    }
    text_by_fragment |= {
        f'<p>{OTHER} <span class="advert">Buy shoes now</span> It goes on.</p>': f"{OTHER} It goes on. ",
        '<ins class="adsbygoogle">Cheap flights to the moon</ins>': "",
        f'<section id="comments"><h2>Comments</h2><p>{OTHER}</p></section>': "",
        f'<div id="related-posts"><p>{OTHER}</p></div>': "",
    }
    template = f"<nav><ul>{MENU_HTML}</ul></nav><article><h1>Tides</h1><p>{FIRST}</p>{{}}<p>{SECOND}</p></article>"
    pages = [
        template.format(fragment) + f'<section id="sidebar"><p>{OTHER}</p></section>'
        for fragment in text_by_fragment
    ]
    result_df = extract_main_text(
        make_pages_df(spark, enumerate(pages)), model, keep=["page_id", "text"]
    )
    assert result_df.columns == ["page_id", "input_text", "text", "confidence"]
    expected = enumerate(
        f"Tides {FIRST} {text}{SECOND}" for text in text_by_fragment.values()
    )
    assert_same_rows(result_df.select("page_id", "text"), expected)


def test_handles_nulls_duplicates_and_long_pages(spark, model):
    article = f"<article><p>{FIRST}</article>"
    menu = f"<nav><ul>{MENU_HTML}</ul></nav>"
    rows = [
        (1, None),
        (2, ""),
        (3, menu),
        (4, article),
        (4, article),
        (None, FIRST),
        (5, "<div>" * 3000 + article),
    ]
    rows.append((6, f"{menu}<article>{f'<p>{FIRST}' * 3000}</article>"))
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, FIRST),
        (4, FIRST),
        (None, FIRST),
        (5, FIRST),
    ]
    result_df = extract_main_text(make_pages_df(spark, rows), model).drop("confidence")
    assert_same_rows(result_df, [*expected, (6, " ".join([FIRST] * 3000))])


def test_empty_input_returns_no_rows(spark):
    pages_df = make_pages_df(spark, [])
    assert (
        extract_main_text(
            pages_df, fit_content_model(generate_labelled_pages(pages_df))
        ).collect()
        == []
    )
