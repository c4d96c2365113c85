"""Tests for HTML parsing, tree decoding and main-text extraction, on synthetic pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import many_examples, generate_prose, with_conflicting_columns
from tests.support import collect_rows
from tripclock.llm.html.dom import parse_blocks
from tripclock.llm.html.extraction import (
    NUM_SYNTHETIC_PAGES,
    decode_tree,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
    generate_synthetic_pages,
)
from tripclock.llm.html.features import Forest, node_features
from tripclock.llm.html.trees import fit_trees
from tripclock.session import create_small_df

TITLE = generate_prose(1, 6)
FIRST = generate_prose(2, 60)
SECOND = generate_prose(3, 45)
OTHER = generate_prose(4, 50, "bb")
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
ARTICLE_TEMPLATE = (
    f"<h1>{TITLE}</h1><p>{FIRST}<h2>Part two</h2>{{}}<ul><li>One point<li>Another</ul>"
    f'<p>Yes.<blockquote>{TITLE}</blockquote><p>{SECOND} <a href="/">a link</a>.</p>'
)
EXPECTED_MAIN_BLOCKS = [
    TITLE,
    FIRST,
    "Part two",
    "One point",
    "Another",
    "Yes.",
    TITLE,
    f"{SECOND} a link.",
]
TAG_SOUP_TOKENS = "<p> </p> <div> </div> <li> <a> </a> <br> <svg> <h1> < x y".split()
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><nav><ul>{MENU_HTML}</ul></nav></header><main>
        <article>{ARTICLE_TEMPLATE.format(f"<aside>{OTHER}</aside>")}<footer>Filed in news</footer></article>
        <section id="comments"><h2>Comments</h2>{f"<article><b>Kim</b><p>{OTHER}</article>" * 4}
        </section></main><aside><p>{OTHER}</aside><footer><p>{OTHER}</footer>""",
    "class names": f"""<div class="cookieBanner"><p>{OTHER}</p><button>OK</button></div>
        <div id="main-menu"><ul>{MENU_HTML}</ul></div><div class="layout has-sidebar">
        <div class="entry-content">{ARTICLE_TEMPLATE.format(f'<div class="ad-slot">{OTHER}</div>')}</div>
        <div class="sidebar"><h3>About</h3><p>{OTHER}</div></div>
        <div class="comments">{f'<div class="comment"><p>{OTHER}</p></div>' * 3}</div>
        <form><p>Get our letter<input></form><div class="site-footer">All rights reserved</div>""",
    "no names": f"""<div class="x1"><ul>{MENU_HTML}</ul></div><div class="x2"><div class="k3ad9f">
        {ARTICLE_TEMPLATE.format("")}</div><div><h3>More</h3><ul>{MENU_HTML}</ul></div></div>
        <div><h3>3 answers</h3>{f"<div><b>Kim</b><p>{OTHER}</p></div>" * 3}</div>
        <div>All rights reserved</div>""",
    "table": f"""<TABLE><TR><TD><UL>{MENU_HTML}</UL><TD>{ARTICLE_TEMPLATE.format("")}
        <TR><TD COLSPAN=2>All rights reserved</TABLE>""",
}


def parse_block_texts(html: str) -> list[str]:
    return [node.text for node in parse_blocks(html) if node.text]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark, NUM_SYNTHETIC_PAGES))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;lt; &#233;&#x21;</p>tail",
            ["a bc &lt; é!", "tail"],
        ),
        ("<p><b>one<br><p>two</div>three", ["one", "twothree"]),
        (
            '<title>t</title><script>x="</p><p>"</script ><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<p title="a > b">1 < 2 <![CDATA[x]]><?php ?>', ["1 < 2"]),
        (
            'a<span hidden>b<span>c</span>d</span>e<div style="display: none"><p>f</div>',
            ["ae"],
        ),
        (
            "<select><option>a</select><svg/><button>b</button><textarea><p></textarea>c",
            ["c"],
        ),
        ("<li><a href=x>a<li>b<td>c", ["a", "b", "c"]),
        ("<p>cut <a href='x", ["cut"]),
        ("<p>a<!-- never closed <p>b", ["a"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
        ("<!-->a<!--->b<!-- c --!>d", ["abd"]),
        ('<script src=/a/>b</script><script src="c"/>d', ["d"]),
        (
            '<p>a <span class="ad">b<span>c</span>d</span> e<x-term>f</x-term>',
            ["a", "bcd", "ef"],
        ),
    ],
    ids=range(13),
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert parse_block_texts(html) == blocks


@many_examples
@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
def test_tag_soup_yields_consistent_tree_and_finite_features(tokens):
    forest = Forest(["".join(tokens), "", "".join(tokens[::-1])])
    assert (forest.parent <= forest.index).all() and (
        forest.end <= forest.end[forest.parent]
    ).all()
    subtree_sizes = forest.end - forest.index
    assert np.array_equal(forest.over_children(subtree_sizes) + 1, subtree_sizes)
    assert (
        not forest.chars[subtree_sizes > 1].any()
        and np.isfinite(node_features(forest)).all()
    )


def test_decode_tree_finds_highest_scoring_consistent_labels():
    rng = random.Random(3)
    for _ in range(100):
        parents = np.array([0, *(rng.randrange(node) for node in range(1, 7))])
        scores = np.array([rng.uniform(-3, 3) for _ in parents])
        valid_masks = [
            mask
            for mask in map(np.array, product([False, True], repeat=len(parents)))
            if set(parents[1:][mask[1:]])
            == set(parents[1:]) & set(np.flatnonzero(mask))
        ]
        assert np.array_equal(
            decode_tree(parents, scores), max(valid_masks, key=scores.dot)
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 3000)).astype(np.float32)
    labels = (features[0] > 0.5) ^ (features[1] > 0.25)
    model = fit_trees(features[:, :2000], labels[:2000], rounds=60, depth=3)
    assert np.mean((model.log_odds(features[:, 2000:]) > 0) == labels[2000:]) > 0.96


def test_extraction_accuracy_on_held_out_synthetic_pages(spark, model):
    pages_df = generate_synthetic_pages(spark, 300, first_seed=10**6)
    rows = collect_rows(extract_main_text(pages_df, model, keep=["main_text"]))
    assert np.mean([row["text"] == row["main_text"] for row in rows]) > 0.9


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert (
        predict_main_texts(Forest([LAYOUTS[layout]]), model)[0].split("\n")
        == EXPECTED_MAIN_BLOCKS
    )


@pytest.mark.parametrize(
    "insert",
    [
        '<span class="advert">{}</span>',
        '<ins class="adsbygoogle">{}</ins>',
        "<amp-ad>{}</amp-ad>",
        "<comment-list><p>{}</p></comment-list>",
        '<div aria-label="Advertisement"><p>{}</p></div>',
        '<div data-ad-slot="12"><p>{}</p></div>',
        '<div class="cookiebar"><p>{}</p></div>',
        '<div class="usercomments"><p>{}</p></div>',
    ],
)
def test_removes_boilerplate_inside_article_across_markup_variants(model, insert):
    page = f"<article>{ARTICLE_TEMPLATE.format(insert.format(OTHER))}</article>"
    assert (
        predict_main_texts(Forest([page]), model)[0].split("\n") == EXPECTED_MAIN_BLOCKS
    )


def test_removing_inline_ad_does_not_split_paragraph(model):
    page = f'<article><h1>{TITLE}</h1><p>{FIRST} <span class="ad">Buy</span> {SECOND}</article>'
    assert predict_main_texts(Forest([page]), model) == [f"{TITLE}\n{FIRST} {SECOND}"]


@pytest.mark.parametrize("box", ["<aside>{}</aside>", '<div class="consent">{}</div>'])
def test_prefers_short_article_over_long_boilerplate(model, box):
    page = (
        box.format(f"<p>{OTHER} {OTHER}</p>" * 6)
        + f"<div><h1>{TITLE}</h1><p>{FIRST}</p></div>"
    )
    assert predict_main_texts(Forest([page]), model) == [f"{TITLE}\n{FIRST}"]


def test_keeps_heading_with_boilerplate_keywords_in_id(model):
    article = ARTICLE_TEMPLATE.format("").replace(
        "<h2>", '<h2 id="privacy-and-social-search">'
    )
    assert (
        predict_main_texts(Forest([f"<article>{article}</article>"]), model)[0].split(
            "\n"
        )
        == EXPECTED_MAIN_BLOCKS
    )


def test_extraction_handles_edge_case_pages(spark, model):
    article = f"<article><h1>{TITLE}</h1>{{}}</article>"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{MENU_HTML}</ul></nav>", ""),
        *[(LAYOUTS["semantic"], "\n".join(EXPECTED_MAIN_BLOCKS))] * 2,
        ("<div>" * 20_000 + article.format(f"<p>{FIRST}"), f"{TITLE}\n{FIRST}"),
        (article.format(f"<p>{FIRST}" * 8000), TITLE + f"\n{FIRST}" * 8000),
    ]
    rows = [(None, None, html, "stale") for html, _ in cases]
    pages_df = create_small_df(
        spark, rows, "page_id long, url string, html string, text string"
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df), model, keep=["html", "text"]
    )
    assert [
        tuple(row) == expected for row, expected in zip(extracted_df.collect(), cases)
    ] == [True] * 7
    assert extract_main_text(pages_df.limit(0), model).collect() == []
