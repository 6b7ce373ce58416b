"""Tests for minimum cut against brute force, and for main text extraction on synthetic pages."""

import html
import random
import re
from itertools import count, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsieve.llm.inputs import SCHEMAS
from barsieve.llm.main_text import fit_block_classifier, main_text, with_main_text
from barsieve.llm.min_cut import min_cut_source_side
from tests.build import make_df
from tests.compare import collect_rows
from tests.llm.corpus import prose, with_conflicting_columns

FIRST = prose(40, 1) + "."
SECOND = prose(50, 2) + "."
LINKS = (
    "<ul>" + "".join(f"<li><a href=/{n}>Section {n}</a>" for n in range(5)) + "</ul>"
)


@pytest.mark.parametrize("seed", range(30))
def test_min_cut_finds_minimum_cost_labelling(seed):
    rng = random.Random(seed)
    scores = [rng.randint(-5, 5) for _ in range(9)]
    edges = [(*rng.sample(range(9), 2), rng.randint(0, 4)) for _ in range(14)]

    def cost(labels):
        unary = sum(
            abs(value) for value, label in zip(scores, labels) if (value > 0) != label
        )
        return unary + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(min_cut_source_side(scores, edges)) == min(
        product((False, True), repeat=9), key=cost
    )


def test_removes_tagged_boilerplate_even_if_it_resembles_prose():
    page = f"""<html><head><title>Site</title><script>x = "</p>"</script></head>
        <body class="has-sidebar"><header><h1>The Site</h1></header><nav>{LINKS}</nav>
        <div class="cookie-notice"><p>{SECOND}</div><form id="all"><main><article>
        <h1 id="related-work">Fish &amp;\n chips</h1><p>{FIRST}<div class="ad">{SECOND}</div>
        <p>Y<b>e</b>s,<br>&#233;&nbsp;<a href=x>really</a>.<span hidden>no</span><p>No.
        <form><label>{SECOND}</label></form><section id="readerComments"><article><p>{SECOND}
        </article></section></article></main></form><aside><p>{SECOND}</aside><p>Stray words
        <footer>{FIRST}</footer>"""
    assert main_text(page) == f"Fish & chips\n{FIRST}\nYes, é really.\nNo."


STORY = f"<p>{FIRST}</p><p>{SECOND}</p>"
OTHER = f"<p>{prose(45, 3)}.</p>"
HALVES = FIRST.split(" ", 1)


@pytest.mark.parametrize(
    "body",
    [
        f'<article class="post comments-open">{STORY}</article>',
        f'<form><div id="content">{STORY}</div></form>',
        f"<form>{LINKS}<div>{STORY}</div></form>",
        f'<div class="content-sidebar-wrap"><div class="entry-content">{STORY}</div>'
        f'<div class="sidebar">{OTHER}</div></div>',
        *(
            f'<article><p>{FIRST}<section id="{topic}"><p>{SECOND}</section></article>'
            for topic in ("discussion", "related-work", "side-effects")
        ),
        f'<article><p>{HALVES[0]} <span class="advert">Buy</span> {HALVES[1]}<p>{SECOND}</article>',
        f"<table><tr><td>{LINKS}<td>{STORY}<td>{LINKS}</table>",
        f'<article>{STORY}</article><div id="discussion">{OTHER * 3}</div>',
        f'<main>{STORY}<div class="comments">{f"<article>{OTHER * 3}</article>" * 40}</div></main>',
        f'<div>{STORY}</div><div class="comment"><div class="content">{OTHER * 4}</div></div>',
        f'<main><div>{STORY}</div><div class="related-posts">{OTHER}</div>{LINKS}</main>',
        f'<div role="banner">{OTHER}</div><div role="main">{STORY}</div><div>{OTHER}</div>',
    ],
    ids=count(),
)
def test_extracts_only_article_text_across_layouts(body):
    page = f"<html><body><nav>{LINKS}</nav>{body}<footer>{OTHER}</footer>"
    assert main_text(body) == main_text(page) == f"{FIRST}\n{SECOND}"


def test_boilerplate_only_page_is_empty_and_code_comments_are_preserved():
    assert (
        main_text(f'<div class="cookie-bar">{OTHER}</div><footer>{OTHER}</footer>')
        == ""
    )
    code_block = '<pre>x = 1 <span class="comment"># one</span></pre>'
    assert main_text(f"<article><p>{FIRST}</p>{code_block}") == f"{FIRST}\nx = 1 # one"


def test_classifies_short_blocks_by_neighbours_without_landmarks(monkeypatch):
    article = f"<div><p>{FIRST}</p><div>Meanwhile</div><p>{SECOND}</p></div>"
    page = f"<div>{LINKS}<div>Meanwhile</div></div>{article}<div>{LINKS}<div>Imprint</div></div>"
    assert main_text(page) == f"{FIRST}\nMeanwhile\n{SECOND}"
    monkeypatch.setattr("barsieve.llm.main_text._ties", lambda blocks: [])
    assert main_text(page) == f"{FIRST}\n{SECOND}"


MARKUP = "<p> </p> <div> </div> <li> <td> <script> </script> <!-- <![x <! <a href> & &#0; x < >"


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*MARKUP.split(), " ", "<button>", "<article>", "&#xD800;"])
    )
)
def test_malformed_markup_never_raises(fragments):
    assert b"  " not in main_text("".join(fragments)).encode()


def test_edge_case_pages(spark):
    deep_page = "<div>" * 5000 + f"<p>{FIRST}"
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, None, deep_page),
        (2, None, deep_page),
        (3, "u", long_page),
    ]
    pages = with_conflicting_columns(make_df(spark, rows, SCHEMAS["pages"])).selectExpr(
        "*", "0 AS text"
    )
    result_df = with_main_text(pages, fit_block_classifier(pages)).select(
        "page_id", "text"
    )
    long_text = "\n".join([FIRST] * 5000)
    assert collect_rows(result_df) == [
        (None, ""),
        (1, ""),
        (2, FIRST),
        (2, FIRST),
        (3, long_text),
    ]
    empty_df = make_df(spark, [], SCHEMAS["pages"])
    assert with_main_text(empty_df, fit_block_classifier(empty_df)).isEmpty()
