"""Tests for main-text extraction on synthetic pages that are not in the classifier's training data."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from cellstrata.llm.decision_tree import fit_tree, predict
from cellstrata.llm.html_blocks import parse_page
from cellstrata.llm.labelled_pages import generate_labelled_pages
from cellstrata.llm.main_text import (
    extract_main_text,
    fit_classifier,
    extract_page_text,
    train_classifier,
)
from cellstrata.llm.queries import page_main_text
from cellstrata.operators.staging import create_small_dataframe
from tests.builders import records
from tests.llm.corpora import generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 35)
NOISE = generate_text(3, 45)
ARTICLE = f"A headline\n{FIRST}\nSo it is.\n{SECOND} with a link"
BODY = f'<p>{FIRST}<p>So it is.<p>{SECOND} with <a href="/x">a link</a></p>'
STORY = f"<h1>A headline</h1>{BODY}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">Local news</a><li><a href="/a">About us</a></ul>'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{NOISE}</p></header><nav>{MENU}</nav><main><article>{STORY}
        <footer>{NOISE}</footer></article><section id="comments"><article><p>{NOISE}</p></article></section></main>""",
    "furniture inside": f"""<article><header><h1>A headline</h1><p class="byline">By someone</p></header>
        <aside><p>{NOISE}</p></aside>{BODY}<div class="inlineAd">{NOISE}</div>
        <form><p>{NOISE}</p><button>Go</button></form></article>""",
    "class names": f"""<div id="cookie-bar"><p>{NOISE}</p></div><div id="content"><div class="post">{STORY}</div>
        <div class="comment-list"><div class="comment-content"><p>{NOISE * 5}</p></div></div></div>""",
    "wrapped": f"""<form id="page"><div class="has-sidebar"><div>{STORY}</div>
        <div class="sidebar">{NOISE}</div></div></form>""",
    "anonymous": f"""<div class="c1">{MENU}</div><div class="c2"><div class="c3">{STORY}</div>
        <div class="c4"><h3>Replies</h3><div><b>someone</b><p>{NOISE}</p></div></div></div>
        <div class="c5">&copy; 2026 A site</div>""",
    "headline apart": f"""<div>{MENU}</div><div><div class="title"><h1>A headline</h1></div>
        <div class="entry-content">{BODY}</div></div><div>&copy; 2026 A site</div>""",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td><b>Also</b>{MENU}<tr><td>&copy; 2026 A site</table>",
    "teasers": f'<article>{STORY}</article><article><h2><a href="/o">Other</a></h2><p>{NOISE}</p></article>',
    "flat": f'<div>{MENU}</div>{STORY}<div><a href="/i">Imprint</a> | <a href="/p">Privacy</a></div>',
    "topics as classes": f"""<article class="post tag-social category-legal">{STORY}</article>
        <div id="comments"><p>{NOISE * 5}</p></div>""",
    "properties as classes": f"""<div class="content has-sidebar">{STORY}</div>
        <div class="sidebar"><p>{NOISE * 5}</p></div>""",
    "form around the article": f"<form><nav>{MENU}</nav><article><h2>A headline</h2>{BODY}</article></form>",
    "nested comments": f"<article>{STORY}<section>{f'<article><p>{NOISE * 3}</p></article>' * 2}</section></article>",
    "nested body": f"<article><h1>A headline</h1><article>{BODY}</article></article>",
    "names run together": f'<div class="content">{STORY}<ol class="commentlist"><li><p>{NOISE}</p></ol></div>',
    "dialog": f'<main>{STORY}<div role="dialog"><p>{NOISE}</p></div></main>',
    "in parts": f"""<main><div class="story-head"><h1>A headline</h1><p>{FIRST}</div><div class="ad">{NOISE}</div>
        <div class="story-body"><h2 id="related-work">So it is.</h2><p>{SECOND} with <a href="/x">a link</a></div>
        <div class="story"><h2><a href="/o">Other</a></h2><p>{NOISE}</p></div></main>""",
}


@pytest.fixture(scope="module")
def classifier():
    return fit_classifier(generate_labelled_pages())


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;lt; &#x1F600;&eacute</p>d<br>e",
            ["a bc &lt; 😀é", "d", "e"],
        ),
        (
            '<script>x = "</p><p>"</SCRIPT ><style>p {}</style><title>t</title><!-- <p>c --><?x?>a',
            ["a"],
        ),
        (
            '<a title="1 > 0" href=x>1 < 2</a><p hidden>h<p style="display: none">h<p>b',
            ["1 < 2", "b"],
        ),
        (
            "a <svg><title>t</title><path/><text>x</text></svg>b <svg/>c<select><option>o</select>",
            ["a b c"],
        ),
        (
            f"</div>&#{'0' * 9_000}65;&#{'9' * 9_000};<p>b<!-- never closed <p>c",
            ["A�", "b"],
        ),
        (
            '<script src=/js/>x = 1</script>a<script src="x"/> b<script async/> c',
            ["a b c"],
        ),
        (
            "<p>a <x-term>b</x-term> c<o:p></o:p> d</p><x-card>e</x-card>f",
            ["a b c d", "e", "f"],
        ),
    ],
    ids=["text", "code", "attributes", "objects", "broken", "slashes", "own elements"],
)
def test_parses_visible_text_blocks(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(classifier, layout):
    assert (
        extract_page_text(f"<html><body>{LAYOUTS[layout]}</body></html>", classifier)
        == ARTICLE
    )


def test_classifies_held_out_blocks_accurately(classifier):
    actual, expected = set(), set()
    for page, text in generate_labelled_pages(200, seed=1):
        actual.update(extract_page_text(page, classifier).split("\n"))
        expected.update(text.split("\n"))
    assert len(actual & expected) / len(actual | expected) > 0.97


def test_decision_tree_learns_two_feature_rule():
    samples = np.random.default_rng(1).integers(0, 10, (600, 3))
    labels = (samples[:, 0] > 3) & (samples[:, 2] < 7)
    tree = fit_tree(samples[:400], labels[:400], max_depth=4, min_leaf=1)
    assert [predict(tree, sample) for sample in samples[400:]] == labels[400:].tolist()


def test_classifier_learns_labels_from_training_dataframe(spark):
    examples = [
        (LAYOUTS["flat"], "Home\nLocal news\nAbout us\nImprint | Privacy")
    ] * 9 + [(None, None)]
    tree = train_classifier(
        create_small_dataframe(spark, examples, "html string, text string")
    )
    assert extract_page_text(LAYOUTS["flat"], tree) == examples[0][1]


def test_handles_edge_case_rows(spark, classifier):
    long_text = generate_text(4, 200_000)
    deeply_nested_html = "<div>" * 50_000 + f"<p>{long_text}"
    malformed_html = "<" * 100_000 + '<a x="' * 50_000
    sources = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        deeply_nested_html,
        malformed_html,
        STORY,
    ]
    rows = [
        *((n, source, "theirs") for n, source in enumerate(sources)),
        (5, STORY, None),
        (None, STORY, None),
    ]
    pages = create_small_dataframe(
        spark, rows, "page_id bigint, html string, text string"
    )
    actual = records(extract_main_text(pages, classifier))
    assert actual[:4] == [(0, ""), (1, ""), (2, ""), (3, long_text)] and actual[5:] == [
        (5, ARTICLE)
    ] * 2 + [(None, ARTICLE)]
    assert extract_main_text(pages.limit(0), classifier).isEmpty()


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir('sf0.1')}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert records(page_main_text(spark, sample_dir("sf0.1"))) == sorted(expected)
