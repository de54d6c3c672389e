"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.extraction import example_pages, extract_main_text, train_block_tree
from paystrata.llm.html_blocks import extract_text_blocks
from tests.llm.samples import column_by_id, get_executed_plan, generate_text

LONG, LONGER, ASIDE = (
    " ".join(generate_text(seed, num_words).split())
    for seed, num_words in ((1, 30), (2, 70), (3, 35))
)
MENU = '<ul><li><a href="/a">First</a></li><li><a href="/b">Second item</a></li></ul>'
BODY = f"<h1>A title</h1><p>{LONG}</p><p>Short one.</p><p>{LONGER}</p>"
LAYOUTS = [
    f"<header>Site</header><nav>{MENU}</nav><main>{BODY}</main><aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>",
    f'<div class="cookieBanner">{ASIDE}</div><div id="story">{BODY}<div class="user-comments"><p>{ASIDE}</div></div>',
    f"<article>{BODY}<form><p>{ASIDE}</p><button>Send</button></form><aside>{ASIDE}</aside></article><p>{ASIDE}</p>",
    f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>All rights reserved</div>",
    f"<div>{ASIDE}</div><div>{BODY}</div><div><h3>Talk</h3><p>{ASIDE}</p><p>Me too.</p></div><div>Imprint</div>",
    f'<body class="sidebar-left"><form><div class="page with-sidebar">{MENU}<div id="main">{BODY}</div></div></form>',
    f'<article>{BODY}<p hidden>{ASIDE}</p><div style="display: none">x</div><svg><text>y</text></svg></article>',
    f'<div class="content-sidebar-wrap"><article>{BODY}</article><aside><article>{ASIDE}</article></aside></div>',
    f"<header><h1>Site</h1><nav>{MENU}<article>{BODY}<footer>{ASIDE}</footer></article>",
    f'<article>{BODY}</article><div class="sidebar"><article>{BODY}{BODY}</article></div>',
    f'<article>{BODY}<form><div class="content"><p>{ASIDE}</p></div></form></article>',
    f'<article>{BODY}<div aria-label="Advertisement"><p>{ASIDE}</p></div></article>',
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(example_pages(spark))


def extract_texts(spark, tree, pages):
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    ).withColumn("text", F.lit(0))
    rows = sorted(extract_main_text(pages_df, tree).collect())
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e", ["ab c d", "e"]),
        (
            "<P title='x > y'>1 < 2 &amp;&nbsp;&#x41;&copy; &amp;lt;</P>",
            ["1 < 2 & A© &lt;"],
        ),
        (
            '<script>var t="</p>";</SCRIPT ><!-- <p>no --><style>p{}</style>yes<!-- open',
            ["yes"],
        ),
        ("<svg/>kept<template><p>not</p></template></div></div><p", ["kept"]),
        (
            '<p>one <span class="ad">Buy <b>now</b></span> <span class="comment">two</span><p>x',
            ["one two", "x"],
        ),
        ("<div>" * 50_000 + "deep &#" + "9" * 5000 + ";", ["deep �"]),
    ],
    ids=["inline", "references", "unseen", "stray", "advert", "huge"],
)
def test_extracts_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


def test_tree_generalizes_to_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == [
        f"A title\n\n{LONG}\n\nShort one.\n\n{LONGER}"
    ] * len(LAYOUTS)


def test_keeps_article_paragraph_with_high_link_density(spark, tree):
    page = f'<article><p>{LONG}</p><p><a href="/x">Some linked words here</a> and two</p><p>{LONGER}</p></article>'
    assert extract_texts(spark, tree, [page]) == [
        f"{LONG}\n\nSome linked words here and two\n\n{LONGER}"
    ]


def test_ignores_comments_and_forms_when_article_is_missing(spark, tree):
    pages = [
        f'<section id="comments"><article>{BODY}</article></section>',
        f"<form>{BODY}</form>",
    ]
    assert extract_texts(spark, tree, pages) == ["", ""]


def test_uses_character_count_for_scripts_without_spaces(spark, tree):
    paragraph = "这是一个很长的段落没有空格" * 9
    page = f"<div>{MENU}</div><div><p>{paragraph}</p><p>{paragraph}</p></div><div>版权 所有 联系 我们</div>"
    assert extract_texts(spark, tree, [page]) == [f"{paragraph}\n\n{paragraph}"]


def test_handles_null_empty_duplicate_and_long_pages(spark, tree):
    long_page = "<article>" + f"<p>{LONG} 😀</p>" * 20_000
    expected = "\n\n".join([f"{LONG} 😀"] * 20_000)
    assert extract_texts(spark, tree, [None, "", MENU, long_page, long_page]) == [
        "",
        "",
        "",
        expected,
        expected,
    ]
    assert extract_texts(spark, tree, []) == []


def test_tree_learns_from_custom_labels(spark):
    training_rows = [(MENU + BODY, "First\n\nSecond item"), (None, None)]
    training_df = spark.createDataFrame(training_rows, "html string, main_text string")
    assert extract_texts(spark, train_block_tree(training_df), [BODY + MENU]) == [
        "First\n\nSecond item"
    ]


def test_pages_are_parsed_once_and_not_shuffled(spark, tree, sample_dir):
    plan = get_executed_plan(
        extract_main_text(
            spark.read.parquet(f"{sample_dir}/pages.parquet"), tree
        ).where("n_chars > 9")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_main_text_query_returns_article_for_each_page(spark, sample_dir):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>",
            re.sub("<br?>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in column_by_id(sample_dir, "pages", "html").items()
    }
    assert {
        row.page_id: row.text for row in queries.main_text(spark, sample_dir).collect()
    } == expected
