"""Tests for HTML text extraction. The pages and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardledger.llm import queries
from cardledger.llm.decision_tree import Split
from cardledger.llm.html_blocks import flatten
from cardledger.llm.html_text import (
    load_builtin_labels,
    extract_main_text,
    extract_text_blocks,
    train_block_classifier,
)
from tests.llm.support import prose, read_sample_rows
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

PAGES_SCHEMA = "page_id bigint, html string"
FIRST = prose(1, 40)
SECOND = prose(2, 25)
OTHER = prose(3, 45)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"

UNSEEN_LAYOUTS = [
    f"<article>{ARTICLE_HTML}</article>",
    f"{MENU_HTML}<main>{ARTICLE_HTML}</main><div>{OTHER}</div>",
    f"{MENU_HTML}{ARTICLE_HTML}<footer>{OTHER}</footer>",
    f"{MENU_HTML}<div>{ARTICLE_HTML}</div>{MENU_HTML}<div>Imprint</div>",
    f"<body class='has-sidebar'><div id=content>{ARTICLE_HTML}</div><div id=sideBar>{OTHER}</div>",
    f"<div class='with-sidebar'>{MENU_HTML}<div class=entry>{ARTICLE_HTML}</div><aside>{OTHER}</aside></div>",
    f"<article>{ARTICLE_HTML}<section class=user-comments><p>{OTHER}<p>{OTHER}</section></article>",
    f"<header><h1>The site</h1></header><article>{ARTICLE_HTML}<form><p>{OTHER}</form></article>",
    f"<article><p class=notice>{OTHER}{ARTICLE_HTML}<div hidden>{OTHER}</div><!-- <p>no -->",
    f"<title>x</title><article><script>a='</p><p>b'</script><style>p{{}}</style>{ARTICLE_HTML}",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(load_builtin_labels(spark))


def extract_page_texts(spark, tree, pages: list[str | None]) -> list[str]:
    extracted_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, enumerate(pages)), tree=tree
    )
    return [text for _, text in collect_rows(extracted_df, "page_id", "text")]


def test_query_extracts_every_article(spark, samples):
    def extract_article(page: str) -> str:
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = read_sample_rows(samples, "pages", "page_id", "url", "html")
    result = queries.page_texts(spark, str(samples))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(result.collect(), expected)


def test_extraction_does_not_shuffle(spark, samples, tree):
    pages_df = queries.load_table(spark, str(samples), "pages")
    assert "Exchange" not in get_physical_plan(extract_main_text(pages_df, tree=tree))


def test_classifier_generalizes_to_unseen_layouts(spark, tree):
    expected = f"A title\n{FIRST}\nShort.\n{SECOND}"
    assert extract_page_texts(spark, tree, UNSEEN_LAYOUTS) == [expected] * len(
        UNSEEN_LAYOUTS
    )


def test_handles_edge_case_pages(spark, tree):
    expected = {
        None: "",
        "": "",
        MENU_HTML: "",
        "<article><p> a&amp;b &lt;i&gt;\n\t&#x1F600;&nbsp;un<b>broken</b><br>next": (
            "a&b <i> 😀 unbroken\nnext"
        ),
        "</div></p><article><![x]><p>1 < 2</i></article></article>": "1 < 2",
        f"<article>&#{'9' * 5_000};": "\ufffd",
        "<article>" + "<div>" * 20_000 + "deep": "deep",
        "<article>"
        + "<p>many words here" * 20_000: "\n".join(["many words here"] * 20_000),
    }
    assert extract_page_texts(spark, tree, list(expected)) == list(expected.values())


def test_handles_duplicate_rows_and_conflicting_columns(spark, tree):
    pages_df = make_df(spark, PAGES_SCHEMA, [(None, "<main>Hello</main>")] * 2)
    pages_df = pages_df.withColumns(
        {name: F.lit("own") for name in ("blocks", "page", "kept", "text")}
    )
    extracted_df = extract_main_text(pages_df, tree=tree).drop("html")
    assert collect_rows(extracted_df) == [(None, "own", "own", "own", "Hello")] * 2


def test_blocks_include_adjacent_block_features(spark):
    page_df = make_df(
        spark, PAGES_SCHEMA, [(1, "<p>one <a href=x>two</a><p>three four five<p>six")]
    )
    blocks_df = extract_text_blocks(page_df).select(F.inline("blocks"))
    columns = ("words", "previous_words", "previous_link_density", "next_words")
    assert collect_rows(blocks_df, *columns) == [
        (1, 3, 0.0, 0),
        (2, 0, 0.0, 3),
        (3, 2, 0.5, 1),
    ]


def test_classifier_fits_training_labels(spark):
    train_df = load_builtin_labels(spark).withColumn("is_main", F.col("next_words") > 3)
    assert train_block_classifier(train_df) == Split("next_words", 3.5, False, True)
    assert train_block_classifier(train_df.limit(0)) is False


@given(
    st.lists(
        st.sampled_from([*"<>/&;#!-[]?\"'= x", "<p", "<a ", "<script", "class", "&#9"])
    )
)
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    for block in flatten("".join(fragments)):
        assert block.text == " ".join(block.text.split()) != ""


def test_handles_empty_input(spark, tree):
    assert extract_page_texts(spark, tree, []) == []
