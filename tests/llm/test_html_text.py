"""Tests for HTML main-text extraction. All pages defined here are synthetic."""

import html
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, with_conflicting_columns
from weftworks.llm import queries
from weftworks.llm.html_blocks import flatten
from weftworks.llm.html_text import (
    extract_main_text,
    generate_labelled_pages,
    train_block_tree,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
MENU_HTML = "".join(
    f'<div><a href="/{n}">{generate_text(n, 2)}</a></div>' for n in range(5)
)


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def extract(spark, tree, *pages):
    df = spark.createDataFrame(
        [(n, None, page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [row.text for row in sorted(extract_main_text(df, tree).collect())]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a&amp;b&nbsp; &#x41;&#66;\n\t&lt;p&gt; &amp;lt;</p>", ["a&b AB <p> &lt;"]),
        (
            "<P>in<B>li</b>ne<br>next<p>second</p>tail",
            ["inline next", "second", "tail"],
        ),
        ('<p>a<script>"</p>"</script><!-- <p>no --> b<style>p{}</style>', ["a b"]),
        (
            '<p title="a>b">1 < 2<div hidden><p>no</div><p style="display: none">no',
            ["1 < 2"],
        ),
        (
            '<title>no</title></div></i><p>text <span class="ad">buy</span> more',
            ["text more"],
        ),
        ("<p> </p><p>&nbsp;</p>", []),
    ],
)
def test_flatten_extracts_text_blocks(page, texts):
    assert [block.text for block in flatten(page)] == texts


def test_boilerplate_and_link_flags_reset_when_end_tags_are_missing():
    page = '<p class="ad"><b>x<p>y<ul><li class="menu"><a href="/">z<li>ab <a href="/">c</a></ul>'
    assert [(block.in_furniture, block.link_density) for block in flatten(page)] == [
        (True, 0),
        (False, 0),
        (True, 1),
        (False, 0.25),
    ]


def test_article_element_keeps_short_blocks_and_drops_boilerplate(spark, tree):
    page = f"""<header>{generate_text(1, 30)}</header>{MENU_HTML}<div>{generate_text(2, 40)}</div><article><h1>Title</h1>
        <p>A.<aside>{generate_text(3, 50)}</aside><p>{generate_text(4, 9)}<div class="readerComments">{generate_text(5, 60)}
        </div><form>{generate_text(6, 20)}</form><p>End</article><footer>{generate_text(7, 30)}</footer>"""
    assert extract(spark, tree, page) == [
        f"Title\n\nA.\n\n{generate_text(4, 9)}\n\nEnd"
    ]


def test_unseen_pages_without_semantic_markup_use_word_and_link_features(spark, tree):
    pages, expected = [], []
    for seed in range(20):
        blocks = [
            generate_text(seed, 4),
            *(generate_text(seed + n, 20 + 7 * n + seed) for n in range(3)),
        ]
        body = f"<h1>{blocks[0]}</h1>" + "".join(
            f"<div>{block}</div>" for block in blocks[1:]
        )
        teaser = f'<div><a href="/next">{generate_text(seed, 18)}</a></div>'
        pages.append(
            f"{MENU_HTML}{body}{teaser}{MENU_HTML}<div>{generate_text(seed, 3)}</div>"
        )
        expected.append("\n\n".join(blocks))
    assert extract(spark, tree, *pages) == expected


def test_keeps_short_paragraphs_in_main_container_and_drops_unmarked_comments(
    spark, tree
):
    pages, expected = [], []
    for seed in range(20):
        blocks = [
            generate_text(seed + n, num_words)
            for n, num_words in enumerate([5, 1, 40 + seed, 2, 1, 30, 3])
        ]
        body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])
        comments = f"<div><h3>Comments (2)</h3><p>{generate_text(seed, 90)}<p>{generate_text(seed, 50)}</div>"
        pages.append(
            f"{MENU_HTML}<div>{generate_text(seed, 7)}</div><div>{body}</div>{MENU_HTML}{comments}"
        )
        expected.append("\n\n".join(blocks))
    assert extract(spark, tree, *pages) == expected


def test_decision_tree_learns_from_custom_training_data(spark):
    rows = [
        (f"<p>{generate_text(n, 30)}<p>{generate_text(n, 2)}", generate_text(n, 2))
        for n in range(10)
    ]
    short_block_tree = train_block_tree(
        spark.createDataFrame(rows, "html string, text string")
    )
    assert extract(
        spark, short_block_tree, f"<p>{generate_text(9, 40)}<p>tiny one"
    ) == ["tiny one"]


def test_extraction_preserves_edge_case_rows(spark, tree):
    long_page = "<article>" + "<div><p><b>word</i>" * 20_000
    rows = [
        (1, "u", None),
        (1, "u", None),
        (None, None, ""),
        (2, "v", long_page),
        (3, "w", "<"),
    ]
    result = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)), tree
    )
    texts = ["", "", "", "\n\n".join(["word"] * 20_000), "<"]
    assert_same_rows(result, [(*row[:2], text) for row, text in zip(rows, texts)])
    assert extract(spark, tree) == []


def test_query_extracts_article_text_from_every_page(spark, medium_dir):
    expected = []
    for page in spark.read.parquet(f"{medium_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_main_text(spark, medium_dir), expected)
