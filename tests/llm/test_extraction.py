"""Tests for main text extraction. The pages defined here are synthetic and do not appear in the training data."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.samples import prose, with_conflicting_columns
from visitprint.errors import TrainingError
from visitprint.llm.extraction import Split, extract_main_text, train_block_tree
from visitprint.llm.html_blocks import BOILERPLATE_WORDS, split_blocks
from visitprint.llm.queries import main_texts, read_table
from visitprint.llm.starter_pages import (
    ARTICLE_WORD,
    LABELLED_SCHEMA,
    OTHER_WORD,
    generate_starter_pages,
)
from visitprint.operators.frames import create_small_dataframe

PAGE_SCHEMA = "page_id bigint, html string"
TITLE = "A title"
FIRST = prose(1, 70, 70)
SECOND = prose(2, 45, 45)
NOISE = prose(3, 30, 30)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>So.</p><h2>More</h2><p>{SECOND} <a href='/x'>a link</a></p>"
ARTICLE_TEXT = f"{TITLE} {FIRST} So. More {SECOND} a link"
NAV_LINKS_HTML = (
    "<a href='/'>Home</a> | <a href='/a'>About us</a> | <a href='/c'>Contact</a>"
)
COMMENT_HTML = f"<p><b>reader</b> wrote:</p><p>{NOISE}</p>"
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <li> </body> <a</a> <nav> <![ <!-- & &# x <span/> < > <h1>".split()

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}<aside>{NOISE}</aside></article>
        <section id="comments"><article>{COMMENT_HTML}</article></section></main>
        <form>{NOISE}</form><footer>{NOISE}</footer>""",
    "class names": f"""<div class="page has-sidebar"><div id="cookieBar">{NOISE}</div><div class="post-body">{ARTICLE_HTML}
        <div class="ad-slot">{NOISE}</div></div><div class="comment"><div class="content">{NOISE}</div></div></div>""",
    "meaningless names": f"""<div class="c1">{NAV_LINKS_HTML}</div><div class="c2">{NOISE}</div><div class="c3">
        <div class="c3ad9f">{ARTICLE_HTML}</div><div class="c5"><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div></div>
        <p>© us</p>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<tr><td><p>{NOISE}<p>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</td></tr><tr><td>© us</table>",
    "one wrapper for all": f"<main><div>{ARTICLE_HTML}</div><div><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div></main>",
    "page in a form": f"<form><div>{NAV_LINKS_HTML}</div><div id='content'>{ARTICLE_HTML}</div><div>{NOISE}</div></form>",
    "title in a header": "<article><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1></header><div>")
    + "</div></article>",
    "divs for paragraphs": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{NOISE}</div>",
    "no frame at all": ARTICLE_HTML,
    "wrapper named after its sidebar": f"<div class='content-sidebar-wrap'><article>{ARTICLE_HTML}</article></div>",
    "layout named after its sidebar": f"""<div class="layout sidebar-right"><article>{ARTICLE_HTML}</article>
        <div class="sidebar">{NOISE}</div></div>""",
    "article open for comments": f"<main><article class='post comments-open'>{ARTICLE_HTML}</article></main>",
    "section on searching": f"<article>{ARTICLE_HTML.replace('<h2>', '<section id=binary-search><h2>')}</article>",
    "section on law": f"<article>{ARTICLE_HTML.replace('<h2>', '<section id=legal-history><h2>')}</article>",
    "comment in code": "<article>"
    + ARTICLE_HTML.replace("<p>So.</p>", "<pre><span class='comment'>So.</span></pre>"),
    "German comments": f"<article>{ARTICLE_HTML}<div id='kommentare'>{COMMENT_HTML}{COMMENT_HTML}</div></article>",
    "comments known by their bylines": f"""<article>{ARTICLE_HTML}<div id="yorumlar">
        <div><p><a href="/u">Some One</a> yesterday</p><p>{NOISE}</p></div></div></article>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_starter_pages(spark))


def test_extracts_exact_article_text_from_sample_pages(spark, medium_folder):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (*page[:2], extract_article_text(page.html))
        for page in read_table(spark, medium_folder, "pages").collect()
    ]
    assert_same_rows(
        main_texts(spark, medium_folder).collect(),
        [(*row, len(row[2])) for row in expected],
    )


def test_extracts_article_from_unseen_layouts(spark, tree):
    pages_df = create_small_dataframe(
        spark, PAGE_LAYOUTS.items(), "layout string, html string"
    )
    actual = dict(
        extract_main_text(pages_df, tree).select("row.layout", "text").collect()
    )
    assert actual == dict.fromkeys(PAGE_LAYOUTS, ARTICLE_TEXT)


def test_boilerplate_class_name_alone_does_not_drop_article(spark, tree):
    pages = [
        (name, f"<div class='{name}'><p>{FIRST}<p>{SECOND}</div><p>© us")
        for name in sorted(BOILERPLATE_WORDS)
    ]
    result_df = extract_main_text(
        create_small_dataframe(spark, pages, "name string, html string"), tree
    )
    assert {row.text for row in result_df.collect()} == {f"{FIRST} {SECOND}"}


def reference_main_blocks(
    page: str, tree: Split, see_neighbours: bool = True
) -> list[str]:
    blocks, main_blocks = split_blocks(page), []
    for i, block in enumerate(blocks):
        features = block._asdict() | {
            "page_marks_main": any(
                other.in_main and not other.in_named for other in blocks
            )
        }
        for side, j in [("previous", i - 1), ("next", i + 1)]:
            if see_neighbours and 0 <= j < len(blocks):
                features |= {
                    f"{side}_words": blocks[j].words,
                    f"{side}_link_density": blocks[j].link_density,
                }
        node = tree
        while isinstance(node, Split):
            node = (
                node.at_most
                if features.get(node.feature, 0) <= node.threshold
                else node.above
            )
        main_blocks += [block.text] * node
    return main_blocks


def test_held_out_precision_recall_and_neighbour_feature_ablation(spark, tree):
    pages = extract_main_text(
        generate_starter_pages(spark, 300, seed=1), tree
    ).collect()
    assert all(
        page.main_blocks == reference_main_blocks(page.row.html, tree) for page in pages
    )
    extracted_text = " ".join(page.text for page in pages)
    ablated_text = " ".join(
        text
        for page in pages
        for text in reference_main_blocks(page.row.html, tree, see_neighbours=False)
    )
    true_pos = extracted_text.count(ARTICLE_WORD)
    false_pos = extracted_text.count(OTHER_WORD)
    assert (
        true_pos / (true_pos + false_pos) > 0.97
        and true_pos / sum(page.row.html.count(ARTICLE_WORD) for page in pages) > 0.97
    )
    assert ablated_text.count(OTHER_WORD) > 2 * false_pos


def test_tree_learns_from_neighbour_features(spark):
    labelled_pages = [
        (f"<p>{prose(n, 40 + n % 9, 99)}<p>kept {n}<p>lost {n}", [f"kept {n}"])
        for n in range(60)
    ]
    trained_tree = train_block_tree(
        create_small_dataframe(spark, [*labelled_pages, (None, None)], LABELLED_SCHEMA),
        max_pages=50,
    )
    assert "_words" in repr(trained_tree)
    page_df = create_small_dataframe(
        spark, [(1, f"<p>{prose(0, 44, 99)}<p>after long<p>after short")], PAGE_SCHEMA
    )
    assert extract_main_text(page_df, trained_tree).first().text == "after long"


def test_handles_edge_case_pages(spark, tree):
    long_text = prose(4, 100_000, 100_000)
    expected = {
        None: "",
        "": "",
        "<nav><a href='/'>Home</a></nav>": "",
        "<article><p>Only this.</article>": "Only this.",
        f"<article>{'<div>' * 5000}{long_text}": long_text,
    }
    rows = [*enumerate(expected), (3, "<article><p>Only this.</article>"), (None, None)]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGE_SCHEMA)
    ).withColumn("text", F.lit("mine"))
    actual = (
        extract_main_text(pages_df, tree)
        .select("row.page_id", "row.text", "text")
        .collect()
    )
    assert_same_rows(
        actual, [(page_id, "mine", expected[page]) for page_id, page in rows]
    )


def test_empty_tables(spark, tree):
    assert (
        extract_main_text(
            create_small_dataframe(spark, [], PAGE_SCHEMA), tree
        ).collect()
        == []
    )
    with pytest.raises(TrainingError):
        train_block_tree(create_small_dataframe(spark, [], LABELLED_SCHEMA))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp;\n c &amp;amp;",
            ["a&b <i> é😀 c &amp;"],
        ),
        (
            "<p>un<b>bro</b>ken<br>line<p>next<hr>last",
            ["unbroken line", "next", "last"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- c -->a<p hidden>b</p>",
            ["a"],
        ),
        (
            "<head><meta charset=x><p style='display: none'>a<p>b<![if x]>c</i></div>",
            ["bc"],
        ),
        (
            "<p>a <button class=share><div>Menu</div></button> b<noscript><p>Enable it</p></noscript> c",
            ["a b c"],
        ),
        (
            "<ul><li>a<template><li>b</li></template> c<li hidden><b>d<li>e</ul>",
            ["a c", "e"],
        ),
        ("<p>a<button>never closed</p>b</br>c<!--> d<!-- e --!> f", ["a", "b c d f"]),
        ("<p>1 < 2 and Q&A", ["1 < 2 and Q&A"]),
    ],
)
def test_splits_html_into_text_blocks(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_decodes_numeric_character_references_of_any_length():
    (block,) = split_blocks(
        f"<p title='&#{'9' * 5000};'>&#{'9' * 5000}; &#{'0' * 5000}233; &#0;"
    )
    assert block.text == "\ufffd é \ufffd"


@pytest.mark.parametrize("opening", ["<a ", "</a ", "<!--", "<?", "<![", "<a href='x"])
def test_unterminated_markup_consumes_rest_of_page(opening):
    assert [block.text for block in split_blocks("<p>kept " + opening * 50_000)] == [
        "kept"
    ]


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_parses_arbitrary_markup(parts):
    assert all(
        block.words > 0 and 0 <= block.link_density <= 1
        for block in split_blocks("".join(parts))
    )
