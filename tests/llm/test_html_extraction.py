import html
import random
import re

import pytest

from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    make_documents,
    make_numbered_documents,
    random_text,
    add_conflicting_columns,
)
from tests.llm.layouts import ARTICLE, LAYOUTS
from weightbook.llm import queries, tables
from weightbook.llm.html_extraction import extract_main_text, fit_text_extractor
from weightbook.llm.page_blocks import Page
from weightbook.llm.page_examples import SyntheticPage, generate_labeled_pages

ONE, TWO, OTHER = (random_text(seed, 45) + "." for seed in range(3))
BODY = f"<h1>The title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'


@pytest.fixture(scope="module")
def extractor(spark, sample_dir):
    return fit_text_extractor(
        generate_labeled_pages(tables.read(spark, sample_dir, "pages"))
    )


def extract_texts(spark, extractor, html_pages) -> list[str]:
    pages_df = make_numbered_documents(spark, html_pages).toDF("page_id", "html")
    return [
        row.text
        for row in extract_main_text(pages_df, extractor).orderBy("page_id").collect()
    ]


def test_parses_blocks_from_malformed_html():
    page = Page(
        "<title>t</title><script>x='</p>'</script><![if x]><![odd]><p>a &amp;\n <b>b</b>c<br>d"
        "<p>&#233;<!-- no --></div><ul><li>e<li>f</ul><svg><text>no</text></svg>g"
    )
    assert [(block.element.tag, block.text) for block in page.blocks] == [
        ("p", "a & bc d"),
        ("p", "é"),
        ("li", "e"),
        ("li", "f"),
        ("body", "g"),
    ]


@pytest.mark.parametrize("unclosed", ["<!--", "<a ", '<a href="', "</", "<?", "<svg>"])
def test_unclosed_markup_truncates_page_without_hanging(unclosed):
    assert [block.text for block in Page(f"<p>1 < 2{unclosed * 200_000}").blocks] == [
        "1 < 2"
    ]


def test_replaces_invalid_character_references():
    assert Page(f"&#xD800;&#{'9' * 5_000};").blocks[0].text == "\ufffd" * 2


def test_extracts_article_from_handwritten_layouts(spark, extractor):
    body_with_ad = BODY.replace(
        "<p>Short", f'<div class="ad-slot"><p>{OTHER}</p></div><p>Short'
    )
    pages = [
        BODY,
        f"<header><h1>Site</h1>{LINKS}</header><main><article>{body_with_ad}</article>"
        f'<section id="comments"><article><p>{OTHER * 9}</p></article></section></main>'
        f"<aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
        f'<div id="cookieBar">{OTHER}</div><div class="post-body">{BODY}<form><p>{OTHER}</p></form>'
        f'</div><div class="comment-text"><p>{OTHER}</p></div>',
        f'<div class="x">{LINKS}</div><div class="y">{BODY}</div>'
        '<div class="z">&copy; 2020 Us</div>',
        f'<form><div class="has-sidebar"><nav>{LINKS}</nav><article>{BODY}</article></div></form>',
        f"<table><tr><td>{LINKS}<td>{BODY}</table>",
        f'<article class="has-comments">{BODY}<span class="sponsored">{OTHER}</span></article>',
        f'<div id="content"><div>{BODY}</div><div><h3>More</h3>{LINKS}<p>{OTHER}</p></div></div>',
        f"<main><article>{BODY}</article><section><h2>Readers</h2>"
        + f'<div><b>Kim</b><p>{OTHER}</p><a href="#">Answer</a></div>' * 4,
    ]
    assert extract_texts(spark, extractor, pages) == [
        f"The title {ONE} Short. {TWO}"
    ] * len(pages)


def test_extracts_article_from_common_layouts(spark, extractor):
    texts = extract_texts(spark, extractor, LAYOUTS.values())
    assert [
        name for name, text in zip(LAYOUTS, texts, strict=True) if text != ARTICLE
    ] == []


def test_preserves_boilerplate_phrases_inside_article(spark, extractor):
    blocks = ["Cookies", ONE, "Sign up for the class.", TWO, "Copyright (c) 2020 Us."]
    page = (
        "<article><h1>{}</h1><p>{}<p>{}<p>{}<p>{}</article><footer>Us</footer>".format(
            *blocks
        )
    )
    assert extract_texts(spark, extractor, [page]) == [" ".join(blocks)]


def test_extraction_accuracy_on_held_out_layouts(spark, extractor):
    layouts = (
        SyntheticPage(random_text(i, 900).split(), random.Random(f"held out {i}"))
        for i in range(300)
    )
    labeled_pages = [layout.compose() for layout in layouts]
    texts = extract_texts(spark, extractor, [markup for markup, _ in labeled_pages])
    n_exact_matches = sum(
        text == " ".join(blocks) for text, (_, blocks) in zip(texts, labeled_pages)
    )
    assert n_exact_matches >= 0.9 * len(labeled_pages)


def test_query_returns_article_text(spark, sample_dir):
    expected = []
    for page_id, url, markup in tables.read(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(
        map(tuple, queries.page_texts(spark, sample_dir).collect())
    ) == sorted(expected)


def test_handles_edge_case_rows(spark, extractor):
    long_page = "<article>" + f"<div><p>{ONE}</p>" * 5_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, ONE),
        (4, ONE),
        (None, long_page),
    ]
    pages_df = add_conflicting_columns(
        make_documents(spark, rows).toDF("page_id", "html"), "text"
    )
    result = extract_main_text(pages_df, extractor).collect()
    assert_passthrough_columns_preserved(result)
    assert [row.text for row in result] == [
        "",
        "",
        "",
        ONE,
        ONE,
        " ".join([ONE] * 5_000),
    ]


def test_handles_empty_table(spark):
    empty_df = make_numbered_documents(spark, []).toDF("page_id", "html")
    assert (
        extract_texts(spark, fit_text_extractor(generate_labeled_pages(empty_df)), [])
        == []
    )
