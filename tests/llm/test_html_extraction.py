"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import random
import re

import pytest

from cambist.llm import queries
from cambist.llm.html_blocks import split_blocks
from cambist.llm.html_extraction import (
    BlockThresholds,
    classify_block,
    extract_main_text,
    extract_page_text,
)
from tests.llm.corpus import get_executed_plan, generate_text, with_conflicting_columns

RNG = random.Random(1)
FIRST, SECOND, OTHER = (generate_text(RNG, 60) for _ in range(3))
MEDIUM_TEXT = generate_text(RNG, 20)
MENU = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("a<b>b</b> \n c<br>d<br> <br>e<P>f", ["ab c d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#x1F642;&eacute;&nbsp;&unknown;",
            ["<p> &amp; 🙂é &unknown;"],
        ),
        ('<script>x = "</p><p>no"</script><style>p{}</STYLE>1 < 2', ["1 < 2"]),
        ("<!DOCTYPE html><title>no</title>a<!-- <p>no -->b<!-- never closed", ["ab"]),
        ('<p title="a > b" lang=it\'s>text</p><a href="never closed', ["text"]),
        ('<p hidden>no<p style="display: none">no<p>a <button>no</button>b', ["a b"]),
        ("</p></div>a<svg/>b<svg><text>no</text></svg><li>c<li>d", ["ab", "c", "d"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["\ufffdA"]),
    ],
    ids=range(8),
)
def test_splits_html_into_text_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


@pytest.mark.parametrize(
    "markup, label",
    [
        (FIRST, "good"),
        (MEDIUM_TEXT, "near good"),
        ("Read on.", "short"),
        (f'<a href="/">{FIRST}</a>', "bad"),
        ("cheap watches " * 20, "bad"),
        ("© the owner", "bad"),
        ("the " + "x" * 49 + (" " + "x" * 48) * 3, "good"),
        ('1234567<a href="/">890</a>', "short"),
    ],
    ids=range(8),
)
def test_classifies_blocks_including_threshold_boundaries(markup, label):
    assert (
        classify_block(split_blocks(f"<div>{markup}</div>")[0], BlockThresholds())
        == label
    )


def test_classifies_short_blocks_by_neighbours_without_markup_hints():
    page = (
        f"{MENU}<div>Advert</div>{MENU}<div>{MEDIUM_TEXT}</div>{MENU}<div>Sign up</div>"
        f"<div><h1>Title</h1><p>{FIRST}</p><div>Between.</div><p>{SECOND}</p><p>The end.</p></div>"
        f"<div>Share this</div>{MENU}<p>Imprint</p>"
    )
    assert extract_page_text(page).split("\n\n") == [
        "Title",
        FIRST,
        "Between.",
        SECOND,
        "The end.",
    ]


@pytest.mark.parametrize(
    "tag, mark", [("article", ""), ("main", ""), ("div", 'id="post"'), ("div", "")]
)
def test_removes_boilerplate_regardless_of_text_quality(tag, mark):
    page = (
        f'<body class="sidebar"><header><h1>Site</h1></header><div id="cookieNotice">{OTHER}</div>'
        f'<{tag} {mark}><h1>Title</h1><p>{FIRST}<div class="ad">{OTHER}</div><p>{SECOND}</p>{MENU}'
        f'<section class="commentlist"><article><p>{OTHER}</p></article></section></{tag}>'
        f"<aside><p>{OTHER}</aside><form><p>{OTHER}</p></form><footer>{OTHER}"
    )
    assert extract_page_text(page).split("\n\n") == ["Title", FIRST, SECOND]


def test_keeps_short_duplicate_and_code_blocks_in_article():
    code = " ".join(["x = 1;"] * 20)
    page = f"<p>{OTHER}<article><header><h1>Hi</h1></header><p>Hi<pre>{code}</pre></article>"
    assert extract_page_text(page).split("\n\n") == ["Hi", "Hi", code]


def test_removes_short_blocks_among_link_lists_in_article():
    page = f"<article><h1>Title</h1>{MENU}<p>{FIRST}<li>Item</li><h3>More</h3>{MENU}<p>Tags{MENU}"
    assert extract_page_text(page).split("\n\n") == ["Title", FIRST, "Item"]


def test_handles_misleading_markup_hints():
    assert (
        extract_page_text(f'<h1>Title</h1><div class="content">{FIRST}</div>')
        == f"Title\n\n{FIRST}"
    )
    assert (
        extract_page_text(f"<form><h1>Title</h1><p>{FIRST}</p></form>")
        == f"Title\n\n{FIRST}"
    )
    assert (
        extract_page_text(f"<p>{FIRST}</p>{MENU}<article>A teaser</article>") == FIRST
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<form><article>",
        '<div class="sidebar-right"><article>',
        '<article class="comments-open">',
    ],
)
@pytest.mark.parametrize(
    "heading, body", [("h2", FIRST), ("h1", "A few words.")], ids=range(2)
)
def test_finds_sole_article_inside_boilerplate_wrapper(opening, heading, body):
    page = f"{MENU}{opening}<{heading}>Title</{heading}><p>{body}</article><aside>{OTHER}</aside>"
    assert extract_page_text(page) == f"Title\n\n{body}"


def test_ignores_teaser_and_comment_articles_in_boilerplate():
    teaser = f"<aside><article><h2>More</h2><p>{OTHER}</article></aside>"
    assert extract_page_text(f"{teaser}<div>{FIRST}</div>") == FIRST
    assert extract_page_text(f"{teaser}<article><h1>Title</h1></article>") == "Title"
    assert extract_page_text(teaser.replace("More", '<a href="/">More</a>')) == ""
    assert (
        extract_page_text(f'<div id="comments"><article><h4>Reader</h4><p>{OTHER}')
        == ""
    )


def test_keeps_short_blocks_separated_by_inline_boilerplate():
    advert = '<div class="ad">Buy</div>'
    parts = ["<h1>Title</h1>", f"<p>{FIRST}</p>", "<p>Between.</p>", f"<p>{SECOND}</p>"]
    page = f"<h2>Site</h2><nav>Home</nav><div>{advert.join(parts)}</div>"
    assert extract_page_text(page).split("\n\n") == ["Title", FIRST, "Between.", SECOND]


def test_removes_comment_section_heading():
    article_start = f"<article><h1>Title</h1><p>{FIRST}"
    comment = f'<div class="comment">{OTHER}</div>'
    assert (
        extract_page_text(f"{article_start}<h3>Comments</h3>{comment}")
        == f"Title\n\n{FIRST}"
    )
    assert (
        extract_page_text(f"{article_start}<h3>End</h3></article>{comment}")
        == f"Title\n\n{FIRST}\n\nEnd"
    )


def test_handles_edge_case_rows(spark):
    cases = [
        *[(None, ""), ("", ""), (MENU, ""), (FIRST, FIRST), (FIRST, FIRST)],
        (f"<p>{FIRST}" * 10_000, "\n\n".join([FIRST] * 10_000)),
        ("<div><b>" * 50_000 + "</i>" * 50_000 + FIRST, FIRST),
        ('<a x="' * 200_000, ""),
    ]
    rows = [(i or None, page) for i, (page, _) in enumerate(cases)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert [row.text for row in extracted_df.orderBy("page_id").collect()] == [
        t for _, t in cases
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_report_contains_full_article_for_every_sample_page(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        parts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, parts))

    report_df = queries.main_texts(spark, sample_dir)
    assert get_executed_plan(report_df).count(
        "in_slices("
    ) == 1 and "Exchange" not in get_executed_plan(report_df)
    pages = queries.read_corpus_table(spark, sample_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert sorted(map(tuple, report_df.collect())) == sorted(expected)
