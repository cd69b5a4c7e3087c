"""Tests for main-text extraction on synthetic pages with known article text."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_df,
    records,
    with_conflicting_columns,
)
from tillwatch.llm.extraction import extract_main_text, main_text
from tillwatch.llm.queries import page_texts

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "html": pa.string()})
FIRST_PARAGRAPH = "The river rose overnight, covering the lower fields, the old road and most of the orchard."
SECOND_PARAGRAPH = "By noon, however, the water had begun to fall, and people returned to look at the damage."
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MARKUP_FRAGMENTS = [
    " ",
    *"< > </ <! <![ <? -- p div a li td nav form header article & &# ; = ' x".split(),
]
LINKS_HTML = "".join(f"<p><a href='/{n}'>{FIRST_PARAGRAPH}</a></p>" for n in range(9))


def test_query_extracts_article_from_every_page(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    for row, page in zip(
        records(page_texts(spark, data_dir), "page_id"), pages, strict=True
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|<h1>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<main>{ARTICLE_HTML}</main><section id='comments'>{ARTICLE_HTML * 5}</section>",
            ARTICLE_TEXT,
        ),
        (
            f"<div class='has-sidebar'><aside>{FIRST_PARAGRAPH}</aside>{ARTICLE_HTML}<form>{FIRST_PARAGRAPH}</form></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div><p>{FIRST_PARAGRAPH}</p><div class='ad-slot'>Buy</div><p hidden>x</p><p>{SECOND_PARAGRAPH}</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div>{ARTICLE_HTML * 2}</div><div>{ARTICLE_HTML}</div><div>Top</div>",
            "\n\n".join([ARTICLE_TEXT] * 3),
        ),
        (
            f"<table><tr><td><a href=/>Home</a><td>{ARTICLE_HTML}<tr><td>2026</table>",
            ARTICLE_TEXT,
        ),
        (
            f"<header>Site</header><article><h1>Flood</h1><div>{ARTICLE_HTML}</div>",
            f"Flood\n\n{ARTICLE_TEXT}",
        ),
        (
            f"<article><header><h1>Flood</h1>By us</header>{ARTICLE_HTML}</article>",
            f"Flood\n\n{ARTICLE_TEXT}",
        ),
        (f"<form id='page'><div>{ARTICLE_HTML}</div></form>", ARTICLE_TEXT),
        (
            f"<div class='sidebar-layout'><main>{ARTICLE_HTML}</main><div>Tags</div></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<article>{ARTICLE_HTML}<ul><li>a<li>b</ul><ul><li><a href=/>c</a></ul>",
            f"{ARTICLE_TEXT}\n\na\n\nb",
        ),
        (
            "<p>a<b>b</b> \n c<br>d &amp;lt; &eacute;&#x41;<!-- e --></p>",
            "ab c d &lt; éA",
        ),
        (
            "<title>t</title><script>let p = '<p>x</p>'</script><style>p {}</style>plain",
            "plain",
        ),
        (f"{ARTICLE_HTML}<a href='/cut-o", ARTICLE_TEXT),
        (f"{ARTICLE_HTML}<!-- never closed <p>{FIRST_PARAGRAPH}", ARTICLE_TEXT),
        pytest.param(
            f"<![x]>a &#{'9' * 5000}; 1 < 2 &am", "a \ufffd 1 < 2 &am", id="references"
        ),
        ("<nav><p>Only, a, menu</p></nav><div class='ad'>and, an, advert</div>", ""),
    ],
)
def test_extracts_main_text_across_layouts(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='post comments-open'>{ARTICLE_HTML}</div>",
        f"<div>{ARTICLE_HTML}</div><div id='commentList'>{ARTICLE_HTML * 3}</div>",
        f"<div>{ARTICLE_HTML}<ol class='commentlist'><li>{FIRST_PARAGRAPH}</ol></div>",
        f"<div class='cookieBanner'>{ARTICLE_HTML}</div><div>{ARTICLE_HTML}</div><div id=sideBar>{ARTICLE_HTML}</div>",
        f"<article>{ARTICLE_HTML}<section><h2>Comments (2)</h2><article>{ARTICLE_HTML * 3}</article></section>",
        f"<div>{ARTICLE_HTML}</div><div><div><h3>12 comments</h3></div><article>{ARTICLE_HTML * 9}</div>",
        f"<div>{ARTICLE_HTML}<h2>Leave a Reply</h2><div id='respond'>{ARTICLE_HTML}</div></div>",
        f"<div class='sidebar'><article><p>{FIRST_PARAGRAPH}</p></article></div><div>{ARTICLE_HTML}</div>",
        f"<div>{ARTICLE_HTML}<p aria-hidden=true>{FIRST_PARAGRAPH}<p style='Visibility: hidden'>{FIRST_PARAGRAPH}</div>",
        f"<div class='site-header'><h1>The Valley News</h1></div><div>{ARTICLE_HTML}</div>",
    ],
)
def test_removes_boilerplate(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<div><div class='entry-header'><h1>Flood</h1>By us</div>{ARTICLE_HTML}",
            ["Flood", ARTICLE_TEXT],
        ),
        (
            f"<header class='post-top'><h1>Flood</h1></header><div>{ARTICLE_HTML}",
            ["Flood", ARTICLE_TEXT],
        ),
        (
            f"<article><h1 class='header'>Flood</h1>{ARTICLE_HTML}",
            ["Flood", ARTICLE_TEXT],
        ),
        (
            f"<div>{ARTICLE_HTML}<h2 id='related-work'>Related work</h2>",
            [ARTICLE_TEXT, "Related work"],
        ),
        (
            f"<div>{ARTICLE_HTML}<h2>Comments</h2><p>None.</p></div>",
            [ARTICLE_TEXT, "Comments", "None."],
        ),
        (
            f"<div>{ARTICLE_HTML}<pre>x = 1 <span class=comment># one</span></pre>",
            [ARTICLE_TEXT, "x = 1 # one"],
        ),
        (
            f"<section>{ARTICLE_HTML * 4}</section><section>The end.</section>",
            [ARTICLE_TEXT] * 4 + ["The end."],
        ),
        (
            f"<div>{ARTICLE_HTML * 4}</div><p>Later.</p><div>{ARTICLE_HTML}</div>",
            [ARTICLE_TEXT] * 4 + ["Later.", ARTICLE_TEXT],
        ),
    ],
)
def test_preserves_all_article_content(page, blocks):
    assert main_text(page) == "\n\n".join(blocks)


def test_handles_very_long_and_deeply_nested_pages():
    assert main_text(f"<div>{ARTICLE_HTML * 10_000}") == "\n\n".join(
        [ARTICLE_TEXT] * 10_000
    )
    assert (
        main_text("<div><b>" * 20_000 + ARTICLE_HTML + "</i>" * 20_000) == ARTICLE_TEXT
    )


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_malformed_markup_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [(None, None), (1, ""), (2, ARTICLE_HTML), (2, ARTICLE_HTML)]
    pages = records(
        extract_main_text(
            with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA), "text")
        ),
        "page_id",
    )
    assert [page["text"] for page in pages] == ["", "", ARTICLE_TEXT, ARTICLE_TEXT]
    assert_conflicting_columns_preserved(pages)


def test_empty_table(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []
