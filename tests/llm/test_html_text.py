"""Tests for main-text extraction from HTML. All pages, including the malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caremart.llm import queries
from caremart.llm.html_text import (
    LineBlockConfig,
    extract_main_text,
    extract_page_text,
    find_content_bounds,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_dataframe, read_rows, with_conflicting_columns

ARTICLE_TEXT = " ".join(
    ["The river rose in the night, and by morning the mill stood in water."] * 3
)
LINKS = "".join(
    f'<li><a href="/{index}">A link to another page of this site</a>'
    for index in range(9)
)
BOILERPLATE_TEXT = "This site is run by volunteers."


def test_content_bounds_cover_dense_blocks_and_ignore_small_ones():
    lengths = [30, 0, 0, 0, 5, 200, 0, 3, 0, 0, 0, 150, 0, 0, 0, 0, 45, 0]
    assert find_content_bounds(lengths, LineBlockConfig()) == (4, 12)
    assert find_content_bounds([0, 0, 7, 0], LineBlockConfig()) == (2, 3)
    assert (
        find_content_bounds([], LineBlockConfig())
        == find_content_bounds([0, 0], LineBlockConfig())
        == (0, 0)
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<div><div>{BOILERPLATE_TEXT}</div></div><div><ul>{LINKS}</ul></div><div><div><h1>Flood</h1><p>{ARTICLE_TEXT}<p>Short."
            f"<p>{ARTICLE_TEXT}</div></div><div><div>{BOILERPLATE_TEXT}</div></div>",
            f"Flood {ARTICLE_TEXT} Short. {ARTICLE_TEXT}",
        ),
        (
            f"<header>{ARTICLE_TEXT}</header><main><article><header><h1>Flood</h1></header><p>{ARTICLE_TEXT}</p><div class='ad-2'>"
            f"{BOILERPLATE_TEXT}</div><form>{BOILERPLATE_TEXT}</form><p>End.</article><section id=comments><article>{ARTICLE_TEXT}</article>"
            f"</section></main><aside>{ARTICLE_TEXT}</aside><div role=dialog>{ARTICLE_TEXT}</div><footer>{ARTICLE_TEXT}",
            f"Flood {ARTICLE_TEXT} End.",
        ),
        (
            "<p>a&amp;b &lt;i&gt;\n\t c&nbsp;&#233;&#x1F600; <b>un</b>broken<br>1 < 2",
            "a&b <i> c é😀 unbroken 1 < 2",
        ),
        (
            '<script>x = "</p><p>no"</script><!-- <p>no --><style>p{}</style><p title="a>b">yes<p hidden>no',
            "yes",
        ),
        (
            "<body class=sidebar><div class=has-sidebar id=3ad9><p class=notice>no<p>yes<h2 id=related>too",
            "yes too",
        ),
        ("</div></p><p>stray and cut off <a href='x", "stray and cut off"),
        (
            f"<nav>{LINKS}</nav><article></article><footer>{BOILERPLATE_TEXT}</footer>",
            "",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=[
        "plain boxes",
        "furniture",
        "references",
        "raw text",
        "names",
        "broken",
        "no article",
        "huge reference",
    ],
)
def test_extracts_only_article_text(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "<!--", '<p x="', "<script ", "</b>", "&"]
)
def test_parses_long_malformed_pages_in_linear_time(unit):
    assert extract_page_text(f"<p>kept</p>{unit * 50_000}").startswith(("kept", "&"))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a&;\n",
                "<p>",
                "</p>",
                "<li>",
                "<article>",
                "</div>",
                "<script>",
                "<!--",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = extract_page_text("".join(parts))
    assert text == " ".join(text.split())


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page in read_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_texts(spark, medium_dir).collect(), expected)


def test_handles_nulls_duplicates_and_existing_text_column(spark):
    pages_df = make_dataframe(
        spark, "pages", [(None, None, None), (1, "u", ""), *[(2, "u", "<p>hi")] * 2]
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df).withColumnRenamed("url", "text")
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, "hi"),
        (2, "hi"),
    ]
