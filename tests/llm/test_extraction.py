"""Tests for main text extraction from HTML. All pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemart.llm.extraction import extract_text, extract_main_text
from pulsemart.llm.queries import page_texts, table
from tests.llm.corpus import LONG_TEXT, assert_columns_preserved, generate_text

TITLE = "A title"
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>So.</p><p>{SECOND}</p>"
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{generate_text(i, 3)}</a>" for i in range(6))
    + "</ul>"
)
BOILERPLATE_TEXT = generate_text("chatter", 300)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{BOILERPLATE_TEXT}</aside><footer>&copy; us</footer>",
    "no hints at all": f"<div>{LINKS_HTML}</div><div>We use cookies.</div><div><div>{ARTICLE_HTML}</div>"
    f"<div><p>See also</p>{LINKS_HTML}</div></div><div>All rights <a href=/>reserved</a></div>",
    "straight in the body": f"<div>{LINKS_HTML}</div>{ARTICLE_HTML}<div>By <a href=/>us</a></div>",
    "a table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Small print</table>",
    "longer comments": f"<div>{ARTICLE_HTML}</div><div id=readerComments><p>{BOILERPLATE_TEXT}</div>",
    "longer unmarked comments": f"<div>{ARTICLE_HTML}</div><div><p>{BOILERPLATE_TEXT}</div>",
    "a teaser marked as an article": f"<div>{ARTICLE_HTML}</div><article><p>Read next</article>",
    "comments as articles": f"<article>{ARTICLE_HTML}<section><article><p>{BOILERPLATE_TEXT}</article></article>",
    "unmarked text beside an article": f"<article>{ARTICLE_HTML}</article><div><p>{BOILERPLATE_TEXT}</div>",
    "furniture within": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class='ad x'>"
    f"Buy</div><p>So.<form>Mail<input></form><p hidden>x<p>{SECOND}{LINKS_HTML}</article>",
    "split by an advert": f"<div class=text><h1>{TITLE}</h1><p>{FIRST}</div><div>Buy <a href=/>"
    f"this now</a></div><div class=text><p>So.<p>{SECOND}</div>{LINKS_HTML}",
    "headline outside": f"{LINKS_HTML}<div><h1>{TITLE}</h1><div><p>{FIRST}<p>So.<p>{SECOND}</div></div>",
    "misleading wrappers": f"<form><div class='page sidebar-left'><div class=has-comments>{ARTICLE_HTML}",
    "line breaks": f"{LINKS_HTML}<div>{TITLE}<br>{FIRST}<br><br>So.<br/>{SECOND}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = (
        "<head><title>Tab</title><style>p{}</style><script>x='</p><p>'</script></head>"
    )
    page = f"<!DOCTYPE html><html>{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}</body></html>"
    assert extract_main_text(page) == f"{TITLE}\n{FIRST}\nSo.\n{SECOND}"


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p> a\n\t<b>b</b>c <i>&lt;d&gt;</i> <a href=x>&#233;&#x1F600;&amp;amp;</a>"
    assert extract_main_text(f"{page}<p><a href=y>A link</a><ul><li>1<li>2") == (
        "a bc <d> é😀&amp;\nA link\n1\n2"
    )


def test_handles_pathological_pages():
    assert extract_main_text("<div>" * 20_000 + "deep") == "deep"
    assert extract_main_text(f"<nav>{LINKS_HTML}</nav><footer>Bye</footer>") == ""
    assert extract_main_text(f"&#{'9' * 5000}; no markup") == "\ufffd no markup"
    assert (
        extract_main_text("<p>cut off &amp") == "cut off &"
        and extract_main_text("1 <") == "1 <"
    )
    for unclosed_markup in ("<a ", "<!--"):
        assert (
            extract_main_text("<p>before</p>" + unclosed_markup * 100_000) == "before"
        )


HTML_FRAGMENTS = "< > </ <p> </p> <a> <div </div> <![ <!-- --> <li> <svg> <td> <tr> <h1> <br/> &# ; = ' x"


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(), " ", "</body>", "<article>", "<script>"]
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extracts_article_blocks_from_crawled_pages(spark, small_data):
    expected = []
    for page in table(spark, small_data, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(page_texts(spark, small_data).collect()) == sorted(expected)


def test_handles_edge_case_rows(odd_pages):
    extracted_df = extract_text(odd_pages.withColumn("text", odd_pages.url))
    assert_columns_preserved(extracted_df, odd_pages, ["text"])
    long_text = LONG_TEXT.replace("\n", " ")
    assert [row.text for row in extracted_df.collect()] == [
        "One & all",
        "One & all",
        "",
        "",
        long_text,
    ]
