from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm.html_text import extract_text, render
from filmstrata.llm.queries import html_visible_text
from tests.llm.texts import read_table_rows
from tests.support import data_dir, physical_plan, rows

PAGE_CASES = {
    "inline text runs on": (
        "a <b>b</b><i>c </i>\n d&amp;e&nbsp;&#x41;",
        "a bc d&e\xa0A",
    ),
    "paragraphs end each other": (
        "<h1>T</h1><p>a<p>b<div>c</div><div>d",
        "T\n\na\n\nb\n\nc\nd",
    ),
    "head and body are implied": ("<title>t</title><meta a=b>shown", "shown"),
    "line breaks": ("a<br>b<br><br>c<br><p>d</br>e", "a\nb\n\nc\n\nd\ne"),
    "stray end tags": ("a</p>b</div></b>c", "a\n\nbc"),
    "scripts hide markup": ("<script>x='</p><p>'</script>a<style>p{}</STYLE >b", "ab"),
    "comments": ("<!DOCTYPE html>a<!-- <p>b -->c<?pi?><!-->d<!-- open", "acd"),
    "a lone angle is text": ("1 < 2 <3 <a title='x>y'>z</a><b cut", "1 < 2 <3 z"),
    "hidden": (
        "a<p hidden>b<p style='DISPLAY: none'>c<p>d<template>e</template>",
        "a\n\nd",
    ),
    "visibility is inherited and can return": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>",
        "b",
    ),
    "style rules cascade": (
        "<i class='x y'>a</i><i class=y id=z>b</i><u>c</u><s>d</s><style>/* u{display:none} */"
        "#z{display:inline} .y, s{display:none} @media print{u{display:none}}</style>",
        "bc",
    ),
    "closed details and dialogs": (
        "<details><summary>s</summary>x</details><details open>y</details><dialog>z</dialog>",
        "s\ny",
    ),
    "fields": (
        "<input type=hidden value=a><input value=b><select><option>c<option>d",
        "b\nc\nd",
    ),
    "a misnested hidden element ends": ("<b hidden><div>a</b></div>c", "c"),
    "drawings close themselves": (
        "<svg><title/><desc>d</desc><text>t</text></svg>",
        "t",
    ),
    "preformatted": ("a<pre>\n x  y\n\n\tz</pre>b", "a\n\n x  y\n\n\tz\n\nb"),
    "nested lists": (
        "<ul><li>a<br>b<ol start=9><li>c<li>d</ol><li><li>e</ul>f",
        "- a\n  b\n  9. c\n  10. d\n- e\n\nf",
    ),
    "numbering": (
        "<ol reversed><li>a<li value=7>b<li><b></b>c</ol>",
        "3. a\n7. b\n6. c",
    ),
    "letters and numerals": (
        "<ol type=a start=26><li>p<li>q<li type=I value=1994>r<li value=0>s<ol><li>t</ol></ol>",
        "z. p\naa. q\nMCMXCIV. r\n0. s\n   1. t",
    ),
    "styles choose the markers": (
        "<style>nav ul{list-style:none} ol{list-style-type:lower-roman}</style>"
        "<nav><ul><li>a<li>b</ul></nav><ol start=4><li>c<li style='list-style:square'>d</ol>",
        "a\nb\n\niv. c\n- d",
    ),
    "soft hyphens do not show": ("Sil&shy;ben\xadtrennung", "Silbentrennung"),
    "terms and quotes": ("<dl><dt>t<dd>d<dt>u</dl><blockquote>q", "t\n  d\nu\n\n  q"),
    "cells line up": (
        "<table><tr><th>name<th>n<tr><td>a<td>1000<td>x<tr><td>漢字漢<td>2</table>",
        "name    n\na       1000  x\n漢字漢  2",
    ),
    "rows are implied and spans respected": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<td>c<br>d</table>",
        "a  wide cell\n   b  c\n      d",
    ),
    "cells align to the right and to the centre": (
        "<style>.n{text-align:right}</style><table><td>wider<td>1000<td>x"
        "<tr align=center><td>a<td class=n>2<td>y<tr><td>b<td align=RIGHT>30</table>",
        "wider  1000  x\n  a       2  y\nb        30",
    ),
    "spans end with their group of rows": (
        "<table><thead><td rowspan=5>a<td>b<tbody><td rowspan=0>c<td>d<tr><td>e<tfoot><td>f",
        "a  b\nc  d\n   e\nf",
    ),
    "a table outside a cell ends the open one": (
        "<table><td>a<td>b</tr><table><td>c<td>d</table>e",
        "a  b\n\nc  d\n\ne",
    ),
    "caption and stray text come first, the foot last": (
        "<table><caption>c</caption><tfoot><td>f<tbody><tr hidden><td>h<tr><td>b</td>s</table>",
        "c\ns\nb\nf",
    ),
    "a table within a table": (
        "<table><td>side<td><table><td>a<td>b<tr><td>ccc<td>d</table></table>",
        "side\n\na    b\nccc  d",
    ),
    "a cell outside a table": ("<td>a</td><tr>b", "ab"),
    "an endless number": ("a&#" + "9" * 5_000 + ";", "a\ufffd"),
}
STYLED_HTML = """<html class=js><body id=top><div class="tabs md:on"><p class="pane on">a<p class=pane>b
    <section><p class=pane data-state="shut">c</section></div><p class=pane>d"""
# Maps each stylesheet to the letters it leaves visible in STYLED_HTML.
STYLESHEET_CASES = {
    ".pane{display:none} .pane.on{display:block}": "a",
    ".pane.on{display:block} .pane{display:none}": "a",
    ".pane{display:none!important} #top .pane{display:block}": "",
    ".tabs .pane{display:none}": "d",
    ".tabs>.pane, BODY > P{display:none}": "c",
    "html.js body .md\\:on section *{display:none}": "abd",
    ".pane:not(.on){display:none}": "a",
    "[data-state='shut']{visibility:hidden} [data-state=open], [lang]{display:none}": "abd",
    "body{display:none} .on::after, .pane:before{display:none}": "abcd",
    ".pane{display:none} .tabs:hover .pane{display:block}": "",
    ".pane:first-child, .on + .pane, [class^=x], p:not(.a, .b){display:none}": "abcd",
    "p{display:none} .tabs > p:nth-child(odd){display:block}": "ab",
    "p{display:none} @media (min-width:9px){.on{display:block}} @media print{p{display:flex}}": "a",
    "@media (max-width:9px){p{display:none}} @media screen{.on{display:none}}": "bcd",
    "<!-- @import url(x); .on{display:none} --> }} section{display:none}": "bd",
}
TAG_NAMES = "p div ul ol li dl dd table tr td th caption tbody b a h1 h2 pre br button option".split()


@pytest.mark.parametrize("page, text", PAGE_CASES.values(), ids=list(PAGE_CASES))
def test_layout(page, text):
    assert render(page) == text


@pytest.mark.parametrize("sheet, shown", STYLESHEET_CASES.items())
def test_css_selectors_and_media_queries(sheet, shown):
    assert render(f"{STYLED_HTML}<style>{sheet}</style>") == "\n\n".join(shown)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*'p.#[]="():,>+~*{}@; \\', "not", "on", "{display:none}"])
    )
)
def test_malformed_stylesheet_does_not_raise_or_add_text(css_tokens):
    assert set(render(f"{STYLED_HTML}<style>{''.join(css_tokens)}").split()) <= set(
        "abcd"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAG_NAMES)), max_size=40
    )
)
def test_arbitrary_visible_tags_render_each_word_once(tags):
    page = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "start, step",
    [
        ("", "<div>"),
        ("", "<ul><li>"),
        ("", "<table><td>"),
        ("<table>", "<tr><td rowspan=9999>"),
    ],
)
def test_deep_nesting_preserves_text_with_linear_output_size(start, step):
    sheet = "<style>div div > div b, li li b, td * b{display:none}</style>"
    text = render(sheet + start + f"{step}x" * 5_000)
    assert text.count("x") == 5_000 and len(text) < 5_000 * 500


def test_handles_edge_case_rows_and_conflicting_column(spark):
    pages = spark.createDataFrame(
        [(1, None, "old"), (None, "", None), (2, "<p>a", "old"), (2, "<p>a", "old")],
        "page_id long, html string, text string",
    )
    assert rows(extract_text(pages)) == [(1, ""), (None, ""), (2, "a"), (2, "a")]
    assert extract_text(pages.limit(0)).isEmpty()


def test_extracts_all_visible_words_from_sample_pages_without_shuffle(spark):
    extracted = html_visible_text(spark, data_dir("sf0.01"))
    assert "Exchange" not in physical_plan(extracted)
    texts = dict(rows(extracted.select("page_id", "text")))
    for page in read_table_rows("pages"):
        visible_text = re.sub(
            r"<[^>]*>|&\w+;", " ", page["html"].partition("<body>")[2]
        )
        assert re.findall(r"\w+", texts[page["page_id"]]) == re.findall(
            r"\w+", visible_text
        )
