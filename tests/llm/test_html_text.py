"""Pages rendered to text. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from tradeflow.llm.html_text import extract_text, render


@pytest.mark.parametrize("page,text", [
    ("<p>one<p>two &amp; three", "one\n\ntwo & three"),
    ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>", "- a\n- b\n  3. c"),
    ("<table><tr><th>Name<th>Price<tr><td>fig<td>10</table>", "Name  Price\nfig   10"),
    ("<title>t</title><style>p{}</style><script>'</p>'</script>seen<!-- not -->", "seen"),
    ("a<p hidden>b</p><span style='display: none'>c</span>d", "ad"),
    ("<pre> x\n   y</pre>", " x\n   y"), ("a<br>b <b>c", "a\nb c"), ("1 < 2 and <", "1 < 2 and <"),
    ("</div></p>text</table>", "text"), ("<div>" * 5000 + "deep", "deep"), (None, ""), ("", ""),
    ("<table><tr><td>" + "x" * 1000 + "<td>b<tr><td>c<td>d</table>", "x" * 1000 + "  b\nc" + " " * 81 + "d"),
    ("<table><tr><td>" + "word " * 30 + "<td>b<tr><td>c<td>d</table>",
     "word " * 15 + "word  b\n" + "word " * 13 + "word\nc" + " " * 80 + "d"),
    ("<textarea>typed &lt;b></textarea> <select><option>one<option selected>two</select> <svg><text>drawn</text></svg>",
     "typed <b> two drawn"), ("<select multiple><optgroup><option>one<option>two</select>", "one two"),
    ("<dialog>shut</dialog><dialog open>ajar</dialog>", "ajar"), ("seen<b title='", "seen"),
    ("<table><colgroup><col><tr><td>a<td>b</table>", "a  b"), ("<table><td>a<td>b<tr><td>c</table>", "a  b\nc"),
    ("<table><form><tr><td>a</form><td>b</table>c", "a  b\n\nc"), ("<table><tr><form><td>a</table>", "a"),
    ("<table>one <b>two</b><caption>cap<tr>three<td>a</td>four</table>", "one twothreefour\n\ncap\na"),
    ("<table><b>x<tr><td>a<table><tr><td>in</table>b</table>", "x\n\na\n\nin\n\nb"),
    ("<table><tr><td>a<tr><table><tr><td>b</table>", "a\n\nb"),
    ("<table><tr><td><template><tr>no</template>a</table>", "a"),
    ("<html><head><title>t</title><h1>Hello</h1><p>text", "Hello\n\ntext"),
    ("<head>\n<meta a=b><style>p{}</style>\n text <b>on</b>", "text on"),
    ("<p><img alt=Joe's>I don't know what <b>this</b> is", "I don't know what this is"),
    ("<a title='a > b' href = \"x>y\" it's>link</a> isn't", "link isn't"), ("<a b=c?d='>it's</a>", "it's")])
def test_render(page, text):
    assert render(page) == text


@pytest.mark.parametrize("part", ["<b", '<a b="', "<a b='>'", "</script", "<!--", "<a =", "<table><tr>", "<a b=\"'"])
@pytest.mark.parametrize("start", ["", "<script>", "<a b='"])
def test_broken_markup_takes_no_time(part, start):
    page = start + part * (1_000_000 // len(part))
    began = time.process_time()
    render(page)
    assert time.process_time() - began < (5 if "table" in part else 1)


def test_every_row_gets_its_text(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (2, None, None)], "page_id int, html string, text string")
    assert [(r.page_id, r.text) for r in extract_text(pages).collect()] == [(1, "a"), (2, "")]
