"""Text of web pages, on small pages made up for the test."""

from __future__ import annotations

import pytest

from keygraph.functions.markup import page_text, shown_text
from keygraph.plans.keyword_job import extract_keywords


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("plain\r\ntext", "plain  text"),
        ("<p>one <b>bo</b>ld</P>two", "\none bold\ntwo"),
        ("a<br/>b<button>c", "a\nb\nc"),
        ("x<!-- <p> -->y<!-- open <p>z", "xy"),
        ("<TITLE>t</title >s<script>if (a<b) '</p>'</SCRIPT>e<style>p{}", "se"),
        ("<a title='1 > 0' href = \"x>y\">link</a> <p don't>here", "link \nhere"),
        ("1 < 2 <3 <<b>p>", "1 < 2 <3 <p>"),
        ("cut <img src='never closed> off", "cut \n"),
        ("&lt;b&gt; &amp;lt; &#65;&#x42; &nosuch; &notit; &amp &#10;&NewLine;.", "<b> &lt; AB &nosuch; &notit; &amp   ."),
    ],
)
def test_shown_text(html, text):
    assert shown_text(html) == text


def test_null_pages_are_empty_texts(spark):
    assert [row[0] for row in spark.createDataFrame([(None,)], "html string").select(page_text("html")).collect()] == [""]
