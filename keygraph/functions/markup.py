"""The text that a web page shows, without its markup."""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that a reader never sees in the page, and elements that run on within a line.
UNSEEN = "title|script|style"
INLINE = "a|b|code|em|i|small|span|strong|sub|sup|u"

_NAME_END = r"(?=[\s/>]|\Z)"
# The rest of a tag: up to the next '>' outside a quoted attribute value.
_TAG_REST = r"""(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+(?:>|\Z)"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<unseen>{UNSEEN}){_NAME_END}{_TAG_REST}.*?(?:</(?P=unseen){_NAME_END}{_TAG_REST}|\Z)"
    rf"|</?(?:{INLINE}){_NAME_END}{_TAG_REST}"
    rf"|(?P<line_end><[a-z/!?]{_TAG_REST})",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_REFERENCE = re.compile(r"&(?:#[0-9]{1,99}|#[xX][0-9a-fA-F]+|(?P<name>[A-Za-z][A-Za-z0-9]*));")


def _one_line(text: str) -> str:
    return text.replace("\r", " ").replace("\n", " ")


def _character(reference: re.Match) -> str:
    name = reference["name"]
    return _one_line(html5.get(f"{name};", reference[0]) if name else unescape(reference[0]))


def shown_text(html: str | None) -> str:
    """What a page shows, one line for each stretch between tags that end a line.

    Comments and inline tags vanish, as do titles, scripts and styles with
    their content.  Markup that is never closed runs to the end.  Character
    references become their characters once; unknown ones stay.
    """
    lines = _MARKUP.sub(lambda markup: "\n" if markup["line_end"] else "", _one_line(html or ""))
    return _REFERENCE.sub(_character, lines)


@F.pandas_udf(T.StringType())
def page_text(html: pd.Series) -> pd.Series:
    """``shown_text`` of a column; null is an empty text."""
    return html.map(shown_text)
