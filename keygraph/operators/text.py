"""Lines and tokens.

A line is the unit of tagging, and it is always one value in one row, so all
context a tagger needs from a line (previous and next token, line start) is
taken from the line's token array before it is exploded: no window and no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.functions.text import lines_of, tokens_of


def split_lines(documents: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``(*keys, line_no, line)``: the lines of every document, numbered from 0.

    A line ends at LF, CR or CRLF.  No empty line follows a final line end; a
    null or empty text has no lines.
    """
    keys = list(keys)
    return documents.select(*keys, F.posexplode(lines_of(F.col(text))).alias("line_no", "line"))


def tokenize(lines: DataFrame, keys: Sequence[str] = ("doc_id",), context: bool = False) -> DataFrame:
    """``(*keys, line_no, tok_no, token)``: the tokens of every line, numbered from 0.

    With ``context=True`` the rows also carry ``prev_token`` and ``next_token``
    (null at the line's ends), taken from the line's own token array.
    """
    keys = list(keys)
    listed = listed_tokens(lines, keys)
    if not context:
        return listed.select(*keys, "line_no", F.posexplode("tokens").alias("tok_no", "token"))
    return token_rows(listed, keys)


def listed_tokens(lines: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``(*keys, line_no, tokens)``: every line with the array of its tokens."""
    return lines.select(*keys, "line_no", tokens_of(F.col("line")).alias("tokens"))


def token_rows(listed: DataFrame, keys: Sequence[str] = ("doc_id",), following: bool = True) -> DataFrame:
    """``(*keys, line_no, tok_no, token, prev_token, next_token)`` of every token of listed lines.

    With ``following=False`` there is no ``next_token``.
    """

    def entry(tok, i):
        near = [F.get(F.col("tokens"), i - 1).alias("prev_token")]
        if following:
            near.append(F.get(F.col("tokens"), i + 1).alias("next_token"))
        return F.struct(i.alias("tok_no"), tok.alias("token"), *near)

    return listed.select(*keys, "line_no", F.inline(F.transform("tokens", entry)))
