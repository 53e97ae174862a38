"""Text patterns and column expressions for lines, tokens, words and scores.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One line of text: the characters up to LF, CR or CRLF (CRLF is one line end).
# No empty line follows a final line end, and an empty text has no lines.
LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"

# One token: a run of letters, a run of decimal digits, or a run of one repeated
# character that is neither letter, digit, separator (Z*) nor one of the
# controls U+0009..U+000D and U+001C..U+001F.  Java regex scans by code point.
# ASCII letters and digits are named too, since looking up a character's category
# takes longer, and runs are never tried again in part.
TOKEN_PATTERN = r"[a-zA-Z\p{L}]++|[0-9\p{Nd}]++|([^\p{L}\p{Nd}\p{Z}\t-\r\x1c-\x1f])\1*+"

# Surrounding white space of a word or line, Unicode-aware.  Each run of white
# space is tried from its start only, so long runs inside a line cost little.
_EDGE_SPACE = r"(?U)^\s+|(?<!\s)\s+$"


# Scores are compared to six decimals.  Plain rounding is unstable for scores
# that sit on a rounding midpoint, where summation order decides the result;
# the small bias above one half keeps such scores on one side.
SCORE_SCALE = 1e6
SCORE_BIAS = 0.5001


def lines_of(text: Column) -> Column:
    """Array of the lines of ``text`` (null or empty text gives an empty array)."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LINE_PATTERN), 1)


def tokens_of(line: Column) -> Column:
    """Array of the tokens of one line."""
    return F.regexp_extract_all(F.coalesce(line, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def trim_space(word: Column) -> Column:
    """``word`` without surrounding white space."""
    return F.regexp_replace(word, _EDGE_SPACE, "")


def norm_tag(tag: Column) -> Column:
    """A tag trimmed and upper-cased; null stays null."""
    return F.upper(trim_space(tag))


def score_key(score: Column) -> Column:
    """The score compared to six decimals, as a long: floor(score * 1e6 + 0.5001)."""
    return F.floor(score * F.lit(SCORE_SCALE) + F.lit(SCORE_BIAS)).cast("long")


def utc_date(timestamp) -> Column:
    """The date of a timestamp in UTC, whatever time zone the session uses."""
    return F.to_date(F.to_utc_timestamp(timestamp, F.current_timezone()))
