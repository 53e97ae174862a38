"""Secret spans against plain regular expressions over whole texts.  All secrets here are made up for the test."""

from __future__ import annotations

import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keygraph.llm.secret_scan import BASE62, KINDS, _automaton, find_secrets, scan_secrets
from tests.llm.rows import ODD_TEXTS, documents

AUTOMATON = _automaton()
PLAIN = {
    "assign": (
        re.compile(
            r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        lambda m: len(m[2]) >= 12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}


def plain_spans(text):
    found = [(m.start(), KINDS.index(k), m.end()) for k, (p, ok) in PLAIN.items() for m in p.finditer(text) if ok(m)]
    return sorted(found)


def token_with_checksum(body="a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"):
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return body + digits


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["token", "TOKEN=", "secret", "api_key", "ApiKey", ": ", "= '", '"', " ", "İ", "K", "ſ", "é", "\n",
             "AKIA", "AKIA0123456789ABCD", "abcdef0123456789", "deadbeef", "0123456789ab", "xyz.w-v_u+t/s=", "akia"]
        ),
        max_size=14,
    )
)
def test_base_spans_match_plain_patterns(parts):
    text = "".join(parts)
    assert [span for span in find_secrets(text, AUTOMATON) if span[1] < 3] == plain_spans(text)


@pytest.mark.parametrize("prefix,kind", [("ghp_", "github"), ("npm_", "npm")])
def test_tokens_need_a_right_checksum(prefix, kind):
    good = prefix + token_with_checksum()
    wrong = good[:-1] + ("0" if good[-1] != "0" else "1")
    assert find_secrets(f"é {good} {wrong}", AUTOMATON) == [(2, KINDS.index(kind), 2 + len(good))]


def test_every_row_gets_its_spans(spark):
    texts = [*ODD_TEXTS, "password = 'correct-horse-battery'", "\U0001f600 0123456789abcdef0"]
    rows = {row.doc_id: [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in row.spans] for row in scan_secrets(documents(spark, texts)).collect()}
    assert rows == {number: plain_spans(text or "") for number, text in enumerate(texts)}
    assert scan_secrets(documents(spark, [])).count() == 0
    assert scan_secrets(documents(spark, ["a", "a"], [None, None])).count() == 2
