"""Token ids against the tokenizers library, and exact round trips of the coded files."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keygraph.llm import simple8b, token_files
from keygraph.llm.bpe import WORD_TOKENIZER, decode_documents, encode_documents, tokenizer_text
from keygraph.llm.token_files import BYTE_TOKENIZER, PieceEncoder, list_token_files, write_token_files
from keygraph.llm.bpe import WordEncoder
from tests.llm.rows import ODD_TEXTS, documents

TEXTS = [
    *ODD_TEXTS,
    "Hello <|endoftext|> wOrld<|startoftext|>x's don't ΑΣ ΟΔΟΣ. İstanbul é 12345 ﬁ",
    " \n a   b\n\n x\n \ny ",
    "supercalifragilistic" * 30,
]
SIGNS = st.text(st.sampled_from(list("abTHE's12  \n\t é́Σ\x1c<|>.")) | st.characters(codec="utf-8"), max_size=40)


@pytest.fixture(scope="module")
def word_encoder():
    text = tokenizer_text(WORD_TOKENIZER)
    return WordEncoder(text), Tokenizer.from_str(text)


@pytest.fixture(scope="module")
def piece_encoder():
    text = tokenizer_text(BYTE_TOKENIZER)
    return PieceEncoder(text, 2), Tokenizer.from_str(text)


def library_ids(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoder_equals_the_library(word_encoder):
    own, library = word_encoder

    @settings(max_examples=500, deadline=None)
    @given(SIGNS)
    def check(text):
        ids = own.encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == library_ids(library, text)
        assert own.decode(ids) == library.decode(library_ids(library, text), skip_special_tokens=False)

    check()


def test_piece_encoder_equals_the_library(piece_encoder):
    own, library = piece_encoder

    @settings(max_examples=500, deadline=None)
    @given(st.lists(SIGNS, max_size=5))
    def check(texts):
        expected = [[*library_ids(library, text), 2] for text in texts]
        ids, sizes = own.encode(pa.array(texts, pa.string()))
        assert ids.tolist() == sum(expected, []) and sizes.tolist() == [*map(len, expected)]

    check()


def test_piece_encoder_with_little_memory(piece_encoder, monkeypatch):
    own, library = piece_encoder
    monkeypatch.setattr(token_files, "PIECES_HELD", 20)
    for text in TEXTS * 2:
        assert own.encode(pa.array([text or ""]))[0].tolist() == [*library_ids(library, text or ""), 2]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 63), st.integers(1, 400)), max_size=20),
)
def test_coded_numbers_come_back(runs):
    numbers = np.array([value >> shift for value, shift, times in runs for _ in range(times)], np.uint64)
    words, offsets = simple8b.encode(numbers)
    assert (simple8b.decode(words, offsets, len(numbers)) == numbers).all()


def test_documents_encode_and_decode(spark, word_encoder):
    library, definition = word_encoder[1], tokenizer_text(WORD_TOKENIZER)
    rows = decode_documents(encode_documents(documents(spark, TEXTS), definition), definition).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library_ids(library, TEXTS[row.doc_id] or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(documents(spark, []), definition).count() == 0


def test_token_files_hold_all_documents_in_order(spark, tmp_path, piece_encoder):
    library, texts = piece_encoder[1], TEXTS * 20
    order = [(7 * number) % len(texts) for number in range(len(texts))]
    write_token_files(documents(spark, texts, order), tokenizer_text(BYTE_TOKENIZER), f"{tmp_path}/tokens")
    rows = sorted(list_token_files(spark, f"{tmp_path}/tokens").collect())
    by_id, start = dict(zip(order, texts, strict=True)), 0
    assert [row.doc_id for row in rows] == list(range(len(texts)))
    for row in rows:
        ids = np.array([*library_ids(library, by_id[row.doc_id] or ""), 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_of_null_ids_and_no_rows(spark, tmp_path):
    definition = tokenizer_text(BYTE_TOKENIZER)
    write_token_files(documents(spark, ["a", "a", None], [None, 3, 3]), definition, f"{tmp_path}/few")
    rows = [(row.doc_id, row.start, row.n_tokens) for row in list_token_files(spark, f"{tmp_path}/few").orderBy("start").collect()]
    assert rows[0] == (None, 0, 2) and [row[0] for row in rows[1:]] == [3, 3]
    write_token_files(documents(spark, []), definition, f"{tmp_path}/none")
    assert list_token_files(spark, f"{tmp_path}/none").count() == 0
