"""The queries over a whole data folder: one row per document, and the digests they derive."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keygraph.llm import bpe, exact_dedup, line_dedup, secret_scan, sharding, simhash, token_files
from tests.llm.test_secret_scan import PLAIN, plain_spans
from tests.llm.test_simhash import components, plain_fingerprint


@pytest.fixture(scope="module")
def texts(spark, tiny_dir):
    return {row.doc_id: row.text for row in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}


@pytest.mark.parametrize(
    "query",
    [
        exact_dedup.duplicate_groups,
        line_dedup.documents_without_repeated_lines,
        sharding.document_shards,
        token_files.document_token_files,
    ],
)
def test_one_row_per_document(spark, tiny_dir, texts, query):
    assert sorted(row.doc_id for row in query(spark, tiny_dir).collect()) == sorted(texts)


def test_secret_digests(spark, tiny_dir, texts):
    for row in secret_scan.document_secrets(spark, tiny_dir).collect():
        spans = [f"{list(PLAIN)[kind]}:{start}:{end}" for start, kind, end in plain_spans(texts[row.doc_id])]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(kind) for s in spans) for kind in PLAIN)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_token_digests(spark, tiny_dir, texts):
    library = Tokenizer.from_str(bpe.tokenizer_text(bpe.WORD_TOKENIZER))
    for row in bpe.document_tokens(spark, tiny_dir).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_near_duplicate_groups(spark, tiny_dir, texts):
    ids = sorted(texts)
    values = [plain_fingerprint(texts[doc_id]) for doc_id in ids]
    expected = {doc_id: (f"{value:016x}", ids[at]) for doc_id, value, at in zip(ids, values, components(values), strict=True)}
    rows = simhash.document_near_duplicates(spark, tiny_dir).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in rows} == expected
