"""The encoder against the public reference encoder, and back to the same bytes."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from tessera.llm import bpe


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.read_ranks(bpe._vocabulary(None)))


@pytest.fixture(scope="module")
def reference(codec):
    return tiktoken.Encoding("reference", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_random_texts_get_the_reference_ids(codec, reference):
    rng = random.Random(7)
    alphabets = ["ab", "the an in er", "aeiourstln", "0123456789 ", " \n\t", "äöüßéñ漢字😀̀", "=-_*#/<>", "abcABC 12.,!?'s"]
    for trial in range(3_000):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 60)))
        assert codec.encode(text) == reference.encode_ordinary(text), text
        assert codec.decode(codec.encode(text)) == text.encode()


def test_long_pieces(codec, reference):
    for text in ("a" * 3_000, "ab" * 2_000, " " * 3_000, "=" * 3_001, "erthingtion" * 300):
        assert codec.encode(text) == reference.encode_ordinary(text)


def test_documents(spark, small, reference):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    for row in bpe.token_round_trip(docs).collect():
        ids = reference.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_odd_rows(odd_docs, no_docs):
    rows = bpe.tokenize(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all((row.token_ids == []) == (not row.text) for row in rows)
    assert bpe.tokenize(no_docs).count() == bpe.token_round_trip(no_docs).count() == 0
    assert set(bpe.tokenize(odd_docs).columns) == {*odd_docs.columns, "token_ids"}


def test_default_vocabulary_comes_from_the_environment():
    assert bpe._vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) == bpe._vocabulary(None)
