"""The merge automaton against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from registrar.llm.bpe_automaton import Encoder, decode_documents, encode_documents
from tests.conftest import sf_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  a  b ", "a \n b\n\n  c", "<|endoftext|>", "x \n <|endoftext|>  <|endoftext|>y", "don't WE'LL 12345 ½²", "\x1c a\x1f\x85b  c d",
       "𝒳é́ 日本語 ­​", "aaaaaaaaaaaaaaaaaaaaaaa", "a" * 5000, " " * 999, "=-=-=-=-==--\t\t\t x", "\x00\x01"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_odd_and_random_texts(library):
    import numpy as np

    encoder, draw = Encoder(FILE), random.Random(5)
    alphabets = ["ab ", "the an", "aeiou st\n", "=-*# ", "".join(map(chr, range(32, 400)))]
    texts = ODD + ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(1, 60))) for _ in range(6000)]
    ids, sizes = encoder.encode(texts)
    assert len(sizes) == len(texts)
    for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert found.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_stored_documents_round_trip(spark, library):
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet")
    want = {(r.doc_id, tuple(library.encode(r.text or "", add_special_tokens=False).ids), r.text or "") for r in docs.collect()}
    got = decode_documents(encode_documents(docs, FILE), FILE)
    assert {(r.doc_id, tuple(r.ids), r.text) for r in got.collect()} == want
    assert got.count() == docs.count() and encode_documents(docs.limit(0), FILE).count() == 0
