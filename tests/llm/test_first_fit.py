"""First-fit decreasing packing: every token once, no gaps, no padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from registrar.llm.byte_tokens import ByteTokens
from registrar.llm.first_fit import first_fit_decreasing, pack_documents, without_gaps
from tests.conftest import sf_dir
from tests.llm.test_packing import assert_gapless

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held(sequence):
    return sum(x.length for x in sequence)


def test_tree_finds_the_first_sequence_with_room():
    draw = random.Random(5)
    for capacity in (5, 64, 1024):
        lengths = [draw.randint(1, capacity) for _ in range(700)]
        room, want = [], []
        for n in sorted(lengths, reverse=True):
            at = next((i for i, r in enumerate(room) if r >= n), len(room))
            if at == len(room):
                room.append(capacity)
                want.append([])
            room[at] -= n
            want[at].append(n)
        assert [[x.length for x in s] for s in first_fit_decreasing(lengths, capacity)] == want
    assert first_fit_decreasing([], 8) == []


def test_gaps_are_closed_by_cutting():
    draw = random.Random(6)
    for lengths in ([1], [8], [5, 5, 5], [draw.randint(1, 63) for _ in range(500)]):
        capacity = 64 if len(lengths) > 3 else 8
        full = without_gaps(first_fit_decreasing(lengths, capacity), capacity)
        assert all(held(s) == capacity or held(s).bit_count() == 1 for s in full)
        assert sum(held(s) < capacity for s in full) < capacity.bit_length()
        parts = defaultdict(list)
        for x in (x for s in full for x in s):
            parts[x.piece].append((x.start, x.length))
        for piece, length in enumerate(lengths):
            at = 0
            for start, n in sorted(parts[piece]):
                assert start == at and n > 0
                at += n
            assert at == length
    assert without_gaps([], 8) == []


def test_fast_ids_equal_the_library():
    tokenizer, fast = Tokenizer.from_file(FILE), ByteTokens(FILE)
    for text in ("", " ", "a<|endoftext|> b <|endoftext|", "É é\r\n\n  x\u0085y ﻿ don't  ", " " * 1_500_000 + "x", "中文" * 5000):
        assert fast.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_keep_every_token(spark):
    tokenizer = Tokenizer.from_file(FILE)
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet").selectExpr("doc_id", "text", "1 as row", "2 as length")
    docs = docs.unionByName(spark.createDataFrame(
        [(None, None, 1, 1), (-1, "<|endoftext|> É é x\tÅ don't " * 900, 1, 1), (-2, "", 1, 1)], docs.schema))
    packed = pack_documents(docs, FILE, group_pieces=50).collect()
    assert_gapless([(r.sequence_id, r.offset, r.length) for r in packed], 1024)
    filled, found = defaultdict(int), defaultdict(dict)
    for r in packed:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        filled[r.sequence_id] += r.length
        found[r.doc_id].setdefault(r.start, bytes(r.ids))
    assert all(n.bit_count() == 1 for n in filled.values())
    rows = docs.collect()
    ids = {(r.doc_id, r.text): np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4") for r in rows}
    assert sum(filled.values()) == sum(len(ids[r.doc_id, r.text]) for r in rows)
    repeated = {r.doc_id for r in rows if sum(x.doc_id == r.doc_id for x in rows) > 1}
    for r in rows:
        if r.doc_id is not None and r.doc_id not in repeated:
            assert b"".join(v for _, v in sorted(found[r.doc_id].items())) == ids[r.doc_id, r.text].tobytes()
            assert all(x.doc_tokens == len(ids[r.doc_id, r.text]) for x in packed if x.doc_id == r.doc_id)
    assert pack_documents(docs.limit(0), FILE).count() == 0
