"""Packing: every token once, no gaps, few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from registrar.llm.packing import pack_documents, place_pieces, plan_sequences
from tests.conftest import sf_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assert_gapless(rows, capacity):
    """rows: sequence, offset, length."""
    by = defaultdict(list)
    for s, o, n in rows:
        by[s].append((o, n))
    for places in by.values():
        at = 0
        for o, n in sorted(places):
            assert o == at
            at += n
        assert at <= capacity
    return len(by)


def test_plan_fills_sequences():
    draw = random.Random(3)
    for capacity in (7, 64, 4096):
        counts = {draw.randint(1, capacity): draw.randint(1, 400) for _ in range(60)}
        runs, sequences = plan_sequences(counts, capacity)
        slots = [(r.first_sequence + i // r.each, r.filled + i % r.each * r.length, r.length) for r in runs for i in range(r.pieces)]
        assert {n: sum(x[2] == n for x in slots) for n in counts} == counts
        assert assert_gapless(slots, capacity) == sequences
        # First-fit decreasing, piece by piece, needs no fewer.
        room = []
        for n in sorted((n for n, k in counts.items() for _ in range(k)), reverse=True):
            i = next((i for i, r in enumerate(room) if r >= n), None)
            if i is None:
                room.append(capacity - n)
            else:
                room[i] -= n
        assert sequences <= len(room) * 1.02 + 1
    assert plan_sequences({}, 8) == ([], 0)


def test_documents_keep_every_token(spark):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.no_truncation()
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet").selectExpr("doc_id", "text", "1 as piece", "2 as length")
    docs = docs.unionByName(spark.createDataFrame(
        [(None, None, 1, 1), (-1, "<|endoftext|> É é x\tÅ don't " * 900, 1, 1), (-2, "", 1, 1)], docs.schema))
    packed = pack_documents(docs, FILE, capacity=512, end_id=1).collect()
    assert_gapless([(r.sequence_id, r.offset, r.length) for r in packed], 512)
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in packed)
    starts = defaultdict(dict)
    for r in packed:
        starts[r.doc_id].setdefault(r.start, bytes(r.ids))
    for r in docs.collect():
        want = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        if r.doc_id is not None:
            assert b"".join(v for _, v in sorted(starts[r.doc_id].items())) == want
    assert pack_documents(docs.limit(0), FILE).count() == 0


def test_a_common_length_is_ranked_in_buckets(spark):
    pieces = spark.range(3000).selectExpr("id as row", "id as key", "cast(if(id % 3 = 0, 5, 3) as long) as length")
    got = place_pieces(pieces, 8, bucket_rows=50).collect()
    assert len(got) == 3000 and assert_gapless([(r.sequence_id, r.offset, r.length) for r in got], 8) == 1500
