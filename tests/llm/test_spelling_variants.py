"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from registrar.llm.spelling_variants import Cells, near_pairs, spelling_variants
from tests.conftest import sf_dir


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def counted(texts, least=7):
    lower = lambda run: "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
    words = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return {w: n for w, n in words.items() if len(w) >= least and n >= 2}


def brute_force(words):
    """word: form, root, n, n_near, form_n."""
    others, without = {w: set() for w in words}, {}
    for w in words:
        for i in range(len(w)):
            without.setdefault((w[:i], w[i + 1:]), []).append(w)
            if w[:i] + w[i + 1:] in words:
                others[w].add(w[:i] + w[i + 1:])
                others[w[:i] + w[i + 1:]].add(w)
    for same in without.values():
        for w in same:
            others[w].update(x for x in same if x != w)
    assert all(near(w, x) for w, found in others.items() for x in found)
    form = {}
    for w, n in words.items():
        best = min(others[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best is not None and words[best] >= 10 * n else None

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(others[w]), words.get(form[w])) for w, n in words.items()}


def result(df):
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_near_pairs_are_all_pairs_one_edit_apart():
    draw = random.Random(2)
    words = sorted({"".join(draw.choices("aabcé÷", k=draw.randint(5, 7))) for _ in range(1500)})
    for a in (5, 6, 7):
        for b in (a, a + 1):
            short, long = [w for w in words if len(w) == a], [w for w in words if len(w) == b]
            rows, others = near_pairs(short, long, leaf=8)
            assert sorted(zip(rows.tolist(), others.tolist())) == [(i, j) for i, x in enumerate(short) for j, y in enumerate(long) if near(x, y)]


@pytest.mark.parametrize("data,how", [("sf0.01", Cells()), ("odd", Cells(cell_words=60, sample=500, leaf=4))])
def test_documents(spark, data, how):
    docs = spark.read.parquet(f"{sf_dir(data)}/documents.parquet")
    want = brute_force(counted(r.text for r in docs.collect()))
    assert result(spelling_variants(docs, how=how)) == want and len(want) > 1000


def test_chains_ties_and_odd_rows(spark):
    # Each word of the chain is ten times as common as the one before.
    text = " ".join(["planets"] * 2 + ["planety"] * 20 + ["planezy"] * 200 + ["Plane×ÿy"] * 2 + ["garden"] * 9)
    docs = spark.createDataFrame([(1, text, 3), (2, None, 3), (None, "", 3), (None, "bxxxxxx axxxxxx cxxxxxx bxxxxxx axxxxxx cxxxxxx", 3)],
                                 "doc_id long, text string, n int")
    got = result(spelling_variants(docs))
    assert got["planets"] == ("planety", "planezy", 2, 1, 20) and got["planezy"] == (None, "planezy", 200, 1, None)
    assert got["axxxxxx"] == (None, "axxxxxx", 2, 2, None) and "garden" not in got and "plane×ÿy" in got
    assert got == brute_force(counted(r.text for r in docs.collect()))
    assert spelling_variants(docs.limit(0)).count() == 0
