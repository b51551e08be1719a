"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from registrar.llm.near_duplicates import components, near_duplicate_groups
from tests.conftest import sf_dir


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def grouped(rows):
    """doc_id -> (size, smallest doc_id of its group), by all pairs."""
    sets = {k: shingles(t) for k, t in rows}
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys, holders = sorted(sets), {}
    for k in keys:
        for s in sets[k]:
            holders.setdefault(s, []).append(k)
    for k in keys:
        for other in {o for s in sets[k] for o in holders[s] if o < k}:
            common = len(sets[k] & sets[other])
            if 100 * common >= 80 * (len(sets[k]) + len(sets[other]) - common):
                a, b = sorted((find(k), find(other)))
                root[b] = a
    return {k: (len(sets[k]), find(k)) for k in keys}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(got.get(i, 0) == 0 for i in range(41)) and all(got[i] == 100 for i in range(101, 140)) and got[300] == 200
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_edited_copies_and_odd_texts(spark):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    rows = [None, "", " \n", "one two", "ONE two", "a b c d e", "a b c d e f", "É x", "é x"]
    for size in (8, 30, 200, 1500):
        for _ in range(6):
            base = draw.choices(vocabulary, k=size)
            for _ in range(12):
                words = list(base)
                for _ in range(draw.randint(0, max(1, size // 40))):  # chains around the threshold
                    words[draw.randrange(size)] = draw.choice(vocabulary)
                rows.append(" ".join(words) + (" " + passage if size == 200 else ""))
    rows = list(enumerate(rows))
    draw.shuffle(rows)
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in rows], "doc_id long, text string, n int, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == grouped(rows)
    strays = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, "c d")], "doc_id long, text string")
    assert sorted(map(str, near_duplicate_groups(strays).collect())) == sorted(
        f"Row(doc_id={k}, n_shingles=1, component_id={k})" for k in (None, 1, 1, 1))
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_stored_documents(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == grouped([(r.doc_id, r.text) for r in docs.collect()])
