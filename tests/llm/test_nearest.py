"""Neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from registrar.llm.nearest import Lists, nearest_neighbours
from tests.conftest import sf_dir


def brute(rows, k):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(np.float64)
    out = {}
    for i, v in zip(ids, x):
        if i % 20 == 0:
            s = x @ v
            out[int(i)] = [(int(ids[j]), float(s[j])) for j in np.lexsort((ids, -s.round(12))) if ids[j] != i][:k]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_stored_vectors_reach_the_recall(spark):
    table = spark.read.parquet(f"{sf_dir('sf0.1')}/embeddings.parquet")
    want = brute([(r.vec_id, r.embedding) for r in table.collect()], 20)
    got = found(nearest_neighbours(table, F.col("id") % 20 == 0))
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    hits = [len({i for i, _ in want[q]} & {i for i, _ in got[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9


def test_odd_rows_copies_and_small_parts(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.standard_normal(6) * (1 + i % 3)]) for i in range(300)]
    rows += [(1000 + i, [3.0, 0.0, 0.0, 0.0, 0.0, 1.0]) for i in range(200)]  # copies of one vector
    odd = [(2000, None), (2020, [0.0] * 6), (2040, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2060, [float("nan")] * 6), (2080, [float("inf")] + [0.0] * 5),
           (None, [1.0] * 6), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<double>, list int, entry int")
    got = found(nearest_neighbours(table, F.col("id") % 20 == 0, k=5, how=Lists(rows=1000, part_rows=40)))
    want = brute(rows, 5)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert nearest_neighbours(table.limit(0), F.col("id") % 20 == 0).count() == 0
    two = found(nearest_neighbours(table.filter("vec_id in (0, 1)"), F.col("id") % 20 == 0))
    assert [i for i, _ in two[0]] == [1]


def test_isolated_vectors_and_small_groups_get_full_results(spark):
    draw, rows = np.random.default_rng(2), []
    for group in range(120):
        middle = draw.standard_normal(12)
        for _ in range(1 + group % 12):
            x = middle / np.linalg.norm(middle) + 0.001 * draw.standard_normal(12)
            rows.append((len(rows), [float(v) for v in x / np.linalg.norm(x)]))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = brute(rows, 20)
    got = found(nearest_neighbours(table, F.col("id") % 20 == 0, how=Lists(rows=8)))
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len({i for i, _ in want[q]} & {i for i, _ in got[q]}) / 20 for q in want]) >= 0.9
    few = found(nearest_neighbours(table.filter("vec_id < 15"), F.col("id") % 20 == 0, how=Lists(rows=2)))
    assert {i for i, _ in few[0]} == set(range(1, 15))
