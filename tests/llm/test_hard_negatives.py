"""Hard negatives against plain exact scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrar.llm.hard_negatives import Mining, Vectors, hard_negatives, scores_within
from tests.conftest import sf_dir


def brute_force(rows, every, k=5, n=3):
    """rows: id, label, vector."""
    good = {(i, y, tuple(math.floor(256 * float(x)) for x in v)) for i, y, v in rows
            if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    good = sorted(good)
    width = max((len(v) for _, _, v in good), default=0)
    vectors = np.array([v + (0,) * (width - len(v)) for _, _, v in good], np.int64).reshape(len(good), width)
    found = []
    for at, (a, label, _) in enumerate(good):
        if a % every:
            continue
        scores = sorted(((-int(s), i, y) for s, (i, y, _) in zip(vectors @ vectors[at], good) if i != a))
        for p, positive, _ in [x for x in scores if x[2] == label][:k]:
            fit = [(s, i) for s, i, y in scores if y != label and 50 * -p <= 100 * -s <= 95 * -p][:n]
            found += [(a, positive, r, i, -p, -s) for r, (s, i) in enumerate(fit, 1)]
    return sorted(found)


def result(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("data,how", [("sf0.01", Mining()), ("sf0.1", Mining()), ("odd", Mining(part_rows=40, anchor_rows=5))])
def test_embeddings(spark, data, how):
    table = spark.read.parquet(f"{sf_dir(data)}/embeddings.parquet").select("vec_id", "embedding", "label", F.lit(1).alias("id"))
    want = brute_force([(r.vec_id, r.label, r.embedding) for r in table.collect()], 50)
    assert result(hard_negatives(table, F.col("id") % 50 == 0, how)) == want and want


def test_ties_copies_and_odd_rows(spark):
    nan = float("nan")
    rows = [(i, i % 2, [1.0, 0.5, 0.25 * (i % 3)]) for i in range(40)] + [(i, 1, [0.75, 0.5, 0.0]) for i in range(40, 60)]
    rows += [(60, 0, [0.0, 0.0, 0.0]), (61, None, [1.0, 1.0, 1.0]), (62, 0, None), (63, 0, [1.0, nan, 1.0]), (64, 0, [1.0, None, 1.0]),
             (65, 0, [2.0]), (66, 0, []), (70, 7, [1.0, 1.0, 1.0]), (80, 0, [-1.0, -0.5, 0.0]), (0, 0, [1.0, 0.5, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    for how in (Mining(), Mining(part_rows=7, anchor_rows=2)):
        assert result(hard_negatives(table, F.col("id") % 10 == 0, how)) == brute_force([(i, y, v) for i, y, v in rows], 10)
    assert hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_bounds_rule_out_only_what_lies_outside():
    import pyarrow as pa

    draw = np.random.default_rng(4)
    rows = np.floor(np.repeat(draw.normal(0, 200, (300, 8)), 4, axis=1) + draw.normal(0, 9, (300, 32)))
    parts = rows.reshape(300, -1, 4)
    table = pa.table({"vector": list(rows), "means": list(parts.mean(2)), "deviations": list(np.linalg.norm(parts - parts.mean(2)[:, :, None], axis=2))})
    x = Vectors.read(table, 4)
    true = (rows @ rows.T).astype(np.int64)
    least, most = np.full(300, 200_000.0), np.full(300, 400_000.0)
    scores, left = scores_within(x, x, least, most, np.ones((300, 300), bool))
    inside = (true >= 200_000) & (true <= 400_000)
    assert (left | ~inside).all() and (scores == true)[left].all()
    # These vectors hardly vary within a segment, so few others are scored exactly.
    assert left.sum() < 1.3 * inside.sum() < 0.5 * inside.size
