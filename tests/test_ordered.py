"""Running sums of the ordered-resolution engine equal a brute-force count."""

from __future__ import annotations

from pyspark.sql import functions as F

from registrar.operators.ordered import prior_sum, prior_sum_bucketed, running_before


def test_running_sums_equal_brute_force(spark):
    rows = [(i * 7 % 401, str(i % 3) if i % 11 else None, i % 5) for i in range(401)]
    df = spark.createDataFrame(rows, "request_seq bigint, k string, v int")
    want = {s: (0 if r[1] is None else sum(x[2] for x in rows if x[1] == r[1] and x[0] < s))
            for s, r in {r[0]: r for r in rows}.items()}
    plain = {r.request_seq: r.s for r in prior_sum(df, ["k"], df, ["k"], "v", "s").collect()}
    split = {r.request_seq: r.s for r in
             prior_sum_bucketed(df, ["k"], df, ["k"], "v", "s", [50, 120, 300]).collect()}
    window = {r.request_seq: r.s for r in running_before(df, ["k"], F.col("v"), "s", [60, 200]).collect()}
    assert plain == want and split == want and window == want
