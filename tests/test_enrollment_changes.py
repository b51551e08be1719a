"""Ordered enrollment changes equal a serial, one-request-at-a-time model."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from registrar.operators import enrollments as en
from registrar.sources import load_tables, read_requests
from tests import serial_models as sm
from tests.conftest import TABLES, sf_dir

OPERATORS = [
    (en.admit_enrollments, sm.admit_enrollments),
    (en.update_enrollments, sm.update_enrollments),
    (en.drop_enrollments, sm.drop_enrollments),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("operator,model", OPERATORS, ids=[o[0].__name__ for o in OPERATORS])
def test_equals_serial_model(spark, sf, operator, model):
    d = sf_dir(sf)
    _, verdicts, _ = operator(spark, load_tables(spark, d), read_requests(spark, d, "enrollment_requests"))
    got = {r.request_seq: r.rule for r in verdicts.collect()}
    want = model(d)
    assert len(got) == len(want)
    wrong = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not wrong, wrong[:10]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_requests_that_hang_on_the_term_limit(spark, sf):
    d = sf_dir(sf)
    got = {r.request_seq: (r.rule_twice, r.rule_once) for r in
           en.term_cap_impact(spark, load_tables(spark, d), read_requests(spark, d, "enrollment_requests")).collect()}
    twice, once = sm.admit_enrollments(d), sm.admit_enrollments(d, counted_twice=False)
    assert got == {k: (twice[k], once[k]) for k in twice if (twice[k] is None) != (once[k] is None)}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_seats_counted_in_small_blocks_give_the_same_verdicts(spark, sf):
    d = sf_dir(sf)
    _, verdicts, _ = en.admit_enrollments(spark, load_tables(spark, d), read_requests(spark, d, "enrollment_requests"),
                                          seq_block=7)
    got = {r.request_seq: r.rule for r in verdicts.collect()}
    assert got == sm.admit_enrollments(d)


def test_requests_of_a_student_are_kept_in_one_place(spark):
    d, merge = sf_dir("sf0.001"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        base = en.admission_base(load_tables(spark, d), read_requests(spark, d, "enrollment_requests"))
        places = {(r.student_id, r.place) for r in base.select("student_id", F.spark_partition_id().alias("place")).collect()}
    finally:
        spark.conf.unset(merge)
    assert len(places) == len({student for student, _ in places})
    assert len({place for _, place in places}) > 1


@pytest.mark.parametrize("lowest", [0, -3])
def test_one_student_who_sends_most_requests(spark, tmp_path, lowest):
    """Requests repeat, and the first accepted one replaces a stored balance far too high."""
    for name in TABLES:
        stored = os.path.join(sf_dir("sf0.001"), f"{name}.parquet")
        table = pd.read_parquet(stored)
        if name == "student":
            busy = table["student_id"].iloc[-1]
            table.loc[table["student_id"] == busy, "tot_credits"] = 57
        if name == "courses":
            table.loc[::9, "credits"] = table["credits"].iloc[0] * 0 + lowest
        if name == "enrollment_requests":
            # Chosen by number, so that copies of a request stay equal.
            table.loc[(table["op"] == "insert") & (table["request_seq"] % 3 != 0), "student_id"] = busy
        # With the stored types, since pandas turns whole numbers with nulls into floating-point ones.
        pq.write_table(pa.Table.from_pandas(table, pq.read_schema(stored), preserve_index=False), tmp_path / f"{name}.parquet", coerce_timestamps="us")
    d = str(tmp_path)
    _, verdicts, _ = en.admit_enrollments(spark, load_tables(spark, d), read_requests(spark, d, "enrollment_requests"))
    want = sm.admit_enrollments(d)
    assert {r.request_seq: r.rule for r in verdicts.collect()} == want
    assert list(want.values()).count("total_credit_limit") > 0


def test_both_readings_of_the_term_limit_share_the_requests_they_judge(spark, monkeypatch):
    prepared, base = [], en.admission_base
    monkeypatch.setattr(en, "admission_base", lambda *args: prepared.append(args) or base(*args))
    d = sf_dir("sf0.001")
    en.term_cap_impact(spark, load_tables(spark, d), read_requests(spark, d, "enrollment_requests"))
    assert len(prepared) == 1


def test_summary_of_verdicts_writes_no_row_per_request(spark, monkeypatch):
    written, write = [], en.reliable_checkpoint
    monkeypatch.setattr(en, "reliable_checkpoint", lambda spark, df: written.append(write(spark, df)) or written[-1])
    d = sf_dir("sf0.001")
    req = read_requests(spark, d, "enrollment_requests")
    en.enrollment_verdict_summary(spark, load_tables(spark, d), req)
    assert written[-1].columns == ["session", "semester", "rule", "requests"]
    assert not any("rule" in df.columns for df in written[:-1])


def test_rounds_of_updates_join_nothing_back(spark, monkeypatch):
    plans, settle, d = [], en.settle, sf_dir("sf0.001")

    def spy(spark, base, initial, step, **kwargs):
        def seen(cur):
            judged = step(cur)
            plans.append(judged._jdf.queryExecution().optimizedPlan().toString())
            return judged
        return settle(spark, base, initial, seen, **kwargs)

    monkeypatch.setattr(en, "settle", spy)
    en.update_enrollments(spark, load_tables(spark, d), read_requests(spark, d, "enrollment_requests"))
    assert plans and not any("Join" in plan for plan in plans)
