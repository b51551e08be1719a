"""Plan shape: no cartesian product, no row-at-a-time Python UDF, no window without a
partition key, and scans that read only the columns a report needs."""

from __future__ import annotations

import pytest

from registrar.operators import integrity, reports
from registrar.plans import request_jobs
from registrar.sources import load_tables
from tests.conftest import sf_dir

SNAPSHOT = [reports.course_eval, reports.student_semester_summary, reports.student_total_credits,
            reports.student_average_grade, reports.student_term_load, reports.department_summary,
            integrity.integrity_audit, integrity.department_references, integrity.cohort_serial_drift,
            integrity.credit_balance_drift, integrity.offering_counter_drift]
REQUESTS = [request_jobs.enrollment_rule_flags, request_jobs.offering_demand, request_jobs.transfer_eligibility,
            request_jobs.professor_load_check, request_jobs.student_serial_check]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_plan_ok(df):
    text = plan_text(df)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    assert "SinglePartition" not in text


@pytest.mark.parametrize("op", SNAPSHOT, ids=[f.__name__ for f in SNAPSHOT])
def test_snapshot_plans(spark, op):
    from registrar.sources import load_tables
    assert_plan_ok(op(load_tables(spark, sf_dir("sf0.01"))))


@pytest.mark.parametrize("job", REQUESTS, ids=[f.__name__ for f in REQUESTS])
def test_request_plans(spark, job):
    assert_plan_ok(job(spark, sf_dir("sf0.01")))


def test_filter_and_columns_reach_the_scan(spark):
    df = reports.student_semester_summary(load_tables(spark, sf_dir("sf0.01")))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(grade" in text
    courses_scan = [line for line in text.splitlines() if "courses.parquet" in line][0]
    assert "course_desc" not in courses_scan and "course_name" not in courses_scan


def test_hot_key_window_is_split(spark):
    from pyspark.sql import functions as F

    from registrar.operators.ordered import running_before
    df = spark.range(1000).select(F.col("id").alias("request_seq"), F.lit("GEN101").alias("k"))
    out = running_before(df, ["k"], F.lit(1), "n", bounds=[250, 500, 750])
    assert {r.request_seq: r.n for r in out.collect()} == {i: i for i in range(1000)}
    assert "_b" in plan_text(running_before(df, ["k"], F.lit(1), "n", bounds=[500]))
