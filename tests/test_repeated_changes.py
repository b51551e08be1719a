"""Changes that meet the same row twice, keys that look alike as text, and reports read by name."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from registrar.operators.enrollment_checks import enrollment_inserts
from registrar.operators.departments import rename_departments
from registrar.operators.integrity import check_primary_key
from registrar.operators.offering_checks import department_rows, offering_rows
from registrar.operators.offerings import refunds_per_student
from registrar.operators.student_checks import student_rows
from registrar.operators.student_checks import StudentRules, student_email_check
from registrar.operators.students import admit_students, transfer_students
from registrar.plans import snapshot_jobs
from registrar.sources import read_requests
from registrar.sources.schema import REQUEST_SCHEMAS
from tests.builders import collect, tables
from tests.conftest import sf_dir


def test_keys_are_compared_by_column(spark):
    rows = [("A|B", "C"), ("A", "B|C"), ("x", "y"), ("x", "y")]
    got = check_primary_key(spark.createDataFrame(rows, "a string, b string"), "t", ("a", "b")).collect()
    assert [r.row_count for r in got] == [2]


def test_a_student_moves_once_and_only_between_known_departments(spark):
    student = ("2023CSE001", "Ann", None, None, "5550000001", "2023CSE001@CSE.example.edu", 0)
    t = tables(spark, department=[("CSE", "Computing"), ("EEE", "Electronics")], 
               student=[(*student, "CSE"), ("2023CSE002", "Bo", None, None, "5550000002", None, 0, None)],
               student_courses=[(s, "CSE101", "2023-2024", 1, "9.5") for s in ("2023CSE001", "2023CSE002")], valid_entry=[("EEE", 2023, 1)])
    when = datetime(2026, 1, 1)
    requests = spark.createDataFrame(
        [(1, when, "update", "2023CSE001", *student, None),
         (2, when, "update", "2023CSE001", "2023EEE001", *student[1:], "EEE"),
         (3, when, "update", "2023CSE001", "2023CSE001", *student[1:], None),
         (4, when, "update", "2023CSE001", "2023MEE001", *student[1:], "MEE"),
         (5, when, "update", "2023CSE002", "2023EEE002", "Bo", None, None, "5550000002", None, 0, "EEE")], REQUEST_SCHEMAS["student_requests"])
    after, verdicts, _ = transfer_students(spark, t, requests)
    assert {r.request_seq: r.message for r in verdicts.collect()} == {
        1: "constraint", 2: None, 3: "constraint", 4: "Department can be changed only once", 5: "constraint"}
    assert collect(after.student, "student_id", "dept_id") == {("2023EEE001", "EEE"), ("2023CSE002", None)}
    assert collect(after.student_courses, "student_id") == {"2023EEE001", "2023CSE002"}
    assert collect(after.student_dept_change, "old_dept_id", "new_dept_id") == {("CSE", "EEE")}
    assert collect(after.valid_entry, "seq_number") == {2}


def test_email_addresses_are_compared_exactly(spark):
    row = ("2026CSE001", "Ann", None, None, "5550000001")
    requests = spark.createDataFrame(
        [(n, datetime(2026, 1, 1), "insert", None, *row, email, 0, "CSE") for n, email in
         enumerate(("2026CSE001@CSE.example.edu", "2026CSE001@CSE.example.edu ", "2026CSE001@cse.example.edu", None))],
        REQUEST_SCHEMAS["student_requests"])
    assert {r.request_seq: r.violated for r in student_email_check(requests).collect()} == {0: False, 1: True, 2: True, 3: False}


def test_rules_of_another_university(spark):
    student = ("2019CSE001", "Ann", None, None, "5550000001", None, 0)
    t = tables(spark, department=[("CSE", "Computing"), ("EEE", "Electronics")], student=[(*student, "CSE")],
               student_courses=[("2019CSE001", "CSE101", "2023-2024", 1, "6")], valid_entry=[("EEE", 2019, 1), ("EEE", 2026, 1)])
    feed = lambda *row: spark.createDataFrame([(1, datetime(2026, 1, 1), *row)], REQUEST_SCHEMAS["student_requests"])
    move = feed("update", "2019CSE001", "2019EEE001", *student[1:], "EEE")
    rules = StudentRules(email_suffix=".uni.example.org", transfer_from=2020, transfer_above="5")
    assert transfer_students(spark, t, move, rules)[1].first().message == "Entry year must be >= 2020"
    after, _, _ = transfer_students(spark, t, move, replace(rules, transfer_from=2019))
    assert collect(after.student, "email_id") == {"2019EEE001@EEE.uni.example.org"}
    new = feed("insert", None, "2026EEE001", "Bo", None, None, "5550000002", "2026EEE001@EEE.uni.example.org", 0, "EEE")
    assert [admit_students(spark, t, new, *r)[1].first().rule for r in ((), (rules,))] == ["email", None]


def test_reports_are_tables_readable_by_name(spark):
    report = snapshot_jobs.course_eval(spark, sf_dir("sf0.001"))
    assert report.inputFiles() and spark.table("course_eval").count() == report.count() > 0


@pytest.mark.parametrize("feed,rows", [
    ("enrollment_requests", enrollment_inserts), ("student_requests", lambda r: student_rows(r, "insert")),
    ("offering_requests", lambda r: offering_rows(r, "insert")), ("department_requests", lambda r: department_rows(r, "insert"))])
def test_the_kind_of_request_is_filtered_in_the_scan(spark, feed, rows):
    plan = rows(read_requests(spark, sf_dir("sf0.001"), feed))._jdf.queryExecution().toString()
    assert "In(op" in plan or "EqualTo(op,insert)" in plan


def test_enrollments_of_cancelled_offerings_are_selected_before_grouping(spark):
    t = tables(spark, student_courses=[("2023CSE001", "CSE101", "2023-2024", 1, "9.5"), ("2023CSE001", "CSE102", "2023-2024", 1, "9.5")],
               courses=[])
    cancelled = t.student_courses.filter("course_id = 'CSE101'")
    refunds = refunds_per_student(t, cancelled)
    assert [(r.course_id, r.rows_removed) for r in refunds.collect()] == [("CSE101", 1)]
    plan = refunds._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")  # plans are printed from the last step to the first


def test_a_new_name_changes_only_the_department_table(spark):
    t = tables(spark, department=[("CSE", "Computing")])
    request = spark.createDataFrame([(1, datetime(2026, 1, 1), "update", "CSE", None, "Informatics")], REQUEST_SCHEMAS["department_requests"])
    renamed, _ = rename_departments(spark, t, request)
    assert [k for k, v in renamed.items() if v is not getattr(t, k)] == ["department"]
    assert collect(renamed.department, "dept_name") == {"Informatics"}
