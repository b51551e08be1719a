"""Student IDs that change within a feed, how full cohorts are, and grade forecasts."""

from __future__ import annotations

import math
from datetime import datetime

from registrar.operators.reports import grade_forecast
from registrar.operators.students import admit_students, cohort_fill, update_students
from registrar.sources import load_tables
from registrar.sources.schema import REQUEST_SCHEMAS
from tests.builders import tables
from tests.conftest import sf_dir

WHEN = datetime(2026, 1, 1)


def requests(spark, *rows):
    return spark.createDataFrame([(n + 1, WHEN, *row) for n, row in enumerate(rows)], REQUEST_SCHEMAS["student_requests"])


def student(sid, contact, name="Ann", dept="CSE"):
    return (sid, name, None, None, contact, None, 0, dept)


def test_updates_follow_a_student_whose_id_changes(spark):
    t = tables(spark, department=[("CSE", "Computing")],
               student=[student("2023CSE001", "1"), student("2023CSE002", "2", "Bo")])
    feed = requests(spark,
                    ("update", "2023CSE001", *student("2023CSE009", "1")),
                    ("update", "2023CSE009", *student("2023CSE009", "3", "Anna")),  # by the new ID
                    ("update", "2023CSE001", *student("2023CSE001", "4")),  # the old ID names nobody
                    ("update", "2023CSE002", *student("2023CSE001", "2", "Bo")),  # and is free to take
                    ("update", "2023CSE001", *student("2023CSE001", "5", "Bob")),
                    ("update", None, *student("2023CSE008", "6")),
                    ("update", "2023CSE009", *student("2023CSE009", "7", dept="EEE")))  # plain updates keep the department
    after, verdicts, _ = update_students(spark, t, feed)
    assert {r.request_seq: r.rule for r in verdicts.collect()} == {
        1: None, 2: None, 3: "missing", 4: None, 5: None, 6: "missing", 7: "missing"}
    assert sorted((r.student_id, r.first_name, r.contact_number) for r in after.student.collect()) == [
        ("2023CSE001", "Bob", "5"), ("2023CSE009", "Anna", "3")]


def test_cohorts_count_requests_by_outcome(spark):
    t = tables(spark, department=[("CSE", "Computing")], valid_entry=[("CSE", 2026, 3), ("CSE", 2025, 1)],
               student=[student("2026CSE001", "1")],
               student_dept_change=[("2026CSE002", "CSE", "EEE", "2026EEE001"), ("2026CSEx02", "CSE", "EEE", "2026EEE002")])
    feed = requests(spark,
                    ("insert", None, *student("2026CSE003", "3")),
                    ("insert", None, *student("2026CSE003", "4")),  # the next serial is 4 by now
                    ("insert", None, *student("2026CSE00x", "5")),
                    ("insert", None, *student("2026CSE004", "1")),  # a contact number in use
                    ("insert", None, *student("2024CSE001", "6")))  # no open cohort
    filled = cohort_fill(t, feed, admit_students(spark, t, feed)[1]).collect()
    assert sorted(tuple(r) for r in filled) == [("CSE", 2025, 0, 0, 0, 0, 0, 0, 1), ("CSE", 2026, 2, 1, 1, 1, 0, 1, 4)]


def test_forecasts_use_earlier_terms_only(spark):
    earlier = [("A", "X", "2023-2024", 1, "9"), ("B", "X", "2023-2024", 1, "5"), ("A", "Y", "2023-2024", 2, "50")]
    latest = lambda grade: [("A", "Y", "2024-2025", 1, grade), ("new", "Z", "2024-2025", 1, grade)]
    forecasts = [{r.student_id: r.forecast for r in grade_forecast(tables(spark, student_courses=earlier + latest(g))).collect()}
                 for g in ("1", "10")]
    assert forecasts[0] == forecasts[1]
    assert forecasts[0]["new"] == 7 and forecasts[0]["A"] == 7 + 2 / 5
    only_term = grade_forecast(tables(spark, student_courses=latest("4"))).collect()
    assert [r.forecast for r in only_term] == [None, None]
    assert grade_forecast(tables(spark)).count() == 0


def test_forecasts_are_no_worse_than_student_means(spark):
    """The yardstick is each student's earlier mean with four further grades at the mean of all."""
    t = load_tables(spark, sf_dir("sf0.1"))
    error = lambda df: math.sqrt(df.selectExpr("avg(pow(forecast - double(grade), 2)) e").first().e)
    assert error(grade_forecast(t)) <= 1.02 * error(grade_forecast(t, course_weight=1e12))
    assert grade_forecast(t).filter("grade is null or forecast not between 0 and 10").count() == 0
