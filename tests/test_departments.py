"""Department renames and deletions on small built tables (made-up departments and people)."""

from __future__ import annotations

from registrar.operators import departments as dp
from tests.builders import collect, tables

DEPTS = [("CSE", "Computer Science"), ("EEE", "Electrical"), ("CS", "Cognitive Science"), ("GEN", "General")]
STUDENTS = [("2022CSE001", "Ann", None, None, "9000000001", "2022CSE001@CSE.example.edu", 8, "CSE"),
            ("2022EEE001", "Bo", None, None, "9000000002", "2022EEE001@EEE.example.edu", 7, "EEE")]
COURSES = [("CSE101", "Intro CS", None, "4", "CSE"), ("GEN101", "Intro", None, "3", "GEN"),
           ("EEE201", "Circuits", None, "4", "EEE")]
OFFERS = [("CSE101", "2023-2024", 1, "P1", 30, 1), ("GEN101", "2023-2024", 1, "P2", 30, 2)]
ENROLLED = [("2022CSE001", "CSE101", "2023-2024", 1, "9"), ("2022CSE001", "GEN101", "2023-2024", 1, "8"),
            ("2022EEE001", "GEN101", "2023-2024", 1, "7")]
PROFS = [("P1", "Cy", "Dee", None, "9100000001", 2010, 2099, "CSE"),
         ("P2", "Ed", "Fay", None, "9100000002", 2010, 2099, "GEN")]
COHORTS = [("CSE", 2022, 2), ("EEE", 2022, 2)]


def snapshot(spark, **extra):
    rows = dict(department=DEPTS, student=STUDENTS, courses=COURSES, course_offers=OFFERS,
                student_courses=ENROLLED, professor=PROFS, valid_entry=COHORTS)
    rows.update(extra)
    return tables(spark, **rows)


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_seq bigint, requested_at timestamp, op string, dept_id string, "
                                       "new_dept_id string, new_dept_name string")


def test_code_change_is_carried_everywhere(spark):
    t = snapshot(spark, student_dept_change=[("2021EEE009", "EEE", "CSE", "2022CSE001")])
    req = requests(spark, [(1, None, "update", "CSE", "CSX", None), (2, None, "update", "EEE", "CSX", None),
                           (3, None, "update", "XXX", None, "Nowhere"), (4, None, "update", "CS", None, "x" * 41),
                           (5, None, "update", "CS", None, "Electrical"), (6, None, "update", "EEE", None, "Power")])
    new, v = dp.rename_departments(spark, t, req)
    assert collect(v, "request_seq", "rule") == {(1, None), (2, "code_in_use"), (3, "missing"), (4, "constraint"),
                                                 (5, "constraint"), (6, None)}
    assert collect(new.student_courses, "course_id") == {"CSX101", "GEN101"}
    assert collect(new.course_offers, "course_id") == {"CSX101", "GEN101"}
    assert ("CSX101", "CSX") in collect(new.courses, "course_id", "dept_id")
    assert collect(new.student, "student_id", "dept_id") == {("2022CSE001", "CSX"), ("2022EEE001", "EEE")}
    assert ("P1", "CSX") in collect(new.professor, "professor_id", "dept_id")
    assert ("CSX", 2022) in collect(new.valid_entry, "dept_id", "entry_year")
    assert collect(new.student_dept_change, "new_dept_id") == {"CSX"}
    assert ("EEE", "Power") in collect(new.department, "dept_id", "dept_name")


def test_kept_name_held_by_another_department(spark):
    t = snapshot(spark, department=DEPTS + [("MEC", "Electrical")])
    _, v = dp.rename_departments(spark, t, requests(spark, [(1, None, "update", "MEC", "MCH", None),
                                                            (2, None, "update", "CS", "CSY", None)]))
    assert collect(v, "request_seq", "rule") == {(1, "constraint"), (2, None)}


def test_deletions(spark):
    t = snapshot(spark)
    req = requests(spark, [(1, None, "delete", "CSE", None, None), (2, None, "delete", "CS", None, None),
                           (3, None, "delete", "GEN", None, None), (4, None, "delete", "GEN", None, None),
                           (5, None, "delete", "EEE", None, None)])
    new, v = dp.delete_departments(spark, t, req)
    assert collect(v, "request_seq", "rule", "message") == {
        (1, "has_students", "Department has students"), (2, None, None), (3, None, None), (4, "missing", None),
        (5, "has_students", "Department has students")}
    assert collect(new.courses, "course_id") == {"CSE101", "EEE201"}
    assert collect(new.course_offers, "course_id") == {"CSE101"}
    assert collect(new.student_courses, "student_id", "course_id") == {("2022CSE001", "CSE101")}
    assert collect(new.student, "student_id", "tot_credits") == {("2022CSE001", 5), ("2022EEE001", 4)}
    assert collect(new.professor, "professor_id") == {"P1"}


def test_deletion_blocked_by_cohorts(spark):
    t = snapshot(spark, valid_entry=COHORTS + [("GEN", 2024, 1)])
    _, v = dp.delete_departments(spark, t, requests(spark, [(1, None, "delete", "GEN", None, None)]))
    assert collect(v, "rule") == {"constraint"}


def test_codes_change_hands(spark):
    """A code can be freed and taken again; rows follow the code they had, one change after the other."""
    t = snapshot(spark, professor=PROFS + [("P3", "Gil", "Hay", None, "9100000003", 2010, 2099, "OLD")])
    req = requests(spark, [(1, None, "update", "CSE", "OLD", None), (2, None, "update", "EEE", "CSE", "Power"),
                           (3, None, "update", "OLD", "NEW", "Electrical"), (4, None, "update", "CSE", "OLD", None),
                           (5, None, "update", "EEE", None, "Gone"), (6, None, "update", "NEW", None, "Power"),
                           (7, None, "update", "CS", "LONG", None), (8, None, "update", "NEW", "EEE", None)])
    new, v = dp.rename_departments(spark, t, req)
    assert collect(v, "request_seq", "rule") == {(1, None), (2, None), (3, None), (4, None), (5, "missing"), (6, "constraint"),
                                                 (7, "constraint"), (8, None)}
    assert collect(new.department, "dept_id", "dept_name") == {("EEE", "Electrical"), ("OLD", "Power"), ("CS", "Cognitive Science"), ("GEN", "General")}
    assert collect(new.student, "student_id", "dept_id") == {("2022CSE001", "EEE"), ("2022EEE001", "OLD")}
    assert collect(new.courses, "course_id", "dept_id") == {("EEE101", "EEE"), ("GEN101", "GEN"), ("OLD201", "OLD")}
    assert collect(new.professor, "professor_id", "dept_id") == {("P1", "EEE"), ("P2", "GEN"), ("P3", "EEE")}


def test_deletions_wait_for_each_other(spark):
    """AAA's professor teaches a course of BBB, so AAA can go only after BBB has."""
    t = tables(spark, department=[("AAA", "Arts"), ("BBB", "Bakery"), ("CCC", "Crafts")],
               courses=[("BBB101", "Bread", None, "4", "BBB"), ("CCC101", "Clay", None, "5", "CCC")],
               professor=[("P1", "Cy", "Dee", None, "1", 2010, 2099, "AAA")],
               student=[("2022GEN001", "Ann", None, None, "1", None, 8, "GEN")],
               course_offers=[("BBB101", "2023-2024", 1, "P1", 30, 1), ("CCC101", "2023-2024", 1, "P9", 30, 1)],
               student_courses=[("2022GEN001", "BBB101", "2023-2024", 1, "9"), ("2022GEN001", "CCC101", "2023-2024", 1, "9")])
    req = requests(spark, [(n, None, "delete", d, None, None) for n, d in enumerate(["AAA", "BBB", "AAA", "AAA", "CCC"], 1)])
    new, v = dp.delete_departments(spark, t, req)
    # CCC's five credits would leave the student with less than nothing.
    assert collect(v, "request_seq", "rule") == {(1, "constraint"), (2, None), (3, None), (4, "missing"), (5, "constraint")}
    assert collect(new.student, "tot_credits") == {4} and collect(new.department, "dept_id") == {"CCC"}
    assert new.professor.isEmpty() and collect(new.student_courses, "course_id") == {"CCC101"}
