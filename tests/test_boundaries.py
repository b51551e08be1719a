"""Boundary cases of every rule on tiny built tables (all people and codes made up)."""

from __future__ import annotations

from decimal import Decimal

from registrar.operators import enrollments as en
from registrar.operators import integrity, offerings, reports
from registrar.operators import students as so
from registrar.sources import REQUEST_SCHEMAS
from tests.builders import collect, tables


def stu(sid, credits=0, dept="CSE", email=None, contact=None):
    return (sid, "Ann", None, None, contact or ("9" + sid[-9:].replace("C", "1").replace("S", "2").replace("E", "3")),
            email, credits, dept)


def enr_req(spark, rows):
    """(seq, student_id, course_id, session, semester, grade) insert requests."""
    return spark.createDataFrame([(s, None, "insert", a, b, c, d, Decimal(e) if e is not None else None, None)
                                  for s, a, b, c, d, e in rows], REQUEST_SCHEMAS["enrollment_requests"])


def rules(verdicts) -> list:
    return [r.rule for r in sorted(verdicts.collect(), key=lambda r: r.request_seq)]


def test_grade_reports(spark):
    t = tables(spark, courses=[("CSE101", "A", None, "4", "CSE"), ("CSE102", "B", None, "2", "CSE"),
                               ("CSE103", "C", None, "3", "CSE"), ("CSE104", "D", None, "1.5", "CSE")],
               student=[stu("2022CSE001"), stu("2022CSE002"), stu("2022CSE003")],
               student_courses=[("2022CSE001", "CSE101", "2022-2023", 1, "4"),
                                ("2022CSE002", "CSE101", "2022-2023", 1, "8"),
                                ("2022CSE003", "CSE101", "2022-2023", 1, "9"),
                                ("2022CSE001", "CSE102", "2022-2023", 2, "9"),
                                ("2022CSE001", "CSE103", "2022-2023", 2, "5"),
                                ("2022CSE001", "CSE104", "2022-2023", 2, "4.9"),
                                ("2022CSE002", "CSE104", "2023-2024", 1, "2"),
                                ("2022CSE003", "CSE104", "2023-2024", 1, "9")])
    ev = {r.course_id: r for r in reports.course_eval(t).collect() if r.session == "2022-2023"}
    assert (ev["CSE101"].number_of_students, ev["CSE101"].average_grade) == (3, 7.0)
    assert (ev["CSE101"].max_grade, ev["CSE101"].min_grade) == (Decimal("9.000"), Decimal("4.000"))
    ss = {(r.student_id, r.session, r.semester): r for r in reports.student_semester_summary(t).collect()}
    first = ss[("2022CSE001", "2022-2023", 2)]
    assert abs(first.sgpa - (9 * 2 + 5 * 3) / 5) < 1e-12 and first.credits == Decimal("5.00")
    assert ("2022CSE002", "2023-2024", 1) not in ss
    tot = dict(collect(reports.student_total_credits(t), "student_id", "tot_credits"))
    assert tot["2022CSE002"] == 4 + 2  # 4 + 1.5 = 5.5 rounds to 6: failed courses count


def test_weighted_average_example(spark):
    t = tables(spark, courses=[("CSE101", "A", None, "4", "CSE"), ("CSE102", "B", None, "2", "CSE"),
                               ("CSE103", "C", None, "3", "CSE")],
               student_courses=[("2022CSE001", "CSE101", "2022-2023", 1, "9"),
                                ("2022CSE001", "CSE102", "2022-2023", 1, "5"),
                                ("2022CSE001", "CSE103", "2022-2023", 1, "4.9")])
    r = reports.student_semester_summary(t).first()
    assert abs(r.sgpa - 46 / 6) < 1e-12 and r.credits == Decimal("6.00")


def test_unique_domain_and_format(spark):
    t = tables(spark,
               student=[stu("2022CSE001", email=None, contact="9000000001"),
                        stu("2022CSE002", email=None, contact="9000000002"),
                        stu("2022CSE003", email="x@CSE.example.edu", contact="9000000003"),
                        stu("2022CSE004", email="x@CSE.example.edu", contact="9000000004")],
               courses=[("CSE101", "A", None, "4", "CSE"), ("CSE102", "B", None, "0", "EEE"),
                        ("CSE103", "C", None, "3", None), ("CSE1A1", "D", None, "3", None)],
               student_courses=[("2022CSE001", "CSE101", "2022-2023", 1, "0"),
                                ("2022CSE002", "CSE101", "2022-2023", 1, "10"),
                                ("2022CSE003", "CSE101", "2022-2023", 1, "10.1"),
                                ("2022CSE004", "CSE101", "2022-2023", 3, "5")])
    assert collect(integrity.unique_value_duplicates(t), "column_name", "value") == {
        ("email_id", "x@CSE.example.edu")}
    assert collect(integrity.domain_violations(t), "constraint_name", "row_key") == {
        ("credits_positive", "CSE102"), ("grade_0_to_10", "2022CSE003|CSE101"),
        ("semester_1_or_2", "2022CSE004|CSE101")}
    assert collect(integrity.course_id_format_violations(t), "course_id", "prefix_ok", "digits_ok") == {
        ("CSE102", False, True), ("CSE1A1", None, False)}


def test_admission_serials_parse_and_email(spark):
    t = tables(spark, department=[("CSE", "Computer Science")], valid_entry=[("CSE", 2022, 1)])

    def req(seq, sid, email=None, dept="CSE", contact=None):
        return (seq, None, "insert", None, sid, "Ann", None, None, contact or f"90000{seq:05d}", email, 0, dept)

    rows = [req(1, "2022CSE001"), req(2, "2022CSE003"), req(3, "2022CSE002"), req(4, "2022CSE003"),
            req(5, "20X2CSE005"), req(6, "2022ZZZ777"), req(7, "2022CSE005", email="2022CSE005CSE.example.edu"),
            req(8, "2022CSE005", email="2022CSE005@EEE.example.edu"),
            req(9, "2022CSE005", email="2022CSE006@CSE.example.edu"),
            req(10, "2022CSE005", email="2022CSE005x@CSE.example.edu")]
    new, v, _ = so.admit_students(spark, t, spark.createDataFrame(rows, REQUEST_SCHEMAS["student_requests"]))
    assert rules(v) == [None, "serial", None, None, "parse", None, "email", "email", "email", None]
    assert collect(new.valid_entry, "dept_id", "seq_number") == {("CSE", 6)}


def test_enrollment_rules(spark):
    courses = [("CSE101", "A", None, "4", "CSE"), ("CSE105", "B", None, "4.5", "CSE"),
               ("CSE106", "C", None, "5", "CSE"), ("CSE107", "D", None, "6", "CSE"),
               ("CSE108", "E", None, "3", "CSE"), ("CSE109", "F", None, "2", "CSE"),
               ("CSE110", "G", None, "18", "CSE"), ("CSE111", "H", None, "19", "CSE")]
    students = [stu("2022CSE001", 0), stu("2022CSE002", 56), stu("2022CSE003", 57), stu("2022CSE004", 0),
                stu("2022CSE005", 0)]
    held = [("2022CSE004", "CSE110", "2023-2024", 1, "8"), ("2022CSE005", "CSE111", "2023-2024", 1, "8")]
    offers = [("CSE101", "2022-2023", 1, "P1", 30, 29), ("CSE101", "2022-2023", 2, "P1", 30, 30),
              ("CSE101", "2024-2025", 1, "P1", None, 30)]
    t = tables(spark, courses=courses, student=students, student_courses=held, course_offers=offers)
    req = enr_req(spark, [
        (1, "2022CSE001", "CSE101", "2022-2023", 1, "8"), (2, "2022CSE001", "CSE101", "2022-2023", 2, "8"),
        (3, "2022CSE002", "CSE101", "2024-2025", 1, "8"), (4, "2022CSE003", "CSE101", "2024-2025", 2, "8"),
        (5, "2022CSE001", "CSE101", "2023-2024", 1, "8"), (6, "2022CSE001", "CSE105", "2023-2024", 1, "8"),
        (7, "2022CSE001", "CSE106", "2023-2024", 1, "8"), (8, "2022CSE001", "CSE107", "2023-2024", 1, "8"),
        (9, "2022CSE004", "CSE101", "2023-2024", 1, "8"), (10, "2022CSE005", "CSE101", "2023-2024", 1, "8"),
        (11, "2022CSE001", "CSE101", "2022-2023", 2, "8")])
    new, v, _ = en.admit_enrollments(spark, t, req)
    assert rules(v) == [None, "capacity", None, "total_credit_limit", "constraint", "first_year_course",
                        "first_year_course", None, None, "term_credit_limit", "capacity"]
    assert dict(collect(new.student, "student_id", "tot_credits"))["2022CSE001"] == 4 + 6
    assert ("CSE101", "2022-2023", 1, 30) in collect(new.course_offers, "course_id", "session", "semester",
                                                     "enrollments")


def test_seat_goes_to_first_eligible_and_balance_limit(spark):
    courses = [("CSE101", "A", None, "4", "CSE"), ("CSE102", "B", None, "3", "CSE"),
               ("CSE103", "C", None, "2", "CSE"), ("CSE201", "D", None, "54", "CSE")]
    t = tables(spark, courses=courses,
               student=[stu("2022CSE001", 60), stu("2022CSE002", 0), stu("2022CSE003", 20), stu("2022CSE004", 54)],
               student_courses=[("2022CSE004", "CSE201", "2020-2021", 1, "8")],
               course_offers=[("CSE101", "2022-2023", 1, "P1", 1, 0)])
    req = enr_req(spark, [(1, "2022CSE001", "CSE101", "2022-2023", 1, "8"),
                          (2, "2022CSE002", "CSE101", "2022-2023", 1, "8"),
                          (3, "2022CSE003", "CSE102", "2022-2023", 2, "8"),
                          (4, "2022CSE004", "CSE101", "2022-2023", 2, "8"),
                          (5, "2022CSE004", "CSE102", "2022-2023", 2, "8"),
                          (6, "2022CSE004", "CSE103", "2022-2023", 2, "8")])
    new, v, _ = en.admit_enrollments(spark, t, req)
    assert rules(v) == ["total_credit_limit", None, None, None, "total_credit_limit", None]
    bal = dict(collect(new.student, "student_id", "tot_credits"))
    assert (bal["2022CSE003"], bal["2022CSE004"]) == (3, 60)


def test_drops_and_cancellations(spark):
    courses = [("CSE104", "A", None, "1.5", "CSE"), ("CSE105", "B", None, "1.5", "CSE"),
               ("CSE101", "C", None, "4", "CSE")]
    t = tables(spark, courses=courses, student=[stu("2022CSE001", 3), stu("2022CSE002", 10), stu("2022CSE003", 9)],
               student_courses=[("2022CSE001", "CSE104", "2022-2023", 1, "8"),
                                ("2022CSE001", "CSE105", "2022-2023", 1, "8"),
                                ("2022CSE002", "CSE101", "2023-2024", 1, "8"),
                                ("2022CSE003", "CSE101", "2023-2024", 1, "8")],
               course_offers=[("CSE101", "2023-2024", 1, "P1", 30, 2)])
    old = lambda sid, cid: (sid, cid, "2022-2023", 1, Decimal("8"))
    drops = spark.createDataFrame([(1, None, "delete", None, None, None, None, None, old("2022CSE001", "CSE104")),
                                   (2, None, "delete", None, None, None, None, None, old("2022CSE001", "CSE105"))],
                                  REQUEST_SCHEMAS["enrollment_requests"])
    new, v, _ = en.drop_enrollments(spark, t, drops)
    assert rules(v) == [None, "constraint"]
    assert dict(collect(new.student, "student_id", "tot_credits"))["2022CSE001"] == 1
    cancel = spark.createDataFrame([(1, None, "delete", "CSE101", "2023-2024", 1, "P9", None, None),
                                    (2, None, "delete", "CSE101", "2023-2024", 1, "P9", None, None)],
                                   REQUEST_SCHEMAS["offering_requests"])
    new, v, _ = offerings.cancel_offerings(spark, t, cancel)
    assert rules(v) == [None, "missing"]
    bal = dict(collect(new.student, "student_id", "tot_credits"))
    assert (bal["2022CSE002"], bal["2022CSE003"]) == (6, 5)
    assert new.course_offers.count() == 0 and collect(new.student_courses, "course_id") == {"CSE104", "CSE105"}
