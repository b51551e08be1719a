"""Property tests: on random small snapshots and request batches (made-up people and
courses, with odd values), ordered admission equals the serial model, whatever the
number of shuffle partitions."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from registrar.operators import enrollments as en
from registrar.sources import REQUEST_SCHEMAS, SPECS, load_tables, read_requests
from tests import serial_models as sm

STUDENTS = ["2022CSE001", "2022CSE002", "2023CSE001 ", "2021EEE004"]
COURSES = {"CSE101": "4", "CSE102": "1.5", "CSE105": "4.5", "CSE106": "5", "CSE201": "8", "CSE202": "3"}
TERMS = [("2022-2023", 1), ("2022-2023", 2), ("2023-2024", 1)]

D = st.sampled_from
grade = st.one_of(st.none(), D(["0", "4.9", "5", "8.5", "10", "10.1"]))
request = st.tuples(D(STUDENTS + ["2022ZZZ999", None]), D(list(COURSES) + ["XXX999"]),
                    D(TERMS + [(None, 1), ("2022-2023", 3)]), grade)
snapshot = st.fixed_dictionaries({
    "balances": st.lists(st.integers(0, 60), min_size=len(STUDENTS), max_size=len(STUDENTS)),
    "held": st.lists(st.tuples(D(STUDENTS), D(list(COURSES)), D(TERMS)), max_size=8),
    "offers": st.lists(st.tuples(D(list(COURSES)), D(TERMS), st.one_of(st.none(), st.integers(0, 3)),
                                 st.one_of(st.none(), st.integers(0, 3))), max_size=8),
    "requests": st.lists(request, min_size=1, max_size=25),
    "partitions": st.integers(1, 9),
})


def _write(folder: str, name: str, schema, rows: list[dict]) -> None:
    from pyspark.sql.pandas.types import to_arrow_schema
    table = pa.Table.from_pylist(rows, schema=to_arrow_schema(schema))
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def build(case: dict) -> str:
    d = tempfile.mkdtemp(prefix="registrar-prop-")
    _write(d, "department", SPECS["department"].schema, [{"dept_id": "CSE", "dept_name": "CS"}])
    _write(d, "student", SPECS["student"].schema, [
        {"student_id": s, "first_name": "Ann", "contact_number": f"90000000{i:02d}", "tot_credits": b, "dept_id": "CSE"}
        for i, (s, b) in enumerate(zip(STUDENTS, case["balances"]))])
    _write(d, "courses", SPECS["courses"].schema, [
        {"course_id": c, "course_name": c, "credits": Decimal(v), "dept_id": "CSE"} for c, v in COURSES.items()])
    _write(d, "student_courses", SPECS["student_courses"].schema, [
        {"student_id": s, "course_id": c, "session": t[0], "semester": t[1], "grade": Decimal("7")}
        for s, c, t in case["held"]])
    seen, offers = set(), []
    for c, t, cap, n in case["offers"]:
        if (c, t) not in seen:
            seen.add((c, t))
            offers.append({"course_id": c, "session": t[0], "semester": t[1], "professor_id": "P1",
                           "capacity": cap, "enrollments": n})
    _write(d, "course_offers", SPECS["course_offers"].schema, offers)
    for name in ("professor", "valid_entry", "student_dept_change"):
        _write(d, name, SPECS[name].schema, [])
    reqs = [{"request_seq": 100 + i, "op": "insert", "student_id": s, "course_id": c, "session": t[0],
             "semester": t[1], "grade": None if g is None else Decimal(g)} for i, (s, c, t, g) in
            enumerate(case["requests"])]
    reqs.append(dict(reqs[0]))
    _write(d, "enrollment_requests", REQUEST_SCHEMAS["enrollment_requests"], reqs)
    return d


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(snapshot)
def test_admission_equals_serial_model(spark, case):
    d = build(case)
    spark.conf.set("spark.sql.shuffle.partitions", str(case["partitions"]))
    try:
        _, verdicts, _ = en.admit_enrollments(spark, load_tables(spark, d),
                                              read_requests(spark, d, "enrollment_requests"))
        got = {r.request_seq: r.rule for r in verdicts.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == sm.admit_enrollments(d)
