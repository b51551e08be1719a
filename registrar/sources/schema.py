"""Declared schemas of the academic-records tables and their request feeds.

Each snapshot table carries its Spark schema, declared maximum string lengths
(CHAR/VARCHAR), primary key, required (NOT NULL) columns and unique columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
CREDITS = T.DecimalType(6, 2)
GRADE = T.DecimalType(6, 3)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    max_length: dict[str, int | None] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def string_columns(self) -> list[str]:
        return [n for n, t in self.columns if isinstance(t, T.StringType)]


DEPARTMENT = TableSpec(
    "department",
    (("dept_id", S), ("dept_name", S)),
    key=("dept_id",), required=("dept_id", "dept_name"),
    max_length={"dept_id": 3, "dept_name": 40}, unique=("dept_name",))

STUDENT = TableSpec(
    "student",
    (("student_id", S), ("first_name", S), ("last_name", S), ("address", S),
     ("contact_number", S), ("email_id", S), ("tot_credits", I), ("dept_id", S)),
    key=("student_id",), required=("student_id", "first_name", "contact_number", "tot_credits"),
    max_length={"student_id": 11, "first_name": 40, "last_name": 40, "address": 100,
                "contact_number": 10, "email_id": 50, "dept_id": 3},
    unique=("contact_number", "email_id"))

COURSES = TableSpec(
    "courses",
    (("course_id", S), ("course_name", S), ("course_desc", S), ("credits", CREDITS), ("dept_id", S)),
    key=("course_id",), required=("course_id", "course_name", "credits"),
    max_length={"course_id": 6, "course_name": 20, "course_desc": None, "dept_id": 3},
    unique=("course_name",))

STUDENT_COURSES = TableSpec(
    "student_courses",
    (("student_id", S), ("course_id", S), ("session", S), ("semester", I), ("grade", GRADE)),
    key=("student_id", "course_id"),
    required=("student_id", "course_id", "session", "semester", "grade"),
    max_length={"student_id": 11, "course_id": 6, "session": 9})

PROFESSOR = TableSpec(
    "professor",
    (("professor_id", S), ("professor_first_name", S), ("professor_last_name", S),
     ("office_number", S), ("contact_number", S), ("start_year", I), ("resign_year", I), ("dept_id", S)),
    key=("professor_id",),
    required=("professor_id", "professor_first_name", "professor_last_name", "contact_number",
              "start_year", "resign_year", "dept_id"),
    max_length={"professor_id": 10, "professor_first_name": 40, "professor_last_name": 40,
                "office_number": 20, "contact_number": 10, "dept_id": 3})

COURSE_OFFERS = TableSpec(
    "course_offers",
    (("course_id", S), ("session", S), ("semester", I), ("professor_id", S),
     ("capacity", I), ("enrollments", I)),
    key=("course_id", "session", "semester"),
    required=("course_id", "session", "semester", "professor_id"),
    max_length={"course_id": 6, "session": 9, "professor_id": 10})

VALID_ENTRY = TableSpec(
    "valid_entry",
    (("dept_id", S), ("entry_year", I), ("seq_number", I)),
    key=("dept_id", "entry_year"), required=("dept_id", "entry_year", "seq_number"),
    max_length={"dept_id": 3})

STUDENT_DEPT_CHANGE = TableSpec(
    "student_dept_change",
    (("old_student_id", S), ("old_dept_id", S), ("new_dept_id", S), ("new_student_id", S)),
    key=("old_student_id", "new_student_id"),
    required=("old_student_id", "old_dept_id", "new_dept_id", "new_student_id"),
    max_length={"old_student_id": 11, "old_dept_id": 3, "new_dept_id": 3, "new_student_id": 11})

SNAPSHOT = (DEPARTMENT, STUDENT, COURSES, STUDENT_COURSES, PROFESSOR, COURSE_OFFERS,
            VALID_ENTRY, STUDENT_DEPT_CHANGE)
SPECS = {s.name: s for s in SNAPSHOT}

_ENROLLMENT_ROW = T.StructType([
    T.StructField("student_id", S), T.StructField("course_id", S), T.StructField("session", S),
    T.StructField("semester", I), T.StructField("grade", GRADE)])

REQUEST_SCHEMAS = {
    "student_requests": T.StructType([
        T.StructField("request_seq", L), T.StructField("requested_at", T.TimestampType()),
        T.StructField("op", S), T.StructField("old_student_id", S)]
        + [T.StructField(n, t) for n, t in STUDENT.columns]),
    "offering_requests": T.StructType([
        T.StructField("request_seq", L), T.StructField("requested_at", T.TimestampType()),
        T.StructField("op", S)] + [T.StructField(n, t) for n, t in COURSE_OFFERS.columns]),
    "department_requests": T.StructType([
        T.StructField("request_seq", L), T.StructField("requested_at", T.TimestampType()),
        T.StructField("op", S), T.StructField("dept_id", S), T.StructField("new_dept_id", S),
        T.StructField("new_dept_name", S)]),
    "enrollment_requests": T.StructType([
        T.StructField("request_seq", L), T.StructField("requested_at", T.TimestampType()),
        T.StructField("op", S)] + [T.StructField(n, t) for n, t in STUDENT_COURSES.columns]
        + [T.StructField("old", _ENROLLMENT_ROW)]),
}

VERDICT_SCHEMA = "request_seq bigint, accepted boolean, rule string, message string"
