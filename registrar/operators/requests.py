"""Request feeds: replay removal, malformed-row quarantine and student-ID parsing.

Feeds arrive with replays (the same request_seq again, equal in every column)
and late rows. Replays collapse with one shuffle on request_seq; order is never
taken from arrival, only from request_seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions import first_rule, id_dept, id_serial_text, id_year_text, int_text, trimmed
from registrar.sources import dedupe_requests


def dedupe_enrollment_requests(req: DataFrame) -> DataFrame:
    """One row per request_seq with every column as stored."""
    return dedupe_requests(req)


def _too_long(limits: dict[str, int]):
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.char_length(trimmed(c)) > n, F.lit(False))
    return cond


def enrollment_request_problems(req: DataFrame) -> DataFrame:
    """(request_seq, reason) for each distinct enrollment request; reason null when well-formed."""
    op = F.col("op")
    fields = ["student_id", "course_id", "session", "semester", "grade"]
    reason = first_rule(
        (~op.isin("insert", "update", "delete") | op.isNull(), "op"),
        (op.isin("update", "delete") & F.col("old").isNull(), "missing_old"),
        (op.isin("insert", "update") & F.greatest(*[F.col(c).isNull() for c in fields]), "null_field"),
        (_too_long({"student_id": 11, "course_id": 6, "session": 9}), "too_long"),
        (~F.col("semester").isin(1, 2), "semester"),
        ((F.col("grade") < 0) | (F.col("grade") > 10), "grade"),
    )
    return dedupe_requests(req).withColumn("reason", reason)


def quarantine_malformed_enrollment_requests(req: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine of (request_seq, reason), well-formed requests unchanged)."""
    judged = enrollment_request_problems(req)
    bad = judged.filter(F.col("reason").isNotNull()).select("request_seq", "reason")
    good = judged.filter(F.col("reason").isNull()).drop("reason")
    return bad, good


def student_request_problems(req: DataFrame) -> DataFrame:
    op = F.col("op")
    required = ["student_id", "first_name", "contact_number", "tot_credits"]
    reason = first_rule(
        (~op.isin("insert", "update") | op.isNull(), "op"),
        ((op == "update") & F.col("old_student_id").isNull(), "missing_old"),
        (F.greatest(*[F.col(c).isNull() for c in required]), "null_field"),
        (_too_long({"student_id": 11, "first_name": 40, "last_name": 40, "address": 100,
                    "contact_number": 10, "email_id": 50, "dept_id": 3}), "too_long"),
        (F.col("tot_credits") < 0, "negative_credits"),
    )
    return dedupe_requests(req).withColumn("reason", reason)


def quarantine_malformed_student_requests(req: DataFrame) -> tuple[DataFrame, DataFrame]:
    judged = student_request_problems(req)
    bad = judged.filter(F.col("reason").isNotNull()).select("request_seq", "reason")
    good = judged.filter(F.col("reason").isNull()).drop("reason")
    return bad, good


def parse_student_ids(req: DataFrame) -> DataFrame:
    """Entry year, department and serial of each requested student ID."""
    sid = trimmed("student_id")
    return (dedupe_requests(req)
            .select("request_seq",
                    int_text(id_year_text(sid)).alias("entry_year"),
                    id_dept(sid).alias("id_dept"),
                    int_text(id_serial_text(sid)).alias("serial"))
            .withColumn("parsed", F.col("entry_year").isNotNull() & F.col("serial").isNotNull()))


DEDUPE_ENROLLMENT_REQUESTS_SQL = """
SELECT request_seq, requested_at, op, student_id, course_id, session, semester, grade, old
FROM (SELECT *, row_number() OVER (PARTITION BY request_seq) AS rn FROM enrollment_requests) WHERE rn = 1
"""

QUARANTINE_MALFORMED_ENROLLMENT_REQUESTS_SQL = """
SELECT request_seq, reason FROM (
  SELECT request_seq, CASE
    WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'op'
    WHEN op IN ('update', 'delete') AND old IS NULL THEN 'missing_old'
    WHEN op IN ('insert', 'update') AND (student_id IS NULL OR course_id IS NULL OR session IS NULL
         OR semester IS NULL OR grade IS NULL) THEN 'null_field'
    WHEN length(rtrim(student_id)) > 11 OR length(rtrim(course_id)) > 6
         OR length(rtrim(session)) > 9 THEN 'too_long'
    WHEN semester NOT IN (1, 2) THEN 'semester'
    WHEN grade < 0 OR grade > 10 THEN 'grade' END AS reason
  FROM (SELECT DISTINCT * FROM enrollment_requests)) WHERE reason IS NOT NULL
"""

QUARANTINE_MALFORMED_STUDENT_REQUESTS_SQL = """
SELECT request_seq, reason FROM (
  SELECT request_seq, CASE
    WHEN op IS NULL OR op NOT IN ('insert', 'update') THEN 'op'
    WHEN op = 'update' AND old_student_id IS NULL THEN 'missing_old'
    WHEN student_id IS NULL OR first_name IS NULL OR contact_number IS NULL
         OR tot_credits IS NULL THEN 'null_field'
    WHEN length(rtrim(student_id)) > 11 OR length(rtrim(first_name)) > 40
         OR length(rtrim(last_name)) > 40 OR length(rtrim(address)) > 100
         OR length(rtrim(contact_number)) > 10 OR length(rtrim(email_id)) > 50
         OR length(rtrim(dept_id)) > 3 THEN 'too_long'
    WHEN tot_credits < 0 THEN 'negative_credits' END AS reason
  FROM (SELECT DISTINCT * FROM student_requests)) WHERE reason IS NOT NULL
"""

PARSE_STUDENT_IDS_SQL = """
SELECT request_seq,
       CASE WHEN regexp_full_match(substr(s, 1, 4), '[+-]?[0-9]+') THEN TRY_CAST(substr(s, 1, 4) AS INTEGER) END AS entry_year,
       CASE WHEN length(s) >= 5 THEN substr(s, 5, 3) END AS id_dept,
       CASE WHEN regexp_full_match(right(s, 3), '[+-]?[0-9]+') THEN TRY_CAST(right(s, 3) AS INTEGER) END AS serial,
       regexp_full_match(substr(s, 1, 4), '[+-]?[0-9]+') AND regexp_full_match(right(s, 3), '[+-]?[0-9]+') AS parsed
FROM (SELECT DISTINCT request_seq, rtrim(student_id) AS s FROM student_requests)
"""
