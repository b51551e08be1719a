"""Offering and department rules judged against the stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions import fails, int_text, trimmed, unparsable
from registrar.sources import Tables, dedupe_requests

OFFER_KEY = ["course_id", "session", "semester"]

# A professor may teach at most this many offerings per session.
MAX_PROFESSOR_OFFERINGS = 4
MSG_HAS_STUDENTS = "Department has students"


def offering_rows(req: DataFrame, op: str) -> DataFrame:
    return dedupe_requests(req, op).select(
        "request_seq", "op", trimmed("course_id").alias("course_id"), trimmed("session").alias("session"),
        "semester", trimmed("professor_id").alias("professor_id"), "capacity", "enrollments")


def offering_inserts(req: DataFrame) -> DataFrame:
    return offering_rows(req, "insert")


def with_references(t: Tables, ins: DataFrame) -> DataFrame:
    courses = t.courses.select("course_id", F.lit(True).alias("course_known")).dropDuplicates(["course_id"])
    profs = (t.professor.select("professor_id", "resign_year", F.lit(True).alias("professor_known"))
             .dropDuplicates(["professor_id"]))
    return (ins.join(courses, "course_id", "left").join(profs, "professor_id", "left")
            .withColumn("course_known", F.coalesce("course_known", F.lit(False)))
            .withColumn("professor_known", F.coalesce("professor_known", F.lit(False))))


def reference_reason():
    return (F.when(~F.col("course_known"), F.lit("course"))
            .when(~F.col("professor_known"), F.lit("professor")))


def resigned():
    """Session year >= resign_year, or a non-null session that does not start with an integer;
    never for an unknown professor."""
    year_txt = F.substring("session", 1, 4)
    return F.col("professor_known") & (
        fails(int_text(year_txt) >= F.col("resign_year")) | unparsable(year_txt))


def professor_loads(t: Tables) -> DataFrame:
    return t.course_offers.groupBy("professor_id", "session").agg(F.count(F.lit(1)).alias("held"))


def offering_reference_check(t: Tables, req: DataFrame) -> DataFrame:
    r = reference_reason()
    return with_references(t, offering_inserts(req)).select(
        "request_seq", r.isNotNull().alias("violated"), r.alias("reason"))


def professor_load_check(t: Tables, req: DataFrame) -> DataFrame:
    return (offering_inserts(req).join(professor_loads(t), ["professor_id", "session"], "left")
            .select("request_seq", F.coalesce("held", F.lit(0).cast("bigint")).alias("held"))
            .withColumn("violated", F.col("held") >= MAX_PROFESSOR_OFFERINGS))


def professor_active_check(t: Tables, req: DataFrame) -> DataFrame:
    return with_references(t, offering_inserts(req)).select("request_seq", resigned().alias("violated"))


def professor_schedule_conflicts(t: Tables, req: DataFrame) -> DataFrame:
    """Professors who would teach one course twice in a term ('same_course') or more offerings in
    a session than allowed ('load') if every requested new offering were granted."""
    columns = ["professor_id", "session", "semester", "course_id"]
    schedule = (t.course_offers.select(*columns, F.lit(False).alias("asked"))
                .unionByName(offering_inserts(req).select(*columns, F.lit(True).alias("asked")))
                .filter(F.col("professor_id").isNotNull() & F.col("session").isNotNull()))
    counted = [F.count(F.lit(1)).alias("offerings"), F.count_if("asked").alias("requested")]
    per_course = schedule.groupBy(*columns).agg(*counted)
    load = (per_course.groupBy("professor_id", "session")
            .agg(F.sum("offerings").alias("offerings"), F.sum("requested").alias("requested"))
            .filter(F.col("offerings") > MAX_PROFESSOR_OFFERINGS)
            .withColumns({"conflict": F.lit("load"), "semester": F.lit(None).cast("int"),
                          "course_id": F.lit(None).cast("string")}))
    same = (per_course.filter("offerings > 1 and semester is not null and course_id is not null")
            .withColumn("conflict", F.lit("same_course")))
    return same.unionByName(load).select("conflict", *columns, "offerings", "requested")


PROFESSOR_SCHEDULE_CONFLICTS_SQL = f"""
WITH schedule AS (
  SELECT rtrim(professor_id) AS professor_id, rtrim(session) AS session, semester,
         rtrim(course_id) AS course_id, 0 AS asked FROM course_offers
  UNION ALL
  SELECT rtrim(professor_id), rtrim(session), semester, rtrim(course_id), 1
  FROM (SELECT DISTINCT ON (request_seq) * FROM offering_requests WHERE op = 'insert'))
SELECT 'same_course' AS conflict, professor_id, session, semester, course_id,
       count(*) AS offerings, CAST(sum(asked) AS BIGINT) AS requested
FROM schedule WHERE professor_id || session || course_id || semester IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'load', professor_id, session, NULL, NULL, count(*), CAST(sum(asked) AS BIGINT)
FROM schedule WHERE professor_id || session IS NOT NULL
GROUP BY professor_id, session HAVING count(*) > {MAX_PROFESSOR_OFFERINGS}
"""


# ---- departments -------------------------------------------------------------

def department_rows(req: DataFrame, op: str) -> DataFrame:
    return dedupe_requests(req, op).select(
        "request_seq", "op", trimmed("dept_id").alias("dept_id"),
        trimmed("new_dept_id").alias("new_dept_id"), trimmed("new_dept_name").alias("new_dept_name"))


def department_students(t: Tables) -> DataFrame:
    return (t.student.filter(F.col("dept_id").isNotNull()).groupBy("dept_id")
            .agg(F.count(F.lit(1)).alias("students")))


def department_empty_check(t: Tables, req: DataFrame) -> DataFrame:
    d = department_rows(req, "delete")
    out = (d.join(department_students(t), "dept_id", "left")
           .select("request_seq", F.coalesce("students", F.lit(0).cast("bigint")).alias("students")))
    return out.withColumn("violated", F.col("students") > 0).withColumn(
        "message", F.when(F.col("violated"), F.lit(MSG_HAS_STUDENTS)))


# ---- reference SQL -----------------------------------------------------------

_OINS = """ins AS (SELECT DISTINCT request_seq, rtrim(course_id) AS course_id, rtrim(session) AS session,
  semester, rtrim(professor_id) AS professor_id FROM offering_requests WHERE op = 'insert')"""

OFFERING_REFERENCE_CHECK_SQL = f"""
WITH {_OINS}
SELECT request_seq, reason IS NOT NULL AS violated, reason FROM (
  SELECT request_seq, CASE
    WHEN course_id IS NULL OR NOT EXISTS (SELECT 1 FROM courses c WHERE rtrim(c.course_id) = ins.course_id)
      THEN 'course'
    WHEN professor_id IS NULL OR NOT EXISTS (SELECT 1 FROM professor p
                                             WHERE rtrim(p.professor_id) = ins.professor_id)
      THEN 'professor' END AS reason FROM ins)
"""

PROFESSOR_LOAD_CHECK_SQL = f"""
WITH {_OINS},
ld AS (SELECT rtrim(professor_id) AS professor_id, rtrim(session) AS session, count(*) AS n
       FROM course_offers GROUP BY 1, 2)
SELECT request_seq, CAST(coalesce(ld.n, 0) AS BIGINT) AS held, coalesce(ld.n, 0) >= 4 AS violated
FROM ins LEFT JOIN ld USING (professor_id, session)
"""

PROFESSOR_ACTIVE_CHECK_SQL = f"""
WITH {_OINS}
SELECT request_seq, coalesce(p.professor_id IS NOT NULL AND (
  coalesce(TRY_CAST(substr(ins.session, 1, 4) AS INTEGER) >= p.resign_year
           AND regexp_full_match(substr(ins.session, 1, 4), '[+-]?[0-9]+'), false)
  OR coalesce(NOT regexp_full_match(substr(ins.session, 1, 4), '[+-]?[0-9]+'), false)), false) AS violated
FROM ins LEFT JOIN professor p ON rtrim(p.professor_id) = ins.professor_id
"""

DEPARTMENT_EMPTY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT request_seq, rtrim(dept_id) AS dept_id FROM department_requests WHERE op = 'delete'),
s AS (SELECT rtrim(dept_id) AS dept_id, count(*) AS n FROM student WHERE dept_id IS NOT NULL GROUP BY 1)
SELECT request_seq, CAST(coalesce(s.n, 0) AS BIGINT) AS students, coalesce(s.n, 0) > 0 AS violated,
       CASE WHEN coalesce(s.n, 0) > 0 THEN 'Department has students' END AS message
FROM d LEFT JOIN s USING (dept_id)
"""
