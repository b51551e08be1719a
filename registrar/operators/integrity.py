"""Integrity checks: which stored rows break key, reference, domain or format rules.

Every check takes conformed tables (trailing blanks removed) and returns the
violating rows; each table is scanned once per check. Key and unique checks are
one partial + final aggregate; reference checks are anti joins whose parent side
the optimizer broadcasts when its measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions import (
    email_matches,
    id_serial_text,
    id_year_text,
    int_text,
    key_text,
    round_half_away,
)
from registrar.operators.reports import enrollment_credit_sums
from registrar.sources import SNAPSHOT, SPECS, Tables


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ---- C1 not null -------------------------------------------------------------

def check_not_null(df: DataFrame, table: str, cols: tuple[str, ...], key: tuple[str, ...]) -> DataFrame:
    """One row per (row, required column) holding null; a single projection and explode."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (df.select(key_text(*key).alias("row_key"), F.explode(names).alias("column_name"))
            .filter(F.col("column_name").isNotNull())
            .select(F.lit(table).alias("table_name"), "column_name", "row_key"))


def not_null_violations(t: Tables) -> DataFrame:
    return _union([check_not_null(getattr(t, s.name), s.name, s.required, s.key) for s in SNAPSHOT])


# ---- C2 primary key, C3 unique -----------------------------------------------

def check_primary_key(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Key values (no null part) held by two or more rows."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return (df.filter(present).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")
            .select(F.lit(table).alias("table_name"), key_text(*key).alias("key_value"), "row_count"))


def primary_key_duplicates(t: Tables) -> DataFrame:
    return _union([check_primary_key(getattr(t, s.name), s.name, s.key) for s in SNAPSHOT])


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-null values held by two or more rows; any number of nulls is allowed."""
    return (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "row_count"))


def unique_value_duplicates(t: Tables) -> DataFrame:
    return _union([check_unique(getattr(t, s.name), s.name, c) for s in SNAPSHOT for c in s.unique])


# ---- C4 domain ---------------------------------------------------------------

# The declared CHECK constraints: (table, constraint name, predicate that must not be false).
DOMAIN_CHECKS: list[tuple[str, str, str]] = [
    ("student", "tot_credits_nonnegative", "tot_credits >= 0"),
    ("courses", "credits_positive", "credits > 0"),
    ("student_courses", "semester_1_or_2", "semester IN (1, 2)"),
    ("student_courses", "grade_0_to_10", "grade BETWEEN 0 AND 10"),
    ("professor", "resign_after_start", "resign_year >= start_year"),
    ("course_offers", "offer_semester_1_or_2", "semester IN (1, 2)"),
]


def check_domain(df: DataFrame, table: str, checks: list[tuple[str, Column]],
                 key: tuple[str, ...]) -> DataFrame:
    """One row per (row, failed check); only a false check violates, null passes."""
    names = F.array(*[F.when(pred == F.lit(False), F.lit(name)) for name, pred in checks])
    return (df.select(key_text(*key).alias("row_key"), F.explode(names).alias("constraint_name"))
            .filter(F.col("constraint_name").isNotNull())
            .select(F.lit(table).alias("table_name"), "constraint_name", "row_key"))


def domain_violations(t: Tables) -> DataFrame:
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for table, name, pred in DOMAIN_CHECKS:
        by_table.setdefault(table, []).append((name, F.expr(pred)))
    return _union([check_domain(getattr(t, tb), tb, cs, SPECS[tb].key) for tb, cs in by_table.items()])


# ---- C5 course-ID format -----------------------------------------------------

def course_id_format(courses: DataFrame) -> DataFrame:
    """Both tests of the course-ID rule for every course: prefix = department, then 3 digits."""
    return courses.select(
        "course_id", "dept_id",
        (F.substring("course_id", 1, 3) == F.col("dept_id")).alias("prefix_ok"),
        F.substring("course_id", 4, 3).rlike(r"^[0-9]{3}\z").alias("digits_ok"))


def course_id_format_violations(t: Tables) -> DataFrame:
    return course_id_format(t.courses).filter(
        (F.col("prefix_ok") == F.lit(False)) | ~F.col("digits_ok"))


# ---- C6 foreign keys ---------------------------------------------------------

REFERENCES = [
    ("student", "dept_id", "department", "dept_id"),
    ("courses", "dept_id", "department", "dept_id"),
    ("professor", "dept_id", "department", "dept_id"),
    ("valid_entry", "dept_id", "department", "dept_id"),
    ("student_dept_change", "old_dept_id", "department", "dept_id"),
    ("student_dept_change", "new_dept_id", "department", "dept_id"),
    ("student_courses", "student_id", "student", "student_id"),
    ("student_courses", "course_id", "courses", "course_id"),
    ("course_offers", "course_id", "courses", "course_id"),
    ("course_offers", "professor_id", "professor", "professor_id"),
]


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child values with no parent; null child values are exempt."""
    keys = parent.select(F.col(parent_column).alias("_k")).distinct()
    return (child.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
            .join(keys, F.col("value") == F.col("_k"), "left_anti"))


def orphan_references(t: Tables) -> DataFrame:
    return _union([
        check_foreign_key(getattr(t, c), cc, getattr(t, p), pc)
        .select(F.lit(c).alias("child_table"), F.lit(cc).alias("child_column"), "value")
        for c, cc, p, pc in REFERENCES])


# ---- C7 still referenced -----------------------------------------------------

def department_references(t: Tables) -> DataFrame:
    """Rows that name each department and so block its deletion or re-keying."""
    def per_dept(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("dept_id").agg(F.count(F.lit(1)).alias(name))

    transfers = (t.student_dept_change
                 .select(F.explode(F.array_distinct(F.array("old_dept_id", "new_dept_id"))).alias("dept_id"))
                 .filter(F.col("dept_id").isNotNull())
                 .groupBy("dept_id").agg(F.count(F.lit(1)).alias("transfers")))
    out = t.department.select("dept_id").distinct()
    for part in (per_dept(t.student, "students"), per_dept(t.courses, "courses"),
                 per_dept(t.professor, "professors"), per_dept(t.valid_entry, "cohorts"), transfers):
        out = out.join(part, "dept_id", "left")
    counts = ["students", "courses", "professors", "cohorts", "transfers"]
    zero = F.lit(0).cast("bigint")
    return out.select("dept_id", *[F.coalesce(c, zero).alias(c) for c in counts]).withColumn(
        "blocked", reduce(lambda a, b: a | b, [F.col(c) > 0 for c in counts]))


# ---- other audits ------------------------------------------------------------

def enrollments_without_offering(t: Tables) -> DataFrame:
    """Graded enrollments whose course and term has no offering (none is required)."""
    offers = t.course_offers.select("course_id", "session", "semester").distinct()
    return t.student_courses.join(offers, ["course_id", "session", "semester"], "left_anti").select(
        "student_id", "course_id", "session", "semester", "grade")


def student_id_format_audit(t: Tables) -> DataFrame:
    """Stored students whose ID does not split into year, department and serial,
    or whose email does not match the ID."""
    sid = F.col("student_id")
    return (t.student.select(
        "student_id", "email_id",
        (int_text(id_year_text(sid)).isNotNull() & int_text(id_serial_text(sid)).isNotNull())
        .alias("id_ok"),
        email_matches(F.col("email_id"), sid).alias("email_ok"))
        .filter(~F.col("id_ok") | ~F.col("email_ok")))


def offerings_after_resignation(t: Tables) -> DataFrame:
    """Scheduled offerings in a session starting in or after the professor's resignation."""
    prof = t.professor.select("professor_id", "resign_year")
    year = int_text(F.substring("session", 1, 4))
    return (t.course_offers.join(prof, "professor_id")
            .filter(year >= F.col("resign_year"))
            .select("course_id", "session", "semester", "professor_id", "resign_year"))


def credit_balance_drift(t: Tables) -> DataFrame:
    """Students whose stored balance differs from the total recomputed from enrollments."""
    return (t.student.select("student_id", F.col("tot_credits").alias("stored_credits"))
            .join(enrollment_credit_sums(t), "student_id", "left")
            .select("student_id", "stored_credits",
                    F.coalesce(round_half_away("credit_sum"), F.lit(0)).alias("computed_credits"))
            .filter(~F.col("stored_credits").eqNullSafe(F.col("computed_credits")))
            .withColumn("difference", F.col("stored_credits") - F.col("computed_credits")))


def offering_counter_drift(t: Tables) -> DataFrame:
    """Offerings whose stored seat counter is null or differs from the enrollment count."""
    counted = (t.student_courses.groupBy("course_id", "session", "semester")
               .agg(F.count(F.lit(1)).alias("counted")))
    return (t.course_offers.join(counted, ["course_id", "session", "semester"], "left")
            .select("course_id", "session", "semester",
                    F.col("enrollments").alias("stored_enrollments"),
                    F.coalesce("counted", F.lit(0).cast("bigint")).alias("counted"))
            .filter(F.col("stored_enrollments").isNull()
                    | (F.col("stored_enrollments") != F.col("counted"))))


def cohort_serial_drift(t: Tables) -> DataFrame:
    """Open cohorts whose next serial is not one more than the highest serial issued."""
    ids = (t.student.select(F.col("student_id").alias("sid"))
           .unionByName(t.student_dept_change.select(F.col("old_student_id").alias("sid")))
           .unionByName(t.student_dept_change.select(F.col("new_student_id").alias("sid"))))
    digits = r"^[0-9]+\z"
    issued = (ids.filter(F.substring("sid", 1, 4).rlike(digits) & (F.length("sid") >= 10)
                         & F.substring("sid", 8, 3).rlike(digits))
              .groupBy(F.substring("sid", 5, 3).alias("dept_id"),
                       F.substring("sid", 1, 4).try_cast("int").alias("entry_year"))
              .agg(F.max(F.substring("sid", 8, 3).try_cast("int")).alias("_max")))
    return (t.valid_entry.join(issued, ["dept_id", "entry_year"], "left")
            .select("dept_id", "entry_year", "seq_number",
                    (F.coalesce("_max", F.lit(0)) + 1).cast("int").alias("expected_seq"))
            .filter(F.col("seq_number") != F.col("expected_seq")))


# ---- one audit of everything -------------------------------------------------

def integrity_audit(t: Tables) -> DataFrame:
    """All null, key, unique, domain, format and reference violations as one table:
    (table_name, check, constraint_name, column_name, row_key, detail)."""
    s = F.lit(None).cast("string")
    nn = not_null_violations(t).select(
        "table_name", F.lit("not_null").alias("check"), F.concat(F.col("column_name"), F.lit("_not_null"))
        .alias("constraint_name"), "column_name", "row_key", s.alias("detail"))
    pk = primary_key_duplicates(t).select(
        "table_name", F.lit("primary_key").alias("check"), F.concat("table_name", F.lit("_pkey"))
        .alias("constraint_name"), s.alias("column_name"), F.col("key_value").alias("row_key"),
        F.concat(F.lit("rows: "), F.col("row_count").cast("string")).alias("detail"))
    uq = unique_value_duplicates(t).select(
        "table_name", F.lit("unique").alias("check"),
        F.concat("table_name", F.lit("_"), "column_name", F.lit("_key")).alias("constraint_name"),
        "column_name", F.col("value").alias("row_key"),
        F.concat(F.lit("rows: "), F.col("row_count").cast("string")).alias("detail"))
    dm = domain_violations(t).select(
        "table_name", F.lit("domain").alias("check"), "constraint_name", s.alias("column_name"),
        "row_key", s.alias("detail"))
    fm = course_id_format_violations(t).select(
        F.lit("courses").alias("table_name"), F.lit("format").alias("check"),
        F.lit("check_course_id_format").alias("constraint_name"), F.lit("course_id").alias("column_name"),
        F.col("course_id").alias("row_key"),
        F.concat(F.lit("prefix_ok="), F.coalesce(F.col("prefix_ok").cast("string"), F.lit("null")),
                 F.lit(" digits_ok="), F.col("digits_ok").cast("string")).alias("detail"))
    fk = orphan_references(t).select(
        F.col("child_table").alias("table_name"), F.lit("foreign_key").alias("check"),
        F.concat("child_table", F.lit("_"), "child_column", F.lit("_fkey")).alias("constraint_name"),
        F.col("child_column").alias("column_name"), F.col("value").alias("row_key"), s.alias("detail"))
    return _union([nn, pk, uq, dm, fm, fk])


# ---- reference SQL -----------------------------------------------------------

NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, "
    + "concat_ws('|', " + ", ".join(f"coalesce(rtrim(CAST({k} AS VARCHAR)), '')" for k in s.key) + ") AS row_key "
    + f"FROM {s.name} WHERE {c} IS NULL"
    for s in SNAPSHOT for c in s.required)

PRIMARY_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, "
    + "concat_ws('|', " + ", ".join(f"rtrim(CAST({k} AS VARCHAR))" for k in s.key) + ") AS key_value, "
    + f"CAST(count(*) AS BIGINT) AS row_count FROM {s.name} WHERE "
    + " AND ".join(f"{k} IS NOT NULL" for k in s.key) + " GROUP BY 2 HAVING count(*) > 1"
    for s in SNAPSHOT)

UNIQUE_VALUE_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, rtrim({c}) AS value, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {s.name} WHERE {c} IS NOT NULL "
    "GROUP BY 3 HAVING count(*) > 1"
    for s in SNAPSHOT for c in s.unique)

DOMAIN_VIOLATIONS_SQL = """
SELECT 'student' AS table_name, 'tot_credits_nonnegative' AS constraint_name, rtrim(student_id) AS row_key
FROM student WHERE NOT (tot_credits >= 0)
UNION ALL SELECT 'courses', 'credits_positive', rtrim(course_id) FROM courses WHERE NOT (credits > 0)
UNION ALL SELECT 'student_courses', 'semester_1_or_2', rtrim(student_id) || '|' || rtrim(course_id)
FROM student_courses WHERE NOT (semester IN (1, 2))
UNION ALL SELECT 'student_courses', 'grade_0_to_10', rtrim(student_id) || '|' || rtrim(course_id)
FROM student_courses WHERE NOT (grade BETWEEN 0 AND 10)
UNION ALL SELECT 'professor', 'resign_after_start', rtrim(professor_id) FROM professor
WHERE NOT (resign_year >= start_year)
UNION ALL SELECT 'course_offers', 'offer_semester_1_or_2',
       rtrim(course_id) || '|' || rtrim(session) || '|' || CAST(semester AS VARCHAR)
FROM course_offers WHERE NOT (semester IN (1, 2))
"""

COURSE_ID_FORMAT_VIOLATIONS_SQL = """
SELECT course_id, dept_id, prefix_ok, digits_ok FROM (
  SELECT rtrim(course_id) AS course_id, rtrim(dept_id) AS dept_id,
         substr(rtrim(course_id), 1, 3) = rtrim(dept_id) AS prefix_ok,
         regexp_full_match(substr(rtrim(course_id), 4, 3), '[0-9]{3}') AS digits_ok
  FROM courses) WHERE prefix_ok = false OR NOT digits_ok
"""

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, rtrim(x.{cc}) AS value FROM {c} x "
    f"WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE rtrim(y.{pc}) = rtrim(x.{cc}))"
    for c, cc, p, pc in REFERENCES)

DEPARTMENT_REFERENCES_SQL = """
WITH d AS (SELECT DISTINCT rtrim(dept_id) AS dept_id FROM department),
s AS (SELECT rtrim(dept_id) AS dept_id, count(*) AS n FROM student GROUP BY 1),
c AS (SELECT rtrim(dept_id) AS dept_id, count(*) AS n FROM courses GROUP BY 1),
p AS (SELECT rtrim(dept_id) AS dept_id, count(*) AS n FROM professor GROUP BY 1),
v AS (SELECT rtrim(dept_id) AS dept_id, count(*) AS n FROM valid_entry GROUP BY 1),
x AS (SELECT d.dept_id, count(*) AS n FROM d JOIN student_dept_change l
      ON rtrim(l.old_dept_id) = d.dept_id OR rtrim(l.new_dept_id) = d.dept_id GROUP BY 1)
SELECT d.dept_id, CAST(coalesce(s.n, 0) AS BIGINT) AS students, CAST(coalesce(c.n, 0) AS BIGINT) AS courses,
       CAST(coalesce(p.n, 0) AS BIGINT) AS professors, CAST(coalesce(v.n, 0) AS BIGINT) AS cohorts,
       CAST(coalesce(x.n, 0) AS BIGINT) AS transfers,
       coalesce(s.n, 0) + coalesce(c.n, 0) + coalesce(p.n, 0) + coalesce(v.n, 0) + coalesce(x.n, 0) > 0 AS blocked
FROM d LEFT JOIN s USING (dept_id) LEFT JOIN c USING (dept_id) LEFT JOIN p USING (dept_id)
LEFT JOIN v USING (dept_id) LEFT JOIN x USING (dept_id)
"""

ENROLLMENTS_WITHOUT_OFFERING_SQL = """
SELECT rtrim(student_id) AS student_id, rtrim(course_id) AS course_id, rtrim(session) AS session,
       semester, grade
FROM student_courses sc WHERE NOT EXISTS (
  SELECT 1 FROM course_offers o WHERE rtrim(o.course_id) = rtrim(sc.course_id)
  AND rtrim(o.session) = rtrim(sc.session) AND o.semester = sc.semester)
"""

STUDENT_ID_FORMAT_AUDIT_SQL = """
SELECT student_id, email_id, id_ok, email_ok FROM (
  SELECT rtrim(student_id) AS student_id, rtrim(email_id) AS email_id,
         regexp_full_match(substr(rtrim(student_id), 1, 4), '[+-]?[0-9]+')
           AND regexp_full_match(right(rtrim(student_id), 3), '[+-]?[0-9]+') AS id_ok,
         email_id IS NULL OR coalesce(
           strpos(rtrim(email_id), '@') > 0
           AND substr(rtrim(email_id), strpos(rtrim(email_id), '@') + 1)
               = substr(rtrim(student_id), 5, 3) || '.example.edu'
           AND substr(rtrim(email_id), 1, 10) = rtrim(student_id), false) AS email_ok
  FROM student) WHERE NOT id_ok OR NOT email_ok
"""

OFFERINGS_AFTER_RESIGNATION_SQL = """
SELECT rtrim(o.course_id) AS course_id, rtrim(o.session) AS session, o.semester,
       rtrim(o.professor_id) AS professor_id, p.resign_year
FROM course_offers o JOIN professor p ON rtrim(o.professor_id) = rtrim(p.professor_id)
WHERE regexp_full_match(substr(rtrim(o.session), 1, 4), '[+-]?[0-9]+')
  AND CAST(substr(rtrim(o.session), 1, 4) AS INTEGER) >= p.resign_year
"""

CREDIT_BALANCE_DRIFT_SQL = """
SELECT student_id, stored_credits, computed_credits, stored_credits - computed_credits AS difference
FROM (
  SELECT rtrim(s.student_id) AS student_id, s.tot_credits AS stored_credits,
         CAST(coalesce(round(x.total, 0), 0) AS INTEGER) AS computed_credits
  FROM student s LEFT JOIN (
    SELECT rtrim(sc.student_id) AS sid, sum(c.credits) AS total
    FROM student_courses sc JOIN courses c ON rtrim(sc.course_id) = rtrim(c.course_id) GROUP BY 1
  ) x ON rtrim(s.student_id) = x.sid)
WHERE stored_credits IS DISTINCT FROM computed_credits
"""

OFFERING_COUNTER_DRIFT_SQL = """
SELECT rtrim(o.course_id) AS course_id, rtrim(o.session) AS session, o.semester,
       o.enrollments AS stored_enrollments, CAST(coalesce(n.cnt, 0) AS BIGINT) AS counted
FROM course_offers o LEFT JOIN (
  SELECT rtrim(course_id) AS cid, rtrim(session) AS ses, semester, count(*) AS cnt
  FROM student_courses GROUP BY 1, 2, 3) n
  ON rtrim(o.course_id) = n.cid AND rtrim(o.session) = n.ses AND o.semester = n.semester
WHERE o.enrollments IS NULL OR o.enrollments <> coalesce(n.cnt, 0)
"""

COHORT_SERIAL_DRIFT_SQL = """
WITH ids AS (
  SELECT rtrim(student_id) AS sid FROM student
  UNION ALL SELECT rtrim(old_student_id) FROM student_dept_change
  UNION ALL SELECT rtrim(new_student_id) FROM student_dept_change),
issued AS (
  SELECT substr(sid, 5, 3) AS dept_id, CAST(substr(sid, 1, 4) AS INTEGER) AS entry_year,
         max(CAST(substr(sid, 8, 3) AS INTEGER)) AS mx
  FROM ids WHERE regexp_full_match(substr(sid, 1, 4), '[0-9]+') AND length(sid) >= 10
    AND regexp_full_match(substr(sid, 8, 3), '[0-9]+')
  GROUP BY 1, 2)
SELECT rtrim(v.dept_id) AS dept_id, v.entry_year, v.seq_number,
       CAST(coalesce(i.mx, 0) + 1 AS INTEGER) AS expected_seq
FROM valid_entry v LEFT JOIN issued i ON rtrim(v.dept_id) = i.dept_id AND v.entry_year = i.entry_year
WHERE v.seq_number <> coalesce(i.mx, 0) + 1
"""
