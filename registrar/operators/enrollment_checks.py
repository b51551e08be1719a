"""Enrollment admission rules judged against the stored snapshot.

Every insert request is joined once to its lookups (offering counters, course
credits, the student's balance, term load and held courses); each rule is then
a column expression over that one row. The lookups are pre-aggregated per key
before the join, so the hot introductory course costs one row per term, not
one per enrollment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions import fails, first_rule, round_half_away, trimmed, unparsable
from registrar.operators.reports import known_credits
from registrar.sources import Tables, dedupe_requests

OFFER_KEY = ["course_id", "session", "semester"]
ROW_FIELDS = ["student_id", "course_id", "session", "semester", "grade"]

# The admission limits of the enrollment rules.
MAX_TERM_COURSES = 5
MAX_TOTAL_CREDITS = 60
FIRST_YEAR_COURSE_CREDITS = 5
MAX_TERM_CREDITS = 26


@dataclass(frozen=True)
class AdmissionLimits:
    """What a student may take on. With ``requested_counts_twice`` the term limit adds a
    requested course's credits to a term total that already includes them."""

    term_courses: int = MAX_TERM_COURSES
    total_credits: int = MAX_TOTAL_CREDITS
    term_credits: int = MAX_TERM_CREDITS
    requested_counts_twice: bool = True


def enrollment_inserts(req: DataFrame, copies: bool = False) -> DataFrame:
    """Insert requests, one per request_seq unless ``copies`` may stay, key strings without trailing blanks."""
    return ((req.filter("op = 'insert'") if copies else dedupe_requests(req, "insert"))
            .select("request_seq", trimmed("student_id").alias("student_id"),
                    trimmed("course_id").alias("course_id"), trimmed("session").alias("session"),
                    "semester", "grade"))


def stored_offers(t: Tables) -> DataFrame:
    return t.course_offers.select(*OFFER_KEY, "capacity", "enrollments").dropDuplicates(OFFER_KEY)


def course_lookup(t: Tables) -> DataFrame:
    return known_credits(t).select("course_id", "credits", round_half_away("credits").alias("c"))


def term_holdings(t: Tables) -> DataFrame:
    """(student_id, session, semester, term_courses, term_credits) from stored enrollments."""
    return (t.student_courses.join(known_credits(t), "course_id", "left")
            .groupBy("student_id", "session", "semester")
            .agg(F.count_distinct("course_id").alias("term_courses"),
                 F.sum("credits").alias("term_credits")))


def held_courses(t: Tables) -> DataFrame:
    return t.student_courses.select("student_id", "course_id").distinct().withColumn("held", F.lit(True))


def with_snapshot_state(t: Tables, ins: DataFrame) -> DataFrame:
    """Each insert request with everything its rules read from the snapshot."""
    students = t.student.select("student_id", "tot_credits", F.lit(True).alias("student_known")) \
        .dropDuplicates(["student_id"])
    return (ins.join(stored_offers(t), OFFER_KEY, "left")
            .join(course_lookup(t), "course_id", "left")
            .join(students, "student_id", "left")
            .join(term_holdings(t), ["student_id", "session", "semester"], "left")
            .join(held_courses(t), ["student_id", "course_id"], "left")
            .withColumn("term_courses", F.coalesce("term_courses", F.lit(0).cast("bigint")))
            .withColumn("held", F.coalesce("held", F.lit(False)))
            .withColumn("student_known", F.coalesce("student_known", F.lit(False))))


# ---- single rules ------------------------------------------------------------

def offering_full(enrollments: Column, capacity: Column) -> Column:
    return fails(enrollments >= capacity)


def first_year_violation() -> Column:
    """c = 5 outside the entry year, or an entry or session year that is not an integer."""
    entry_txt = F.substring("student_id", 1, 4)
    year_txt = F.substring("session", 1, 4)
    differs = (F.col("c") == FIRST_YEAR_COURSE_CREDITS) & \
        (entry_txt.try_cast("int") != year_txt.try_cast("int"))
    return fails(differs) | unparsable(entry_txt) | unparsable(year_txt)


def static_constraint() -> Column:
    """Constraint failures that no earlier request can change."""
    null_field = F.lit(False)
    for c in ROW_FIELDS:
        null_field = null_field | F.col(c).isNull()
    return (null_field | ~fails(F.col("semester").isin(1, 2))
            | ~fails(F.col("grade").between(0, 10))
            | ~F.col("student_known") | F.col("credits").isNull())


def term_credit_violation(term_credits: Column) -> Column:
    """round(held term credits + this course) + c > 26; the course counts twice."""
    total = F.coalesce(term_credits, F.lit(0)) + F.col("credits")
    return fails(round_half_away(total) + F.col("c") > MAX_TERM_CREDITS)


def snapshot_rule(held: Column | None = None) -> Column:
    held = F.col("held") if held is None else held
    return first_rule(
        (offering_full(F.col("enrollments"), F.col("capacity")), "capacity"),
        (F.col("term_courses") >= MAX_TERM_COURSES, "term_course_limit"),
        (F.col("tot_credits") + F.col("c") > MAX_TOTAL_CREDITS, "total_credit_limit"),
        (first_year_violation(), "first_year_course"),
        (static_constraint() | held, "constraint"),
        (term_credit_violation(F.col("term_credits")), "term_credit_limit"),
    )


def rule_message(rule: Column) -> Column:
    return (F.when(rule == "capacity", F.lit("course is full"))
            .when(rule == "constraint", F.lit("constraint violation"))
            .when(rule.isNotNull(), F.lit("invalid")))


# ---- snapshot checks ---------------------------------------------------------

def capacity_check(t: Tables, req: DataFrame) -> DataFrame:
    return (enrollment_inserts(req).join(stored_offers(t), OFFER_KEY, "left")
            .select("request_seq", offering_full(F.col("enrollments"), F.col("capacity")).alias("violated")))


def term_course_limit_check(t: Tables, req: DataFrame) -> DataFrame:
    held = term_holdings(t).select("student_id", "session", "semester",
                                   F.col("term_courses").alias("held"))
    return (enrollment_inserts(req).join(held, ["student_id", "session", "semester"], "left")
            .select("request_seq", F.coalesce("held", F.lit(0).cast("bigint")).alias("held"))
            .withColumn("violated", F.col("held") >= MAX_TERM_COURSES))


def total_credit_limit_check(t: Tables, req: DataFrame) -> DataFrame:
    students = t.student.select("student_id", "tot_credits").dropDuplicates(["student_id"])
    return (enrollment_inserts(req).join(students, "student_id", "left")
            .join(course_lookup(t), "course_id", "left")
            .select("request_seq",
                    fails(F.col("tot_credits") + F.col("c") > MAX_TOTAL_CREDITS).alias("violated")))


def first_year_course_check(t: Tables, req: DataFrame) -> DataFrame:
    return (enrollment_inserts(req).join(course_lookup(t), "course_id", "left")
            .select("request_seq", first_year_violation().alias("violated")))


def term_credit_limit_check(t: Tables, req: DataFrame) -> DataFrame:
    return (enrollment_inserts(req).join(course_lookup(t), "course_id", "left")
            .join(term_holdings(t), ["student_id", "session", "semester"], "left")
            .select("request_seq", term_credit_violation(F.col("term_credits")).alias("violated")))


def enrollment_rule_flags(t: Tables, req: DataFrame) -> DataFrame:
    """First rule each insert request would break if it were the only request."""
    return with_snapshot_state(t, enrollment_inserts(req)).select(
        "request_seq", snapshot_rule().alias("rule"))


# ---- reference SQL -----------------------------------------------------------

_INSERTS = """ins AS (SELECT DISTINCT request_seq, rtrim(student_id) AS student_id, rtrim(course_id) AS course_id,
  rtrim(session) AS session, semester, grade FROM enrollment_requests WHERE op = 'insert')"""
_COURSES = """crs AS (SELECT rtrim(course_id) AS course_id, credits, CAST(round(credits, 0) AS INTEGER) AS c
  FROM courses)"""
_TERMS = """trm AS (SELECT rtrim(sc.student_id) AS student_id, rtrim(sc.session) AS session, sc.semester,
  count(DISTINCT rtrim(sc.course_id)) AS term_courses, sum(c.credits) AS term_credits
  FROM student_courses sc LEFT JOIN courses c ON rtrim(sc.course_id) = rtrim(c.course_id) GROUP BY 1, 2, 3)"""
_OFFERS = """ofr AS (SELECT rtrim(course_id) AS course_id, rtrim(session) AS session, semester, capacity,
  enrollments FROM course_offers)"""
_FIRST_YEAR = """(coalesce(crs.c = 5 AND TRY_CAST(substr(ins.student_id, 1, 4) AS INTEGER)
        <> TRY_CAST(substr(ins.session, 1, 4) AS INTEGER), false)
   OR coalesce(NOT regexp_full_match(substr(ins.student_id, 1, 4), '[+-]?[0-9]+'), false)
   OR coalesce(NOT regexp_full_match(substr(ins.session, 1, 4), '[+-]?[0-9]+'), false))"""
_TERM_CREDIT = "coalesce(round(coalesce(trm.term_credits, 0) + crs.credits, 0) + crs.c > 26, false)"

CAPACITY_CHECK_SQL = f"""
WITH {_INSERTS}, {_OFFERS}
SELECT ins.request_seq, coalesce(ofr.enrollments >= ofr.capacity, false) AS violated
FROM ins LEFT JOIN ofr USING (course_id, session, semester)
"""

TERM_COURSE_LIMIT_CHECK_SQL = f"""
WITH {_INSERTS}, {_TERMS}
SELECT ins.request_seq, CAST(coalesce(trm.term_courses, 0) AS BIGINT) AS held,
       coalesce(trm.term_courses, 0) >= 5 AS violated
FROM ins LEFT JOIN trm USING (student_id, session, semester)
"""

TOTAL_CREDIT_LIMIT_CHECK_SQL = f"""
WITH {_INSERTS}, {_COURSES}
SELECT ins.request_seq, coalesce(s.tot_credits + crs.c > 60, false) AS violated
FROM ins LEFT JOIN student s ON rtrim(s.student_id) = ins.student_id
LEFT JOIN crs USING (course_id)
"""

FIRST_YEAR_COURSE_CHECK_SQL = f"""
WITH {_INSERTS}, {_COURSES}
SELECT ins.request_seq, {_FIRST_YEAR} AS violated
FROM ins LEFT JOIN crs USING (course_id)
"""

TERM_CREDIT_LIMIT_CHECK_SQL = f"""
WITH {_INSERTS}, {_COURSES}, {_TERMS}
SELECT ins.request_seq, {_TERM_CREDIT} AS violated
FROM ins LEFT JOIN crs USING (course_id) LEFT JOIN trm USING (student_id, session, semester)
"""

ENROLLMENT_RULE_FLAGS_SQL = f"""
WITH {_INSERTS}, {_COURSES}, {_TERMS}, {_OFFERS},
held AS (SELECT DISTINCT rtrim(student_id) AS student_id, rtrim(course_id) AS course_id FROM student_courses),
stu AS (SELECT rtrim(student_id) AS student_id, tot_credits FROM student)
SELECT ins.request_seq, CASE
  WHEN coalesce(ofr.enrollments >= ofr.capacity, false) THEN 'capacity'
  WHEN coalesce(trm.term_courses, 0) >= 5 THEN 'term_course_limit'
  WHEN coalesce(stu.tot_credits + crs.c > 60, false) THEN 'total_credit_limit'
  WHEN {_FIRST_YEAR} THEN 'first_year_course'
  WHEN ins.student_id IS NULL OR ins.course_id IS NULL OR ins.session IS NULL OR ins.semester IS NULL
    OR ins.grade IS NULL OR NOT coalesce(ins.semester IN (1, 2), false)
    OR NOT coalesce(ins.grade BETWEEN 0 AND 10, false) OR stu.student_id IS NULL OR crs.course_id IS NULL
    OR held.course_id IS NOT NULL THEN 'constraint'
  WHEN {_TERM_CREDIT} THEN 'term_credit_limit' END AS rule
FROM ins LEFT JOIN ofr USING (course_id, session, semester) LEFT JOIN crs USING (course_id)
LEFT JOIN stu USING (student_id) LEFT JOIN trm USING (student_id, session, semester)
LEFT JOIN held USING (student_id, course_id)
"""


def offering_demand(t: Tables, req: DataFrame) -> DataFrame:
    """Requested seats per offering against its capacity.

    Demand is aggregated per offering first (a partial aggregate per task, so the
    hot introductory course is no heavier than any other key), then joined to the
    stored counters.
    """
    ins = enrollment_inserts(req).filter(
        F.col("course_id").isNotNull() & F.col("session").isNotNull() & F.col("semester").isNotNull())
    demand = ins.groupBy(*OFFER_KEY).agg(F.count(F.lit(1)).alias("requests"),
                                        F.count_distinct("student_id").alias("distinct_students"))
    return (demand.join(stored_offers(t), OFFER_KEY, "left")
            .select(*OFFER_KEY, "requests", "distinct_students", "capacity", "enrollments",
                    fails(F.col("enrollments") + F.col("distinct_students") > F.col("capacity"))
                    .alias("oversubscribed")))


OFFERING_DEMAND_SQL = f"""
WITH {_INSERTS}, {_OFFERS},
d AS (SELECT course_id, session, semester, count(*) AS requests, count(DISTINCT student_id) AS distinct_students
      FROM ins WHERE course_id IS NOT NULL AND session IS NOT NULL AND semester IS NOT NULL GROUP BY 1, 2, 3)
SELECT d.course_id, d.session, d.semester, CAST(d.requests AS BIGINT) AS requests,
       CAST(d.distinct_students AS BIGINT) AS distinct_students, ofr.capacity, ofr.enrollments,
       coalesce(ofr.enrollments + d.distinct_students > ofr.capacity, false) AS oversubscribed
FROM d LEFT JOIN ofr USING (course_id, session, semester)
"""
