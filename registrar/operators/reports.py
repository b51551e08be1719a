"""Reports over the snapshot: grade statistics, weighted averages, credit totals, loads.

Every report is one declarative plan: a partial aggregate on each input, one
shuffle on the grouping key and a final aggregate. Dimension joins (``courses``)
are left to the optimizer, which broadcasts them when their measured size is
under the threshold and falls back to a shuffle join otherwise.

Each ``*_SQL`` constant states the same report for DuckDB over the stored tables
(trailing blanks trimmed explicitly); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions import decimal_lit, mean_double, round_half_away
from registrar.sources import Tables


def known_credits(t: Tables) -> DataFrame:
    """(course_id, credits) of existing courses, one row per course."""
    return t.courses.select("course_id", "credits").dropDuplicates(["course_id"])


# ---- course_eval -------------------------------------------------------------

def course_eval(t: Tables) -> DataFrame:
    """Grade statistics per course and term; failing and out-of-range grades count."""
    return (t.student_courses.groupBy("course_id", "session", "semester")
            .agg(F.count_distinct("student_id").alias("number_of_students"),
                 mean_double("grade").alias("average_grade"),
                 F.max("grade").alias("max_grade"),
                 F.min("grade").alias("min_grade")))


COURSE_EVAL_SQL = """
SELECT rtrim(course_id) AS course_id, rtrim(session) AS session, semester,
       CAST(count(DISTINCT rtrim(student_id)) AS BIGINT) AS number_of_students,
       CAST(sum(grade) AS DOUBLE) / CAST(count(grade) AS DOUBLE) AS average_grade,
       max(grade) AS max_grade, min(grade) AS min_grade
FROM student_courses GROUP BY 1, 2, 3
"""


def course_eval_approx(t: Tables, size: int = 14) -> DataFrame:
    """Approximate distinct students per course and term, for dashboards.

    Each group's sketch starts as a short list, which is exact, and grows to at most 2^``size`` bytes, with
    a standard error of 0.7 % at 14. Sketches are built per partition and merged, so a common course
    costs no more shuffle than any other.
    """
    students = F.hll_sketch_estimate(F.hll_sketch_agg("student_id", size))
    return t.student_courses.groupBy("course_id", "session", "semester").agg(students.cast("double").alias("approx_students"))


# ---- student_semester_summary ------------------------------------------------

def passed_with_credits(t: Tables, pass_grade: str = "5") -> DataFrame:
    return (t.student_courses.filter(F.col("grade") >= decimal_lit(pass_grade))
            .join(known_credits(t), "course_id"))


def student_semester_summary(t: Tables, pass_grade: str = "5") -> DataFrame:
    """Credit-weighted grade average (sgpa) and passed credits per student and term."""
    return (passed_with_credits(t, pass_grade)
            .groupBy("student_id", "session", "semester")
            .agg(F.sum(F.col("grade") * F.col("credits")).alias("_w"),
                 F.sum("credits").alias("credits"))
            .select("student_id", "session", "semester",
                    F.when(F.col("credits") != 0,
                           F.col("_w").cast("double") / F.col("credits").cast("double"))
                    .alias("sgpa"),
                    "credits"))


STUDENT_SEMESTER_SUMMARY_SQL = """
SELECT rtrim(sc.student_id) AS student_id, rtrim(sc.session) AS session, sc.semester,
       CASE WHEN sum(c.credits) <> 0
            THEN CAST(sum(sc.grade * c.credits) AS DOUBLE) / CAST(sum(c.credits) AS DOUBLE) END AS sgpa,
       CAST(sum(c.credits) AS DECIMAL(16,2)) AS credits
FROM student_courses sc JOIN courses c ON rtrim(sc.course_id) = rtrim(c.course_id)
WHERE sc.grade >= 5
GROUP BY 1, 2, 3
"""


# ---- student_total_credits ---------------------------------------------------

def enrollment_credit_sums(t: Tables) -> DataFrame:
    """(student_id, credit_sum): exact credits over enrollments of existing courses."""
    return (t.student_courses.join(known_credits(t), "course_id")
            .groupBy("student_id").agg(F.sum("credits").alias("credit_sum")))


def student_total_credits(t: Tables) -> DataFrame:
    """Credit total recomputed from all enrollments, failed ones included, rounded once."""
    return (t.student.select("student_id")
            .join(enrollment_credit_sums(t), "student_id", "left")
            .select("student_id",
                    F.coalesce(round_half_away("credit_sum"), F.lit(0)).alias("tot_credits")))


STUDENT_TOTAL_CREDITS_SQL = """
SELECT rtrim(s.student_id) AS student_id,
       CAST(coalesce(round(x.total, 0), 0) AS INTEGER) AS tot_credits
FROM student s LEFT JOIN (
  SELECT rtrim(sc.student_id) AS sid, sum(c.credits) AS total
  FROM student_courses sc JOIN courses c ON rtrim(sc.course_id) = rtrim(c.course_id)
  GROUP BY 1) x ON rtrim(s.student_id) = x.sid
"""


# ---- student_average_grade ---------------------------------------------------

def grade_sums(t: Tables) -> DataFrame:
    """(student_id, grade_sum, grade_count) over all enrollments, no course lookup."""
    return (t.student_courses.groupBy("student_id")
            .agg(F.sum("grade").alias("grade_sum"), F.count("grade").alias("grade_count")))


def student_average_grade(t: Tables, threshold: str = "8.5") -> DataFrame:
    """Unweighted mean grade; eligible_grade tests mean > threshold exactly, in decimal."""
    g = grade_sums(t)
    return (t.student.select("student_id").join(g, "student_id", "left")
            .select("student_id",
                    F.try_divide(F.col("grade_sum").cast("double"),
                                 F.col("grade_count").cast("double")).alias("avg_grade"),
                    F.coalesce(F.col("grade_sum") > decimal_lit(threshold) * F.col("grade_count"),
                               F.lit(False)).alias("eligible_grade")))


STUDENT_AVERAGE_GRADE_SQL = """
SELECT rtrim(s.student_id) AS student_id,
       CAST(g.gs AS DOUBLE) / CAST(g.gc AS DOUBLE) AS avg_grade,
       coalesce(g.gs > 8.5 * g.gc, false) AS eligible_grade
FROM student s LEFT JOIN (
  SELECT rtrim(student_id) AS sid, sum(grade) AS gs, count(grade) AS gc
  FROM student_courses GROUP BY 1) g ON rtrim(s.student_id) = g.sid
"""


# ---- student_term_load -------------------------------------------------------

def student_term_load(t: Tables) -> DataFrame:
    """Distinct courses and attempted credits (existing courses) per student and term."""
    return (t.student_courses.join(known_credits(t), "course_id", "left")
            .groupBy("student_id", "session", "semester")
            .agg(F.count_distinct("course_id").alias("course_count"),
                 F.sum("credits").alias("credits")))


STUDENT_TERM_LOAD_SQL = """
SELECT rtrim(sc.student_id) AS student_id, rtrim(sc.session) AS session, sc.semester,
       CAST(count(DISTINCT rtrim(sc.course_id)) AS BIGINT) AS course_count,
       CAST(sum(c.credits) AS DECIMAL(16,2)) AS credits
FROM student_courses sc LEFT JOIN courses c ON rtrim(sc.course_id) = rtrim(c.course_id)
GROUP BY 1, 2, 3
"""


# ---- professor_session_load --------------------------------------------------

def professor_session_load(t: Tables) -> DataFrame:
    """Offerings per professor and session, both semesters together."""
    return t.course_offers.groupBy("professor_id", "session").agg(F.count(F.lit(1)).alias("offerings"))


PROFESSOR_SESSION_LOAD_SQL = """
SELECT rtrim(professor_id) AS professor_id, rtrim(session) AS session,
       CAST(count(*) AS BIGINT) AS offerings
FROM course_offers GROUP BY 1, 2
"""


def professor_session_overload(t: Tables, limit: int = 4) -> DataFrame:
    """Professor and session pairs in the schedule above the per-session limit."""
    return professor_session_load(t).filter(F.col("offerings") > limit)


PROFESSOR_SESSION_OVERLOAD_SQL = """
SELECT rtrim(professor_id) AS professor_id, rtrim(session) AS session,
       CAST(count(*) AS BIGINT) AS offerings
FROM course_offers GROUP BY 1, 2 HAVING count(*) > 4
"""


# ---- offering_fill -----------------------------------------------------------

def offering_fill(t: Tables) -> DataFrame:
    """Seats left and the full flag as admission reads it, from stored counters."""
    o = t.course_offers
    return o.select("course_id", "session", "semester", "capacity", "enrollments",
                    (F.col("capacity") - F.col("enrollments")).alias("seats_left"),
                    F.coalesce(F.col("enrollments") >= F.col("capacity"), F.lit(False))
                    .alias("is_full"))


OFFERING_FILL_SQL = """
SELECT rtrim(course_id) AS course_id, rtrim(session) AS session, semester, capacity, enrollments,
       capacity - enrollments AS seats_left, coalesce(enrollments >= capacity, false) AS is_full
FROM course_offers
"""


# ---- department_summary ------------------------------------------------------

def department_summary(t: Tables) -> DataFrame:
    """Per department: students, professors, offerings and enrollments of its courses
    (by course-ID prefix), and their mean grade.

    Each child table is pre-aggregated by department before the join, so a hot
    department costs one partial-aggregate row per task, not one row per child.
    """
    depts = t.department.groupBy("dept_id").agg(F.min("dept_name").alias("dept_name"))
    students = t.student.groupBy("dept_id").agg(F.count(F.lit(1)).alias("students"))
    profs = t.professor.groupBy("dept_id").agg(F.count(F.lit(1)).alias("professors"))
    offers = (t.course_offers.groupBy(F.substring("course_id", 1, 3).alias("dept_id"))
              .agg(F.count(F.lit(1)).alias("offerings")))
    enrolls = (t.student_courses.groupBy(F.substring("course_id", 1, 3).alias("dept_id"))
               .agg(F.count(F.lit(1)).alias("enrollments"),
                    F.sum("grade").alias("_gs"), F.count("grade").alias("_gc")))
    out = depts
    for part in (students, profs, offers, enrolls):
        out = out.join(part, "dept_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "dept_id", "dept_name",
        F.coalesce("students", zero).alias("students"),
        F.coalesce("professors", zero).alias("professors"),
        F.coalesce("offerings", zero).alias("offerings"),
        F.coalesce("enrollments", zero).alias("enrollments"),
        F.try_divide(F.col("_gs").cast("double"), F.col("_gc").cast("double")).alias("mean_grade"))


DEPARTMENT_SUMMARY_SQL = """
WITH d AS (SELECT rtrim(dept_id) AS dept_id, min(dept_name) AS dept_name FROM department GROUP BY 1),
s AS (SELECT rtrim(dept_id) AS dept_id, count(*) AS n FROM student GROUP BY 1),
p AS (SELECT rtrim(dept_id) AS dept_id, count(*) AS n FROM professor GROUP BY 1),
o AS (SELECT substr(rtrim(course_id), 1, 3) AS dept_id, count(*) AS n FROM course_offers GROUP BY 1),
e AS (SELECT substr(rtrim(course_id), 1, 3) AS dept_id, count(*) AS n, sum(grade) AS gs,
             count(grade) AS gc FROM student_courses GROUP BY 1)
SELECT d.dept_id, d.dept_name,
       CAST(coalesce(s.n, 0) AS BIGINT) AS students, CAST(coalesce(p.n, 0) AS BIGINT) AS professors,
       CAST(coalesce(o.n, 0) AS BIGINT) AS offerings, CAST(coalesce(e.n, 0) AS BIGINT) AS enrollments,
       CAST(e.gs AS DOUBLE) / CAST(e.gc AS DOUBLE) AS mean_grade
FROM d LEFT JOIN s USING (dept_id) LEFT JOIN p USING (dept_id) LEFT JOIN o USING (dept_id)
LEFT JOIN e USING (dept_id)
"""


# ---- student_cgpa ------------------------------------------------------------

def student_cgpa(t: Tables, pass_grade: str = "5") -> DataFrame:
    """Cumulative credit-weighted grade average after each term, over passed courses.

    Terms are ordered by session then semester. The term sums are one aggregate; the
    running sums are a window per student, whose size is the student's number of
    terms, so no task holds more than one student's terms per key.
    """
    terms = (passed_with_credits(t, pass_grade).groupBy("student_id", "session", "semester")
             .agg(F.sum(F.col("grade") * F.col("credits")).alias("_w"), F.sum("credits").alias("term_credits")))
    w = (Window.partitionBy("student_id").orderBy("session", "semester")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (terms.withColumn("_cw", F.sum("_w").over(w))
            .withColumn("cumulative_credits", F.sum("term_credits").over(w))
            .select("student_id", "session", "semester",
                    F.when(F.col("term_credits") != 0, F.col("_w").cast("double") / F.col("term_credits").cast("double"))
                    .alias("sgpa"),
                    "term_credits", "cumulative_credits",
                    F.when(F.col("cumulative_credits") != 0,
                           F.col("_cw").cast("double") / F.col("cumulative_credits").cast("double")).alias("cgpa")))


STUDENT_CGPA_SQL = """
WITH terms AS (
  SELECT rtrim(sc.student_id) AS student_id, rtrim(sc.session) AS session, sc.semester,
         sum(sc.grade * c.credits) AS w, sum(c.credits) AS term_credits
  FROM student_courses sc JOIN courses c ON rtrim(sc.course_id) = rtrim(c.course_id)
  WHERE sc.grade >= 5 GROUP BY 1, 2, 3),
run AS (
  SELECT *, sum(w) OVER (PARTITION BY student_id ORDER BY session, semester
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
            sum(term_credits) OVER (PARTITION BY student_id ORDER BY session, semester
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cc
  FROM terms)
SELECT student_id, session, semester,
       CASE WHEN term_credits <> 0 THEN CAST(w AS DOUBLE) / CAST(term_credits AS DOUBLE) END AS sgpa,
       CAST(term_credits AS DECIMAL(16,2)) AS term_credits, CAST(cc AS DECIMAL(26,2)) AS cumulative_credits,
       CASE WHEN cc <> 0 THEN CAST(cw AS DOUBLE) / CAST(cc AS DOUBLE) END AS cgpa
FROM run
"""


# ---- student_transcript ------------------------------------------------------

def student_transcript(t: Tables, pass_grade: str = "5") -> DataFrame:
    """Every graded course with its credits, the term's grade average over passed courses and the
    credits earned up to that term. Both windows share one shuffle and one sort by student."""
    courses = t.courses.select("course_id", "course_name", "credits").dropDuplicates(["course_id"])
    so_far = Window.partitionBy("student_id").orderBy("session", "semester")
    term = Window.partitionBy("student_id", "session", "semester")
    earned = F.when(F.col("passed"), F.col("credits"))
    return (t.student_courses.join(courses, "course_id", "left")
            .withColumn("passed", F.col("grade") >= decimal_lit(pass_grade))
            .withColumn("cum_credits", F.coalesce(F.sum(earned).over(so_far), F.lit(0)).cast("decimal(16,2)"))
            .withColumn("_credits", F.sum(earned).over(term))
            .withColumn("_points", F.sum(F.col("grade") * earned).over(term))
            .select("student_id", "session", "semester", "course_id", "course_name", "credits", "grade", "passed",
                    F.when(F.col("_credits") != 0, F.col("_points").cast("double") / F.col("_credits").cast("double"))
                    .alias("sgpa"), "cum_credits"))


STUDENT_TRANSCRIPT_SQL = """
WITH graded AS (
  SELECT rtrim(sc.student_id) AS student_id, rtrim(sc.session) AS session, sc.semester,
         rtrim(sc.course_id) AS course_id, rtrim(c.course_name) AS course_name, c.credits, sc.grade,
         sc.grade >= 5 AS passed, CASE WHEN sc.grade >= 5 THEN c.credits END AS earned
  FROM student_courses sc LEFT JOIN courses c ON rtrim(sc.course_id) = rtrim(c.course_id))
SELECT student_id, session, semester, course_id, course_name, credits, grade, passed,
       CASE WHEN sum(earned) OVER term <> 0
            THEN CAST(sum(grade * earned) OVER term AS DOUBLE) / CAST(sum(earned) OVER term AS DOUBLE) END AS sgpa,
       CAST(coalesce(sum(earned) OVER so_far, 0) AS DECIMAL(16,2)) AS cum_credits
FROM graded
WINDOW term AS (PARTITION BY student_id, session, semester),
       so_far AS (PARTITION BY student_id ORDER BY session NULLS FIRST, semester NULLS FIRST)
"""


# ---- grade_forecast ----------------------------------------------------------

def grade_forecast(t: Tables, student_weight: float = 4.0, course_weight: float = 30.0) -> DataFrame:
    """Grades of the latest term beside what earlier terms let one expect: the student's mean,
    drawn towards the mean of all by ``student_weight`` further grades, plus how the course's
    grades differ from the mean of all, drawn towards no difference in the same way.

    Only the latest term and the mean of all earlier grades reach the driver.
    """
    graded = t.student_courses.filter(F.col("semester").isin(1, 2) & F.col("grade").between(0, 10))
    term = F.struct("session", "semester")
    latest = graded.agg(F.max(term).alias("t")).first()["t"]
    if latest is None:
        return graded.select("student_id", "course_id", "grade", F.lit(None).cast("double").alias("forecast"))
    is_latest = (F.col("session").eqNullSafe(F.lit(latest["session"]))) & (F.col("semester") == latest["semester"])
    earlier = graded.filter(~is_latest)
    usual = earlier.agg(F.avg(F.col("grade").cast("double")).alias("m")).first()["m"]
    usual = F.lit(usual).cast("double")

    def apart(key: str, weight: float, name: str) -> DataFrame:
        """How far the grades of each ``key`` lie from the mean of all, drawn towards none."""
        return earlier.groupBy(key).agg(
            ((F.sum(F.col("grade").cast("double")) - F.count("grade") * usual) / (F.count("grade") + weight)).alias(name))

    none = F.lit(0.0)
    forecast = usual + F.coalesce("by_student", none) + F.coalesce("by_course", none)
    return (graded.filter(is_latest).join(apart("student_id", student_weight, "by_student"), "student_id", "left")
            .join(apart("course_id", course_weight, "by_course"), "course_id", "left")
            .select("student_id", "course_id", "grade",
                    F.when(usual.isNotNull(), F.least(F.lit(10.0), F.greatest(none, forecast))).alias("forecast")))
