"""Student admission and transfer rules judged against the stored snapshot.

IDs are ``YYYY`` + department + 3-digit serial. Admission checks the cohort named by
the request's department column, the serial of the cohort named inside the ID, and
the email address; transfers check the log, the entry year and the mean grade.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions import (
    EMAIL_SUFFIX,
    decimal_lit,
    email_matches,
    id_dept,
    id_serial_text,
    id_year_text,
    int_text,
    trimmed,
)
from registrar.operators.reports import grade_sums
from registrar.sources import Tables, dedupe_requests

MSG_CHANGED_BEFORE = "Department can be changed only once"
MSG_ENTRY_YEAR = "Entry year must be >= {}"
MSG_LOW_GRADE = "Low Grade"


@dataclass(frozen=True)
class StudentRules:
    """What follows the department in every address, and who may change department: students who entered in
    ``transfer_from`` or later with a mean grade above ``transfer_above``."""

    email_suffix: str = EMAIL_SUFFIX
    transfer_from: int = 2022
    transfer_above: str = "8.5"


STUDENT_COLUMNS = ["student_id", "first_name", "last_name", "address", "contact_number", "email_id",
                   "tot_credits", "dept_id"]


def student_rows(req: DataFrame, op: str) -> DataFrame:
    """Requests of one kind with trimmed strings and the parts of the requested ID. The email
    address of an admission stays as given: it must match the ID exactly."""
    exact = {"tot_credits", "email_id"} if op == "insert" else {"tot_credits"}
    out = dedupe_requests(req, op).select(
        "request_seq", "op", trimmed("old_student_id").alias("old_student_id"),
        *[F.col(c) if c in exact else trimmed(c).alias(c) for c in STUDENT_COLUMNS])
    sid = F.col("student_id")
    return out.withColumns({
        "entry_year": int_text(id_year_text(sid)),
        "id_dept": id_dept(sid),
        "serial": int_text(id_serial_text(sid)),
    })


def student_inserts(req: DataFrame) -> DataFrame:
    return student_rows(req, "insert")


def cohorts(t: Tables) -> DataFrame:
    return t.valid_entry.select("dept_id", "entry_year", "seq_number").dropDuplicates(["dept_id", "entry_year"])


def with_cohorts(t: Tables, ins: DataFrame) -> DataFrame:
    """Adds cohort_open (request dept_id, year) and id_seq (seq_number of the ID's own cohort)."""
    ve = cohorts(t)
    open_ = ve.select(F.col("dept_id").alias("_cd"), F.col("entry_year").alias("_cy"),
                      F.lit(True).alias("cohort_open"))
    own = ve.select(F.col("dept_id").alias("_od"), F.col("entry_year").alias("_oy"),
                    F.col("seq_number").alias("id_seq"))
    return (ins.join(open_, (F.col("dept_id") == F.col("_cd")) & (F.col("entry_year") == F.col("_cy")), "left")
            .join(own, (F.col("id_dept") == F.col("_od")) & (F.col("entry_year") == F.col("_oy")), "left")
            .drop("_cd", "_cy", "_od", "_oy")
            .withColumn("cohort_open", F.coalesce("cohort_open", F.lit(False))))


def parse_failed():
    return F.col("entry_year").isNull() | F.col("serial").isNull()


def serial_mismatch(seq):
    return seq.isNotNull() & (seq != F.col("serial"))


def cohort_open_check(t: Tables, req: DataFrame) -> DataFrame:
    return with_cohorts(t, student_inserts(req)).select(
        "request_seq", (~F.col("cohort_open")).alias("violated"))


def student_serial_check(t: Tables, req: DataFrame) -> DataFrame:
    return with_cohorts(t, student_inserts(req)).select(
        "request_seq", (parse_failed() | F.coalesce(serial_mismatch(F.col("id_seq")), F.lit(False)))
        .alias("violated"))


def student_email_check(req: DataFrame, rules: StudentRules = StudentRules()) -> DataFrame:
    return student_inserts(req).select(
        "request_seq", (~email_matches(F.col("email_id"), F.col("student_id"), rules.email_suffix)).alias("violated"))


# ---- transfers ---------------------------------------------------------------

def transfer_requests(t: Tables, req: DataFrame) -> DataFrame:
    """Update requests of a stored student that change or null the department,
    with the stored row's department alongside."""
    stored = t.student.select(F.col("student_id").alias("old_student_id"),
                              F.col("dept_id").alias("old_dept_id")).dropDuplicates(["old_student_id"])
    return (student_rows(req, "update")
            .join(stored, "old_student_id")
            .filter(~F.col("dept_id").eqNullSafe(F.col("old_dept_id"))
                    | F.col("dept_id").isNull() | F.col("old_dept_id").isNull()))


def logged_ids(t: Tables) -> DataFrame:
    """Every ID named by the transfer log, as old or as new ID."""
    log = t.student_dept_change
    return (log.select(F.col("old_student_id").alias("_id"))
            .unionByName(log.select(F.col("new_student_id").alias("_id"))).distinct()
            .withColumn("changed_before", F.lit(True)))


def transfer_message(changed_before, grade_sum, grade_count, rules: StudentRules = StudentRules()):
    both = F.col("dept_id").isNotNull() & F.col("old_dept_id").isNotNull()
    year = int_text(F.substring("old_student_id", 1, 4))
    low = F.coalesce(grade_sum <= decimal_lit(rules.transfer_above) * grade_count, F.lit(True)) | \
        F.coalesce(grade_count == 0, F.lit(True))
    return (F.when(both & F.coalesce(changed_before, F.lit(False)), F.lit(MSG_CHANGED_BEFORE))
            .when(F.coalesce(year < rules.transfer_from, F.lit(False)), F.lit(MSG_ENTRY_YEAR.format(rules.transfer_from)))
            .when(low, F.lit(MSG_LOW_GRADE)))


def with_transfer_state(t: Tables, tr: DataFrame) -> DataFrame:
    g = grade_sums(t).withColumnRenamed("student_id", "old_student_id")
    return (tr.join(logged_ids(t), F.col("old_student_id") == F.col("_id"), "left").drop("_id")
            .join(g, "old_student_id", "left"))


def transfer_eligibility(t: Tables, req: DataFrame, rules: StudentRules = StudentRules()) -> DataFrame:
    """Whether each department change is allowed against the snapshot alone."""
    s = with_transfer_state(t, transfer_requests(t, req))
    msg = transfer_message(F.col("changed_before"), F.col("grade_sum"), F.col("grade_count"), rules)
    return s.select("request_seq", msg.isNull().alias("eligible"), msg.alias("message"))


# ---- reference SQL -----------------------------------------------------------

_SINS = """ins AS (SELECT DISTINCT request_seq, rtrim(student_id) AS sid, rtrim(dept_id) AS dept_id, email_id,
  CASE WHEN regexp_full_match(substr(rtrim(student_id), 1, 4), '[+-]?[0-9]+')
       THEN TRY_CAST(substr(rtrim(student_id), 1, 4) AS INTEGER) END AS yr,
  CASE WHEN length(rtrim(student_id)) >= 5 THEN substr(rtrim(student_id), 5, 3) END AS id_dept,
  CASE WHEN regexp_full_match(right(rtrim(student_id), 3), '[+-]?[0-9]+')
       THEN TRY_CAST(right(rtrim(student_id), 3) AS INTEGER) END AS serial
  FROM student_requests WHERE op = 'insert')"""

COHORT_OPEN_CHECK_SQL = f"""
WITH {_SINS}
SELECT request_seq, NOT EXISTS (SELECT 1 FROM valid_entry v WHERE rtrim(v.dept_id) = ins.dept_id
                                AND v.entry_year = ins.yr) AS violated FROM ins
"""

STUDENT_SERIAL_CHECK_SQL = f"""
WITH {_SINS}
SELECT request_seq, yr IS NULL OR serial IS NULL OR EXISTS (
  SELECT 1 FROM valid_entry v WHERE rtrim(v.dept_id) = ins.id_dept AND v.entry_year = ins.yr
  AND v.seq_number <> ins.serial) AS violated FROM ins
"""

STUDENT_EMAIL_CHECK_SQL = f"""
WITH {_SINS}
SELECT request_seq, NOT (email_id IS NULL OR coalesce(
  strpos(email_id, '@') > 0
  AND substr(email_id, strpos(email_id, '@') + 1) = substr(sid, 5, 3) || '.example.edu'
  AND substr(email_id, 1, 10) = sid, false)) AS violated FROM ins
"""

TRANSFER_ELIGIBILITY_SQL = """
WITH r AS (SELECT DISTINCT request_seq, rtrim(old_student_id) AS old_id, rtrim(dept_id) AS dept_id
           FROM student_requests WHERE op = 'update'),
s AS (SELECT rtrim(student_id) AS old_id, rtrim(dept_id) AS old_dept FROM student),
g AS (SELECT rtrim(student_id) AS old_id, sum(grade) AS gs, count(grade) AS gc FROM student_courses GROUP BY 1),
l AS (SELECT rtrim(old_student_id) AS old_id FROM student_dept_change
      UNION SELECT rtrim(new_student_id) FROM student_dept_change),
j AS (
  SELECT r.request_seq, CASE
    WHEN r.dept_id IS NOT NULL AND s.old_dept IS NOT NULL AND r.old_id IN (SELECT old_id FROM l)
      THEN 'Department can be changed only once'
    WHEN coalesce(CASE WHEN regexp_full_match(substr(r.old_id, 1, 4), '[+-]?[0-9]+')
                       THEN TRY_CAST(substr(r.old_id, 1, 4) AS INTEGER) END < 2022, false)
      THEN 'Entry year must be >= 2022'
    WHEN g.gc IS NULL OR g.gc = 0 OR g.gs <= 8.5 * g.gc THEN 'Low Grade' END AS message
  FROM r JOIN s USING (old_id) LEFT JOIN g USING (old_id)
  WHERE r.dept_id IS DISTINCT FROM s.old_dept OR r.dept_id IS NULL OR s.old_dept IS NULL)
SELECT request_seq, message IS NULL AS eligible, message FROM j
"""
