"""Jobs that judge a request feed in order and write the next snapshot.

Each job reads the snapshot and one feed from ``data_dir``, resolves the feed in
request_seq order, writes the changed tables and the verdicts under ``out_dir``
(a fresh folder when not given) and returns the verdicts read back from there,
so the returned frame is cheap to read however long the resolution took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import departments as dp
from registrar.operators import enrollments as en
from registrar.operators import lineage
from registrar.operators import offerings as of
from registrar.operators import students as so
from registrar.operators.ordered import reliable_checkpoint
from registrar.sources import load_tables, read_requests, write_tables
from registrar.sources.tables import output_dir, table_path


def _finish(spark: SparkSession, out: str, tables: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    write_tables(tables, out)
    verdicts.write.mode("overwrite").parquet(table_path(out, "verdicts"))
    return spark.read.parquet(table_path(out, "verdicts"))


def admit_enrollments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered enrollment admission; writes student_courses, course_offers, student."""
    out = out_dir or output_dir(spark, "admit_enrollments")
    t = load_tables(spark, data_dir)
    new, verdicts, _ = en.admit_enrollments(spark, t, read_requests(spark, data_dir, "enrollment_requests"))
    return _finish(spark, out, {"student_courses": new.student_courses, "course_offers": new.course_offers,
                                "student": new.student}, verdicts)


def enrollment_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected enrollment requests per term and rule."""
    return en.enrollment_verdict_summary(spark, load_tables(spark, data_dir), read_requests(spark, data_dir, "enrollment_requests"))


def term_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose fate hangs on how the term credit limit counts the requested course."""
    return en.term_cap_impact(spark, load_tables(spark, data_dir), read_requests(spark, data_dir, "enrollment_requests"))


def update_enrollments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or output_dir(spark, "update_enrollments")
    t = load_tables(spark, data_dir)
    new, verdicts, _ = en.update_enrollments(spark, t, read_requests(spark, data_dir, "enrollment_requests"))
    return _finish(spark, out, {"student_courses": new.student_courses, "student": new.student}, verdicts)


def drop_enrollments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or output_dir(spark, "drop_enrollments")
    t = load_tables(spark, data_dir)
    new, verdicts, _ = en.drop_enrollments(spark, t, read_requests(spark, data_dir, "enrollment_requests"))
    return _finish(spark, out, {"student_courses": new.student_courses, "student": new.student}, verdicts)


def _run(spark, data_dir, out_dir, label, feed, operator, written):
    out = out_dir or output_dir(spark, label)
    t = load_tables(spark, data_dir)
    result = operator(spark, t, read_requests(spark, data_dir, feed))
    new, verdicts = result[0], result[1]
    return _finish(spark, out, {name: getattr(new, name) for name in written}, verdicts)


def admit_students(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered admissions; writes student and valid_entry."""
    return _run(spark, data_dir, out_dir, "admit_students", "student_requests", so.admit_students,
                ("student", "valid_entry"))


def cohort_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each open cohort is filled after the admission feed."""
    t, req = load_tables(spark, data_dir), read_requests(spark, data_dir, "student_requests")
    return so.cohort_fill(t, req, so.admit_students(spark, t, req)[1])


def update_students(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run(spark, data_dir, out_dir, "update_students", "student_requests", so.update_students,
                ("student",))


def transfer_students(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Department transfers; writes student, student_courses, student_dept_change, valid_entry."""
    return _run(spark, data_dir, out_dir, "transfer_students", "student_requests", so.transfer_students,
                ("student", "student_courses", "student_dept_change", "valid_entry"))


def admit_offerings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run(spark, data_dir, out_dir, "admit_offerings", "offering_requests", of.admit_offerings,
                ("course_offers",))


def cancel_offerings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cancellations; writes course_offers, student_courses and refunded student balances."""
    return _run(spark, data_dir, out_dir, "cancel_offerings", "offering_requests", of.cancel_offerings,
                ("course_offers", "student_courses", "student"))


def rename_departments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Renames and code changes; writes all nine tables with carried codes."""
    return _run(spark, data_dir, out_dir, "rename_departments", "department_requests", dp.rename_departments,
                [name for name, _ in load_tables(spark, data_dir).items()])


def delete_departments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run(spark, data_dir, out_dir, "delete_departments", "department_requests", dp.delete_departments,
                dp.DELETE_CHANGES)


def offering_credit_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return of.offering_credit_refunds(load_tables(spark, data_dir), read_requests(spark, data_dir, "offering_requests"))


def student_id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.student_id_lineage(spark, load_tables(spark, data_dir))


def apply_change_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every feed against the snapshot and write the next snapshot with all verdicts.

    Feeds run in phases, each resolved exactly in request_seq order and seeing the
    tables left by the phases before it: students (admissions, updates, transfers),
    offerings (new, cancelled), enrollments (inserts, updates, drops), then
    departments (renames, deletions). Returns (feed, request_seq, accepted, rule,
    message) for every judged request.
    """
    out = out_dir or output_dir(spark, "apply_change_requests")
    t = load_tables(spark, data_dir)
    feeds = {name: read_requests(spark, data_dir, name) for name in
             ("student_requests", "offering_requests", "enrollment_requests", "department_requests")}
    phases = [
        ("student_requests", so.admit_students), ("student_requests", so.update_students),
        ("student_requests", so.transfer_students), ("offering_requests", of.admit_offerings),
        ("offering_requests", of.cancel_offerings), ("enrollment_requests", en.admit_enrollments),
        ("enrollment_requests", en.update_enrollments), ("enrollment_requests", en.drop_enrollments),
        ("department_requests", dp.rename_departments), ("department_requests", dp.delete_departments),
    ]
    verdicts = []
    for feed, operator in phases:
        new, v = operator(spark, t, feeds[feed])[:2]
        t = type(t)(**{k: df if df is getattr(t, k) else reliable_checkpoint(spark, df) for k, df in new.items()})
        cols = v.columns
        verdicts.append(v.select(
            F.lit(feed).alias("feed"), F.lit(operator.__name__).alias("operation"), "request_seq", "accepted",
            (F.col("rule") if "rule" in cols else F.lit(None).cast("string")).alias("rule"),
            (F.col("message") if "message" in cols else F.lit(None).cast("string")).alias("message")))
    allv = verdicts[0]
    for v in verdicts[1:]:
        allv = allv.unionByName(v)
    return _finish(spark, out, dict(t.items()), allv)
