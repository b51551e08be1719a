"""Streaming jobs: reports and admissions kept current while a request feed streams in.

Each job reads its feed with ``readStream``, and after every micro-batch re-derives
its tables from the snapshot and the durable change log (see ``runner``). The
returned frame is the latest complete version, equal to the offline job's result
over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import enrollments as en
from registrar.operators import offerings as of
from registrar.operators import reports
from registrar.operators import students as so
from registrar.operators.enrollment_log import apply_enrollment_changes, change_log
from registrar.sources import load_tables
from registrar.sources.tables import table_path
from registrar.streaming.runner import Derived, Written, run_stream


def _matching(df: DataFrame, keys: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``cols`` in which nulls match nulls (null groups are groups too)."""
    k = keys.select(*[F.col(c).alias(f"_t_{c}") for c in cols])
    cond = None
    for c in cols:
        part = F.col(c).eqNullSafe(F.col(f"_t_{c}"))
        cond = part if cond is None else cond & part
    return df.join(k, cond, how)


def _stream_report(spark, data_dir, out_dir, report, name, group, max_files_per_trigger):
    """A report over the changed enrollments, kept current. After a batch without late
    rows only the report groups its changes touch (through their new or old row) are
    recomputed; the rest of the previous version is kept."""
    t = load_tables(spark, data_dir)

    def derive(spark: SparkSession, log: DataFrame) -> Derived:
        rows = apply_enrollment_changes(spark, t.student_courses, log)
        return {"student_courses": rows, name: lambda written: report(t.with_(student_courses=written("student_courses")))}

    def advance(spark: SparkSession, new: DataFrame, previous: str) -> Derived:
        rows = apply_enrollment_changes(spark, spark.read.parquet(table_path(previous, "student_courses")), new)
        changes = change_log(new)
        touched = (changes.select(*[F.col("new").getField(c).alias(c) for c in group])
                   .unionByName(changes.filter("old is not null")
                                .select(*[F.col("old").getField(c).alias(c) for c in group]))
                   .distinct())
        kept = _matching(spark.read.parquet(table_path(previous, name)), touched, group, "left_anti")

        def renewed(written: Written) -> DataFrame:
            current = _matching(written("student_courses"), touched, group, "left_semi")
            return kept.unionByName(_matching(report(t.with_(student_courses=current)), touched, group, "left_semi"))

        return {"student_courses": rows, name: renewed}

    version = run_stream(spark, data_dir, "enrollment_requests", derive, name, out_dir, max_files_per_trigger,
                         advance=advance)
    return spark.read.parquet(table_path(version, name))


def stream_course_eval(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Course grade statistics kept current under a stream of enrollment changes."""
    return _stream_report(spark, data_dir, out_dir, reports.course_eval, "course_eval",
                          ["course_id", "session", "semester"], max_files_per_trigger)


def stream_semester_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-term weighted grade average kept current under a stream of enrollment changes."""
    return _stream_report(spark, data_dir, out_dir, reports.student_semester_summary, "student_semester_summary",
                          ["student_id", "session", "semester"], max_files_per_trigger)


def stream_student_credit_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Each student's recomputed credit total kept current under a stream of changes."""
    return _stream_report(spark, data_dir, out_dir, reports.student_total_credits, "student_total_credits",
                          ["student_id"], max_files_per_trigger)


def _stream_admission(spark, data_dir, out_dir, feed, operator, written, label, max_files_per_trigger):
    t = load_tables(spark, data_dir)

    def judge(spark: SparkSession, tables, requests: DataFrame, earlier: DataFrame | None) -> dict[str, DataFrame]:
        new, verdicts = operator(spark, tables, requests)[:2]
        out = {name: getattr(new, name) for name in written}
        out["verdicts"] = verdicts if earlier is None else earlier.unionByName(verdicts)
        return out

    def derive(spark: SparkSession, log: DataFrame) -> dict[str, DataFrame]:
        return judge(spark, t, log, None)

    def advance(spark: SparkSession, new: DataFrame, previous: str) -> dict[str, DataFrame]:
        current = t.with_(**{name: spark.read.parquet(table_path(previous, name)) for name in written})
        return judge(spark, current, new, spark.read.parquet(table_path(previous, "verdicts")))

    version = run_stream(spark, data_dir, feed, derive, label, out_dir, max_files_per_trigger, advance=advance)
    return spark.read.parquet(table_path(version, "verdicts"))


def stream_admit_enrollments(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Ordered enrollment admission over a stream, seats and balances carried forward."""
    return _stream_admission(spark, data_dir, out_dir, "enrollment_requests", en.admit_enrollments,
                             ("student_courses", "course_offers", "student"), "stream_admit_enrollments",
                             max_files_per_trigger)


def stream_admit_offerings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ordered offering admission over a stream, professor loads carried forward."""
    return _stream_admission(spark, data_dir, out_dir, "offering_requests", of.admit_offerings,
                             ("course_offers",), "stream_admit_offerings", max_files_per_trigger)


def stream_admit_students(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ordered student admission over a stream, cohort serials carried forward."""
    return _stream_admission(spark, data_dir, out_dir, "student_requests", so.admit_students,
                             ("student", "valid_entry"), "stream_admit_students", max_files_per_trigger)
