"""Jobs over the loaded snapshot: reports and integrity audits.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import cleaning, integrity, reports, timetable
from registrar.sources import SNAPSHOT, load_tables, read_raw, too_long_values, within_length, write_tables
from registrar.sources import text
from registrar.sources.tables import conform, output_dir, table_path


def _t(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir)


def _published(report: DataFrame, name: str) -> DataFrame:
    """The report as a written table that SQL reads by its name."""
    path = table_path(output_dir(report.sparkSession, "reports"), name)
    report.write.parquet(path)
    table = report.sparkSession.read.schema(report.schema).parquet(path)
    table.createOrReplaceTempView(name)
    return table


def course_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade statistics per course and term, written and readable as ``course_eval``."""
    return _published(reports.course_eval(_t(spark, data_dir)), "course_eval")


def course_eval_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.course_eval_approx(_t(spark, data_dir))


def student_semester_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted grade average per student and term, written and readable as ``student_semester_summary``."""
    return _published(reports.student_semester_summary(_t(spark, data_dir)), "student_semester_summary")


def student_cgpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative grade average after each term, over passed courses."""
    return reports.student_cgpa(_t(spark, data_dir))


def student_transcript(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transcripts for printing, written with each student's rows together and in term order."""
    path = table_path(out_dir or output_dir(spark, "student_transcript"), "student_transcript")
    rows = reports.student_transcript(_t(spark, data_dir))
    rows.sortWithinPartitions("student_id", "session", "semester", "course_id").write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def grade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest term's grades and what earlier terms let advisers expect."""
    return reports.grade_forecast(_t(spark, data_dir))


def student_total_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_total_credits(_t(spark, data_dir))


def student_average_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_average_grade(_t(spark, data_dir))


def student_term_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_term_load(_t(spark, data_dir))


def professor_session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.professor_session_load(_t(spark, data_dir))


def professor_session_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.professor_session_overload(_t(spark, data_dir))


def offering_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.offering_fill(_t(spark, data_dir))


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_summary(_t(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.not_null_violations(_t(spark, data_dir))


def primary_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.primary_key_duplicates(_t(spark, data_dir))


def unique_value_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.unique_value_duplicates(_t(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.domain_violations(_t(spark, data_dir))


def course_id_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.course_id_format_violations(_t(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.orphan_references(_t(spark, data_dir))


def department_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.department_references(_t(spark, data_dir))


def enrollments_without_offering(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.enrollments_without_offering(_t(spark, data_dir))


def student_id_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.student_id_format_audit(_t(spark, data_dir))


def offerings_after_resignation(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.offerings_after_resignation(_t(spark, data_dir))


def credit_balance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.credit_balance_drift(_t(spark, data_dir))


def offering_counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.offering_counter_drift(_t(spark, data_dir))


def cohort_serial_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.cohort_serial_drift(_t(spark, data_dir))


def integrity_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All violations of the eight tables, written once as a single violations table."""
    out = out_dir or output_dir(spark, "integrity_audit")
    integrity.integrity_audit(_t(spark, data_dir)).write.mode("overwrite").parquet(
        table_path(out, "violations"))
    return spark.read.parquet(table_path(out, "violations"))


def load_academic_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the eight tables with declared types, drop CHAR padding, write the conformed
    tables without rows holding a too-long value, and return (and write) the quarantine."""
    out = out_dir or output_dir(spark, "load_academic_tables")
    quarantine = []
    for spec in SNAPSHOT:
        raw = read_raw(spark, data_dir, spec.name)
        within_length(conform(raw, spec), spec).write.mode("overwrite").parquet(table_path(out, spec.name))
        quarantine.append(too_long_values(raw, spec))
    q = quarantine[0]
    for part in quarantine[1:]:
        q = q.unionByName(part)
    q.write.mode("overwrite").parquet(table_path(out, "too_long_values"))
    return spark.read.parquet(table_path(out, "too_long_values")).select(
        "table_name", "column_name", F.col("char_length").cast("int"), "row_key")


def import_text_tables(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read ``<text_dir>/<table>.txt`` for all eight tables and write them typed. Lines that don't fit are written
    apart, as ``rejected_lines``, with the first column that fails and the reason; they are returned."""
    out = out_dir or output_dir(spark, "import_text_tables")
    read = {s.name: text.read_lines(spark.read.text(f"{text_dir.rstrip('/')}/{s.name}.txt"), s) for s in SNAPSHOT}
    write_tables({n: df.filter("failure is null").drop("first_value", "failure") for n, df in read.items()}, out)
    rejected = [df.filter("failure is not null").select(F.lit(n).alias("table_name"), "first_value", "failure.*") for n, df in read.items()]
    write_tables({"rejected_lines": reduce(DataFrame.unionByName, rejected)}, out)
    return spark.read.parquet(table_path(out, "rejected_lines"))


def clean_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight tables without the rows that break a rule. Those go, whole and with the rule, to
    ``<out_dir>/removed/<table>.parquet``, and their keys to ``removed_rows.parquet``, which is returned."""
    out = out_dir or output_dir(spark, "clean_snapshot")
    kept, removed = cleaning.clean_snapshot(spark, _t(spark, data_dir))
    write_tables(kept, out)
    write_tables(removed, f"{out}/removed")
    write_tables({"removed_rows": cleaning.removed_rows(removed)}, out)
    return spark.read.parquet(table_path(out, "removed_rows"))


def exam_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """An exam slot for every course of each term, without clashes for any student."""
    return timetable.exam_timetable(spark, _t(spark, data_dir))
