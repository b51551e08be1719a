"""Jobs over the request feeds: replay removal, quarantines, parsing and the rule
checks that judge each request on its own against the stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import enrollment_checks as ec
from registrar.operators import offering_checks as oc
from registrar.operators import requests as rq
from registrar.operators import student_checks as sc
from registrar.sources import load_tables, read_requests
from registrar.sources.tables import output_dir, table_path


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_requests(spark, data_dir, name)


def dedupe_enrollment_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse replays of the enrollment feed and write the deduplicated feed."""
    out = out_dir or output_dir(spark, "dedupe_enrollment_requests")
    rq.dedupe_enrollment_requests(_feed(spark, data_dir, "enrollment_requests")).write.mode(
        "overwrite").parquet(table_path(out, "enrollment_requests"))
    return spark.read.parquet(table_path(out, "enrollment_requests"))


def _quarantine(spark, data_dir, out_dir, feed, fn, label):
    out = out_dir or output_dir(spark, label)
    bad, good = fn(_feed(spark, data_dir, feed))
    bad.write.mode("overwrite").parquet(table_path(out, "quarantine"))
    good.write.mode("overwrite").parquet(table_path(out, feed))
    return spark.read.parquet(table_path(out, "quarantine"))


def quarantine_malformed_enrollment_requests(spark: SparkSession, data_dir: str,
                                             out_dir: str | None = None) -> DataFrame:
    """Write the quarantine and the well-formed requests; return the quarantine."""
    return _quarantine(spark, data_dir, out_dir, "enrollment_requests",
                       rq.quarantine_malformed_enrollment_requests, "quarantine_enrollment_requests")


def quarantine_malformed_student_requests(spark: SparkSession, data_dir: str,
                                          out_dir: str | None = None) -> DataFrame:
    return _quarantine(spark, data_dir, out_dir, "student_requests",
                       rq.quarantine_malformed_student_requests, "quarantine_student_requests")


def parse_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.parse_student_ids(_feed(spark, data_dir, "student_requests"))


def cohort_open_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.cohort_open_check(load_tables(spark, data_dir), _feed(spark, data_dir, "student_requests"))


def student_serial_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.student_serial_check(load_tables(spark, data_dir), _feed(spark, data_dir, "student_requests"))


def student_email_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.student_email_check(_feed(spark, data_dir, "student_requests"))


def transfer_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.transfer_eligibility(load_tables(spark, data_dir), _feed(spark, data_dir, "student_requests"))


def capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec.capacity_check(load_tables(spark, data_dir), _feed(spark, data_dir, "enrollment_requests"))


def term_course_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec.term_course_limit_check(load_tables(spark, data_dir),
                                      _feed(spark, data_dir, "enrollment_requests"))


def total_credit_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec.total_credit_limit_check(load_tables(spark, data_dir),
                                       _feed(spark, data_dir, "enrollment_requests"))


def first_year_course_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec.first_year_course_check(load_tables(spark, data_dir),
                                      _feed(spark, data_dir, "enrollment_requests"))


def term_credit_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec.term_credit_limit_check(load_tables(spark, data_dir),
                                      _feed(spark, data_dir, "enrollment_requests"))


def enrollment_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec.enrollment_rule_flags(load_tables(spark, data_dir), _feed(spark, data_dir, "enrollment_requests"))


def offering_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.offering_reference_check(load_tables(spark, data_dir), _feed(spark, data_dir, "offering_requests"))


def professor_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.professor_load_check(load_tables(spark, data_dir), _feed(spark, data_dir, "offering_requests"))


def professor_active_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.professor_active_check(load_tables(spark, data_dir), _feed(spark, data_dir, "offering_requests"))


def professor_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clashes and overloads of professors if all requested offerings were granted."""
    return oc.professor_schedule_conflicts(load_tables(spark, data_dir), _feed(spark, data_dir, "offering_requests"))


def department_empty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.department_empty_check(load_tables(spark, data_dir),
                                     _feed(spark, data_dir, "department_requests"))


def offering_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec.offering_demand(load_tables(spark, data_dir), _feed(spark, data_dir, "enrollment_requests"))
