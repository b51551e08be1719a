"""Reports and audits over the snapshot equal their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from registrar.operators import integrity, reports
from registrar.plans import snapshot_jobs as jobs
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (jobs.course_eval, reports.COURSE_EVAL_SQL),
    (jobs.student_semester_summary, reports.STUDENT_SEMESTER_SUMMARY_SQL),
    (jobs.student_transcript, reports.STUDENT_TRANSCRIPT_SQL),
    (jobs.student_total_credits, reports.STUDENT_TOTAL_CREDITS_SQL),
    (jobs.student_cgpa, reports.STUDENT_CGPA_SQL),
    (jobs.student_average_grade, reports.STUDENT_AVERAGE_GRADE_SQL),
    (jobs.student_term_load, reports.STUDENT_TERM_LOAD_SQL),
    (jobs.professor_session_load, reports.PROFESSOR_SESSION_LOAD_SQL),
    (jobs.professor_session_overload, reports.PROFESSOR_SESSION_OVERLOAD_SQL),
    (jobs.offering_fill, reports.OFFERING_FILL_SQL),
    (jobs.department_summary, reports.DEPARTMENT_SUMMARY_SQL),
    (jobs.not_null_violations, integrity.NOT_NULL_VIOLATIONS_SQL),
    (jobs.primary_key_duplicates, integrity.PRIMARY_KEY_DUPLICATES_SQL),
    (jobs.unique_value_duplicates, integrity.UNIQUE_VALUE_DUPLICATES_SQL),
    (jobs.domain_violations, integrity.DOMAIN_VIOLATIONS_SQL),
    (jobs.course_id_format_violations, integrity.COURSE_ID_FORMAT_VIOLATIONS_SQL),
    (jobs.orphan_references, integrity.ORPHAN_REFERENCES_SQL),
    (jobs.department_references, integrity.DEPARTMENT_REFERENCES_SQL),
    (jobs.enrollments_without_offering, integrity.ENROLLMENTS_WITHOUT_OFFERING_SQL),
    (jobs.student_id_format_audit, integrity.STUDENT_ID_FORMAT_AUDIT_SQL),
    (jobs.offerings_after_resignation, integrity.OFFERINGS_AFTER_RESIGNATION_SQL),
    (jobs.credit_balance_drift, integrity.CREDIT_BALANCE_DRIFT_SQL),
    (jobs.offering_counter_drift, integrity.OFFERING_COUNTER_DRIFT_SQL),
    (jobs.cohort_serial_drift, integrity.COHORT_SERIAL_DRIFT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same_rows(job(spark, d), duck(d).execute(sql).df())
