"""Request preparation and snapshot rule checks equal their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from registrar.operators import enrollment_checks as ec
from registrar.operators import offering_checks as oc
from registrar.operators import requests as rq
from registrar.operators import student_checks as sc
from registrar.plans import request_jobs as jobs
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (jobs.quarantine_malformed_enrollment_requests, rq.QUARANTINE_MALFORMED_ENROLLMENT_REQUESTS_SQL),
    (jobs.quarantine_malformed_student_requests, rq.QUARANTINE_MALFORMED_STUDENT_REQUESTS_SQL),
    (jobs.parse_student_ids, rq.PARSE_STUDENT_IDS_SQL),
    (jobs.cohort_open_check, sc.COHORT_OPEN_CHECK_SQL),
    (jobs.student_serial_check, sc.STUDENT_SERIAL_CHECK_SQL),
    (jobs.student_email_check, sc.STUDENT_EMAIL_CHECK_SQL),
    (jobs.transfer_eligibility, sc.TRANSFER_ELIGIBILITY_SQL),
    (jobs.capacity_check, ec.CAPACITY_CHECK_SQL),
    (jobs.term_course_limit_check, ec.TERM_COURSE_LIMIT_CHECK_SQL),
    (jobs.total_credit_limit_check, ec.TOTAL_CREDIT_LIMIT_CHECK_SQL),
    (jobs.first_year_course_check, ec.FIRST_YEAR_COURSE_CHECK_SQL),
    (jobs.term_credit_limit_check, ec.TERM_CREDIT_LIMIT_CHECK_SQL),
    (jobs.enrollment_rule_flags, ec.ENROLLMENT_RULE_FLAGS_SQL),
    (jobs.offering_demand, ec.OFFERING_DEMAND_SQL),
    (jobs.offering_reference_check, oc.OFFERING_REFERENCE_CHECK_SQL),
    (jobs.professor_load_check, oc.PROFESSOR_LOAD_CHECK_SQL),
    (jobs.professor_active_check, oc.PROFESSOR_ACTIVE_CHECK_SQL),
    (jobs.professor_schedule_conflicts, oc.PROFESSOR_SCHEDULE_CONFLICTS_SQL),
    (jobs.department_empty_check, oc.DEPARTMENT_EMPTY_CHECK_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same_rows(job(spark, d), duck(d).execute(sql).df())


def test_dedupe_keeps_one_row_per_request(spark):
    d = sf_dir("odd")
    got = jobs.dedupe_enrollment_requests(spark, d)
    assert got.count() == got.select("request_seq").distinct().count()
    ref = duck(d).execute(rq.DEDUPE_ENROLLMENT_REQUESTS_SQL).df()
    assert got.count() == len(ref)
