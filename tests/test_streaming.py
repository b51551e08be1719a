"""Streams give the offline result whatever the split into batches, late rows or a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pytest
import pyarrow.parquet as pq

from registrar.operators import enrollment_log
from registrar.operators import enrollments as en
from registrar.operators import reports
from registrar.operators.enrollment_log import apply_enrollment_changes
from registrar.sources import load_tables, read_requests
from registrar.streaming import jobs
from registrar.streaming.runner import write_version
from tests import serial_models as sm
from tests.conftest import rows_of, sf_dir

SNAPSHOT_TABLES = ["department", "student", "courses", "student_courses", "professor", "course_offers",
                   "valid_entry", "student_dept_change"]


def split_feed(src: str, feed: str, parts: int, late: int = 50) -> tuple[str, list[pa.Table]]:
    """A data folder whose feed is several files in arrival order; the last file also
    carries some early rows (late arrivals) and the first file a replay."""
    work = tempfile.mkdtemp(prefix="registrar-stream-test-")
    for t in SNAPSHOT_TABLES:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(work, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src, f"{feed}.parquet")).sort_by("request_seq")
    n = table.num_rows
    late_rows = table.slice(n // 2, late)
    rest = pa.concat_tables([table.slice(0, n // 2), table.slice(n // 2 + late, n)])
    size = -(-rest.num_rows // parts)
    chunks = [rest.slice(i * size, size) for i in range(parts)]
    if late:
        chunks[-1] = pa.concat_tables([chunks[-1], late_rows])
    chunks[0] = pa.concat_tables([chunks[0], chunks[0].slice(0, 5)])
    os.makedirs(os.path.join(work, f"{feed}.parquet"))
    return work, chunks


def write_chunk(work: str, feed: str, i: int, chunk: pa.Table) -> None:
    pq.write_table(chunk, os.path.join(work, f"{feed}.parquet", f"part-{i:03d}.parquet"))


def serial_rows(d: str) -> list[tuple]:
    """Serial model of the change log: a multiset of rows, changes applied in order."""
    from collections import Counter
    rows = Counter(sm._enrollment_rows(d))
    req = sm.dedupe(sm.read(d, "enrollment_requests"))
    for r in req.itertuples():
        new = (sm.rt(r.student_id), sm.rt(r.course_id), sm.rt(r.session),
               None if sm.na(r.semester) else int(r.semester), None if sm.na(r.grade) else sm.Decimal(r.grade))
        old = None
        if isinstance(r.old, dict):
            o = r.old
            old = (sm.rt(o["student_id"]), sm.rt(o["course_id"]), sm.rt(o["session"]),
                   None if o["semester"] is None else int(o["semester"]),
                   None if o["grade"] is None else sm.Decimal(o["grade"]))
        if r.op == "insert":
            rows[new] += 1
        elif r.op in ("update", "delete") and old is not None and rows[old] > 0:
            rows[old] -= 1
            if r.op == "update":
                rows[new] += 1
    return sorted((k for k, c in rows.items() for _ in range(c)), key=str)


def test_change_log_equals_serial_model(spark):
    d = sf_dir("sf0.001")
    got = apply_enrollment_changes(spark, load_tables(spark, d).student_courses,
                                   read_requests(spark, d, "enrollment_requests")).toPandas()
    got_rows = sorted(((r.student_id, r.course_id, r.session, None if pd.isna(r.semester) else int(r.semester),
                        r.grade) for r in got.itertuples()), key=str)
    assert got_rows == serial_rows(d)


def test_stream_course_eval_restart_and_late_rows(spark):
    src = sf_dir("sf0.001")
    work, chunks = split_feed(src, "enrollment_requests", 3)
    out = tempfile.mkdtemp(prefix="registrar-stream-out-")
    for i, c in enumerate(chunks[:2]):
        write_chunk(work, "enrollment_requests", i, c)
    jobs.stream_course_eval(spark, work, out_dir=out, max_files_per_trigger=1).count()
    write_chunk(work, "enrollment_requests", 2, chunks[2])
    got = jobs.stream_course_eval(spark, work, out_dir=out, max_files_per_trigger=1).toPandas()
    t = load_tables(spark, src)
    rows = apply_enrollment_changes(spark, t.student_courses, read_requests(spark, src, "enrollment_requests"))
    want = reports.course_eval(t.with_(student_courses=rows)).toPandas()
    assert rows_of(got, list(want.columns)) == rows_of(want, list(want.columns))


@pytest.mark.parametrize("late", [0, 50])
def test_stream_admit_enrollments_equals_batch(spark, late):
    src = sf_dir("sf0.001")
    work, chunks = split_feed(src, "enrollment_requests", 3, late)
    for i, c in enumerate(chunks):
        write_chunk(work, "enrollment_requests", i, c)
    got = jobs.stream_admit_enrollments(spark, work, max_files_per_trigger=1)
    assert {r.request_seq: r.rule for r in got.collect()} == sm.admit_enrollments(src)
    t = load_tables(spark, src)
    _, want, _ = en.admit_enrollments(spark, t, read_requests(spark, src, "enrollment_requests"))
    assert got.count() == want.count()


def test_stream_admit_students_and_offerings_equal_batch(spark):
    for feed, job, model in (("student_requests", jobs.stream_admit_students, sm.admit_students),
                             ("offering_requests", jobs.stream_admit_offerings, sm.admit_offerings)):
        src = sf_dir("sf0.01")
        work, chunks = split_feed(src, feed, 3, late=5)
        for i, c in enumerate(chunks):
            write_chunk(work, feed, i, c)
        got = job(spark, work, max_files_per_trigger=1)
        assert {r.request_seq: r.rule for r in got.collect()} == model(src)


@pytest.mark.parametrize("job,report", [
    (jobs.stream_course_eval, reports.course_eval),
    (jobs.stream_semester_summary, reports.student_semester_summary),
    (jobs.stream_student_credit_totals, reports.student_total_credits),
])
def test_report_streams_equal_offline_reports(spark, job, report):
    src = sf_dir("odd")
    work, chunks = split_feed(src, "enrollment_requests", 4, late=30)
    out = tempfile.mkdtemp(prefix="registrar-stream-out-")
    for i, c in enumerate(chunks[:3]):
        write_chunk(work, "enrollment_requests", i, c)
    job(spark, work, out_dir=out, max_files_per_trigger=1).count()
    write_chunk(work, "enrollment_requests", 3, chunks[3])
    got = job(spark, work, out_dir=out, max_files_per_trigger=1).toPandas()
    t = load_tables(spark, src)
    rows = apply_enrollment_changes(spark, t.student_courses, read_requests(spark, src, "enrollment_requests"))
    want = report(t.with_(student_courses=rows)).toPandas()
    assert rows_of(got, list(want.columns)) == rows_of(want, list(want.columns))


def test_inserts_take_no_part_in_rounds(spark, monkeypatch):
    judged = []

    def spy(spark, base, *args, **kwargs):
        judged.extend(r.op for r in base.select("op").distinct().collect())
        return settle(spark, base, *args, **kwargs)

    settle, d = enrollment_log.settle, sf_dir("sf0.001")
    monkeypatch.setattr(enrollment_log, "settle", spy)
    apply_enrollment_changes(spark, load_tables(spark, d).student_courses, read_requests(spark, d, "enrollment_requests"))
    assert sorted(judged) == ["delete", "update"]


def test_a_report_reads_the_rows_written_before_it(spark, tmp_path):
    rows = spark.range(50).selectExpr("id", "uuid() as made_once")
    write_version(spark, str(tmp_path), {"rows": rows, "report": lambda written: written("rows")})
    first, second = (sorted(spark.read.parquet(f"{tmp_path}/{name}.parquet").collect()) for name in ("rows", "report"))
    assert first == second
