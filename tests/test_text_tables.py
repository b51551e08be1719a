"""Text tables, and jobs whose written results are read back. Odd values are made up."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from registrar.plans import change_jobs, snapshot_jobs
from registrar.sources import SNAPSHOT, SPECS, load_tables, register_views, table_path, write_tables
from registrar.sources.text import read_lines, text_fields, write_lines
from tests.builders import tables
from tests.conftest import sf_dir


def test_any_value_survives_as_text(spark, tmp_path):
    odd = ["tab\there", "line\nbreak\r\n", "back\\slash\\n", "\\N", "\\\\N", '"quoted", text', "", None, "\\", "\\\\t", "é \u2028 x"]
    rows = [(f"CSE{i}", "Name", text, "3.50", None) for i, text in enumerate(odd)]
    courses = tables(spark, courses=rows).courses
    write_lines(courses.select(F.array(*text_fields(SPECS["courses"]).values())), f"{tmp_path}/c.txt")
    got = read_lines(spark.read.text(f"{tmp_path}/c.txt"), SPECS["courses"])
    assert got.filter("failure is not null").isEmpty()
    assert {r.course_id: r.course_desc for r in got.collect()} == {r[0]: r[2] for r in rows}


def test_the_first_column_that_fails_is_told(spark):
    lines = ["CSE\t2023\t7", "CSE\t 2023 \t\\N", "CSEE\tx\t7", "CSE\t20.5\t7", "CSE  \t2023", "CSE\t99999999999\t7", "CSE\t2023\t7\t8", ""]
    got = read_lines(spark.createDataFrame([(x,) for x in lines], "value string"), SPECS["valid_entry"]).collect()
    assert [tuple(r.failure) if r.failure else None for r in got] == [
        None, None, ("dept_id", "too_long"), ("entry_year", "type"), ("seq_number", "missing"), ("entry_year", "type"),
        ("seq_number", "extra"), ("entry_year", "missing")]
    assert tuple(got[1])[:3] == ("CSE", 2023, None)
    price = read_lines(spark.createDataFrame([("CSE101\tInk\t\\N\t1.5\tCSE",)], "value string"), SPECS["courses"]).first()
    assert price.credits == Decimal("1.50")


def test_written_tables_are_read_back_and_exposed_by_name(spark, tmp_path):
    t = load_tables(spark, sf_dir("odd"))
    write_tables(t, str(tmp_path))
    back = load_tables(spark, str(tmp_path))
    register_views(back)
    for name, df in t.items():
        assert Counter(map(tuple, spark.table(name).collect())) == Counter(map(tuple, df.collect()))


def test_loading_sets_too_long_values_aside(spark, tmp_path):
    aside = snapshot_jobs.load_academic_tables(spark, sf_dir("odd"), str(tmp_path)).collect()
    long = {(s.name, c) for s in SNAPSHOT for c, n in s.max_length.items() if n is not None
            and not getattr(load_tables(spark, sf_dir("odd")), s.name).filter(f"char_length({c}) > {n}").isEmpty()}
    assert {(r.table_name, r.column_name) for r in aside} == long != set()
    for name, column in long:
        assert spark.read.parquet(table_path(str(tmp_path), name)).filter(f"char_length({column}) > {SPECS[name].max_length[column]}").isEmpty()


def test_approximate_students_are_near_the_exact_number(spark):
    exact = {(r.course_id, r.session, r.semester): r.number_of_students for r in snapshot_jobs.course_eval(spark, sf_dir("sf0.1")).collect()}
    near = {(r.course_id, r.session, r.semester): r.approx_students for r in snapshot_jobs.course_eval_approx(spark, sf_dir("sf0.1")).collect()}
    assert near.keys() == exact.keys() and all(abs(near[k] - n) <= 0.05 * n for k, n in exact.items())


def test_verdicts_are_counted_by_term_and_rule(spark):
    verdicts = change_jobs.admit_enrollments(spark, sf_dir("odd"))
    feed = spark.read.parquet(f"{sf_dir('odd')}/enrollment_requests.parquet").filter("op = 'insert'").dropDuplicates(["request_seq"])
    terms = {r.request_seq: (r.session and r.session.rstrip(" "), r.semester) for r in feed.collect()}
    want = Counter((*terms[r.request_seq], r.rule) for r in verdicts.collect())
    assert {tuple(r)[:3]: r.requests for r in change_jobs.enrollment_verdict_summary(spark, sf_dir("odd")).collect()} == want
