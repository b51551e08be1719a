"""A cleaned snapshot holds no row that breaks a rule, and nothing goes without a reason."""

from __future__ import annotations

import pytest

from registrar.operators import integrity
from registrar.operators.cleaning import REMOVED_ROWS_SQL, clean_snapshot, removed_rows
from registrar.plans import snapshot_jobs
from registrar.sources import SNAPSHOT, load_tables
from tests.builders import collect, tables
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.1"])
def test_written_tables_keep_every_rule(spark, sf, tmp_path):
    removed = snapshot_jobs.clean_snapshot(spark, sf_dir(sf), str(tmp_path))
    assert_same_rows(removed, duck(sf_dir(sf)).execute(REMOVED_ROWS_SQL).df())
    before, after = load_tables(spark, sf_dir(sf)), load_tables(spark, str(tmp_path))
    for check in (integrity.primary_key_duplicates, integrity.domain_violations, integrity.course_id_format_violations,
                  integrity.orphan_references):
        assert check(after).isEmpty()
    assert integrity.unique_value_duplicates(after).filter("table_name <> 'professor'").isEmpty()
    for spec in SNAPSHOT:
        gone = spark.read.parquet(f"{tmp_path}/removed/{spec.name}.parquet").drop("rule")
        kept = getattr(after, spec.name)
        assert kept.unionByName(gone).exceptAll(getattr(before, spec.name)).isEmpty()
        assert kept.count() + gone.count() == getattr(before, spec.name).count()


def test_removal_follows_references(spark):
    person = lambda key, phone, dept, credits=0: (key, "Ann", None, None, phone, None, credits, dept)
    t = tables(
        spark, department=[("AAA", "Arts"), ("BBB", "Arts"), ("CCC", "Crafts")],
        student=[person("2023AAA001", "1", "AAA"), person("2023BBB001", "2", "BBB"), person("2023CCC001", "1", "CCC"),
                 person("2023CCC002", "3", None), person("2023AAA000", "1", "AAA", -1)],
        courses=[("AAA101", "Ink", None, "3", "AAA"), ("BBB101", "Oil", None, "3", "BBB"), ("CCC10x", "Clay", None, "3", "CCC")],
        professor=[("P1", "Bo", "Ek", None, "9", 2000, 2099, "BBB"), ("P2", "Bo", "Ek", None, "9", 2000, 2099, "AAA")],
        student_courses=[("2023AAA001", "AAA101", "2023-2024", 2, "7"), ("2023AAA001", "AAA101", "2023-2024", 1, "9"),
                         ("2023BBB001", "AAA101", "2023-2024", 1, "9"), ("2023CCC002", "BBB101", "2023-2024", 1, "9")],
        course_offers=[("AAA101", "2023-2024", 1, "P1", 9, 0), ("AAA101", "2023-2024", 2, "P2", 9, 0)],
        valid_entry=[("BBB", 2023, 2), ("AAA", 2023, 2)], student_dept_change=[("a", "AAA", "BBB", "b"), ("a", "AAA", "CCC", "c")])
    kept, removed = clean_snapshot(spark, t)
    assert collect(removed_rows(removed), "table_name", "row_key", "rule") == {
        ("department", "BBB", "duplicate"), ("student", "2023AAA000", "check"), ("student", "2023BBB001", "reference"),
        ("student", "2023CCC001", "duplicate"), ("courses", "CCC10x", "check"), ("courses", "BBB101", "reference"),
        ("professor", "P1", "reference"), ("student_courses", "2023AAA001|AAA101", "duplicate"),
        ("student_courses", "2023BBB001|AAA101", "reference"), ("student_courses", "2023CCC002|BBB101", "reference"),
        ("course_offers", "AAA101|2023-2024|1", "reference"), ("valid_entry", "BBB|2023", "reference"),
        ("student_dept_change", "a|b", "reference")}
    assert collect(kept.student_courses, "grade", "semester") == {(9, 1)}
    assert all(df.isEmpty() for df in clean_snapshot(spark, tables(spark))[1].values())
