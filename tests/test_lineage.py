"""Student-ID lineage over chains, branches and cycles (made-up IDs)."""

from __future__ import annotations

from registrar.operators.lineage import student_id_lineage
from tests.builders import collect, tables


def test_chains_branches_and_cycles(spark):
    log = [("A1", "D22", "D23", "B1"), ("B1", "D23", "D24", "C1"), ("A1", "D22", "D23", "B1"),
           ("E1", "D22", "D23", "F1"), ("E1", "D22", "D24", "G1"), ("H1", "D22", "D23", "E1"),
           ("X1", "D22", "D23", "Y1"), ("Y1", "D23", "D22", "X1"), ("S1", "D22", "D23", "T1")]
    students = [("C1", "Cy", None, None, "9000000001", None, 0, "D24")]
    got = student_id_lineage(spark, tables(spark, student_dept_change=log, student=students))
    assert collect(got, "old_id", "current_id", "hops", "in_student") == {
        ("A1", "C1", 2, True), ("B1", "C1", 1, True), ("E1", None, None, False), ("H1", None, None, False),
        ("X1", None, None, False), ("Y1", None, None, False), ("S1", "T1", 1, False)}
