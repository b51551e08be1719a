"""Ordered student changes equal a serial, one-request-at-a-time model."""

from __future__ import annotations

import pytest

from registrar.operators import students as so
from registrar.operators.student_checks import StudentRules
from registrar.sources import load_tables, read_requests
from tests import serial_models as sm
from tests.conftest import sf_dir

OPERATORS = [
    (so.admit_students, sm.admit_students, "rule"),
    (so.update_students, sm.update_students, "rule"),
    (so.transfer_students, sm.transfer_students, "message"),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("operator,model,column", OPERATORS, ids=[o[0].__name__ for o in OPERATORS])
def test_equals_serial_model(spark, sf, operator, model, column):
    d = sf_dir(sf)
    _, verdicts, _ = operator(spark, load_tables(spark, d), read_requests(spark, d, "student_requests"))
    got = {r.request_seq: r[column] for r in verdicts.collect()}
    want = model(d)
    assert len(got) == len(want)
    wrong = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not wrong, wrong[:10]


def test_lookups_of_all_students_are_not_broadcast(spark, capsys):
    d = sf_dir("sf0.001")
    so.admission_base(load_tables(spark, d), read_requests(spark, d, "student_requests"), StudentRules()).explain()
    plan = capsys.readouterr().out
    assert all(any("SortMergeJoin" in line and f"[_{name}_v" in line for line in plan.splitlines())
               for name in ("id_taken", "contact_taken", "email_taken"))
