"""Ordered offering changes equal a serial model; refunds equal their reference SQL."""

from __future__ import annotations

import pytest

from registrar.operators import offerings as of
from registrar.sources import load_tables, read_requests
from tests import serial_models as sm
from tests.conftest import assert_same_rows, duck, sf_dir

OPERATORS = [
    (of.admit_offerings, sm.admit_offerings),
    (of.cancel_offerings, sm.cancel_offerings),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("operator,model", OPERATORS, ids=[o[0].__name__ for o in OPERATORS])
def test_equals_serial_model(spark, sf, operator, model):
    d = sf_dir(sf)
    _, verdicts, _ = operator(spark, load_tables(spark, d), read_requests(spark, d, "offering_requests"))
    got = {r.request_seq: r.rule for r in verdicts.collect()}
    want = model(d)
    assert len(got) == len(want)
    wrong = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not wrong, wrong[:10]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_offering_credit_refunds(spark, sf):
    d = sf_dir(sf)
    got = of.offering_credit_refunds(load_tables(spark, d), read_requests(spark, d, "offering_requests"))
    assert_same_rows(got, duck(d).execute(of.OFFERING_CREDIT_REFUNDS_SQL).df())
