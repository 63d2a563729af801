"""Flows by category: a worked case, and all tables against the DuckDB statement."""

import os

import pytest

from builders import deliveries
from compare import assert_same, data_root
from cubewright.operators import breakdown, cubes
from cubewright.plans import ingest

HEAD = "freq,unit,sex,geo\\TIME_PERIOD|2008|2009"


def test_shares_of_worked_case(spark):
    d = deliveries(spark, {"imm_A": ("imm", "A", 0, 0, [
        HEAD, "A,NR,T,AT|10 |0 ", "A,NR,F,AT|4 |3 ", "A,NR,F,AT|4 |: ", "A,NR,M,AT|6 |: ", "A,PC,T,AT|1 |1 ", "Q,NR,F,AT|7 |7 ",
        "A,NR,F,NO|5 |5 "])})  # another unit, another frequency besides, and no member
    lines = cubes.current_data_lines(d.lines, d.files)
    observed = cubes.observations(cubes.headline_cells(d.lines, d.files, d.specs, d.geo))
    rows = breakdown.flow_breakdown(lines, d.specs, d.geo, observed).collect()
    assert sorted(tuple(r)[2:] for r in rows) == [
        ("AT", 2008, "sex", "F", 4.0, 10.0, 0.4), ("AT", 2008, "sex", "M", 6.0, 10.0, 0.6),
        ("AT", 2009, "sex", "F", None, 0.0, None), ("AT", 2009, "sex", "M", None, 0.0, None)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equals_statement(spark, name):
    folder = os.path.join(data_root(), name)
    assert_same(ingest.flow_breakdown(spark, folder), folder, breakdown.FLOW_BREAKDOWN_SQL)
