"""Reconciliation, gap trials, level shifts and comparison groups: worked cases, and all tables against DuckDB or NumPy."""

import os

import numpy as np
import pytest

from builders import SPECS, deliveries
from cubewright.operators import cubes, gap_trials, reconcile, shifts


def test_hidden_values_of_worked_case(spark):
    rows = [("d", "m", "A", 2008 + i, v) for i, v in enumerate((10.0, 20.0, 60.0))] + [("d", "m", "B", 2008, 5.0), ("d", "m", "B", 2009, None)]
    obs = spark.createDataFrame(rows, "dataset string, measure string, geo string, period int, value double")
    found = {(r.gap_length, r.place): (r.n_values, r.mean_error) for r in gap_trials.gap_fill_accuracy(obs).collect()}
    assert found == {(1, "start"): (1, 10.0), (1, "inside"): (1, 15.0), (1, "end"): (1, -40.0),
                     (2, "start"): (2, 45.0), (2, "end"): (2, -30.0)}


def test_population_balance_of_worked_case(spark):
    specs = [*SPECS[:2], ("pop", 3, "population", "indicator", "persons", "Population", [("freq", "A"), ("indic", "AVG")])]
    head = "freq,indic,geo\\TIME_PERIOD|2008|2009"
    flow = "freq,unit,sex,geo\\TIME_PERIOD|2008|2009"
    d = deliveries(spark, {
        "pop_A": ("pop", "A", 0, 0, [head, "A,JAN,AT|1000|1100", "A,DEC,AT|1100|1200", "A,NATGROW,AT|60|50", "A,NATGROW,AT|60|51",
                                     "A,AVG,AT|1|1", "Q,JAN,AT|7|7", "A,JAN,NO|5|5"]),
        "imm_A": ("imm", "A", 0, 0, [flow, "A,NR,T,AT|50|50"]), "emi_A": ("emi", "A", 0, 0, [flow, "A,NR,T,AT|20|20"])}, specs=specs)
    lines = cubes.current_data_lines(d.lines, d.files)
    observed = cubes.observations(cubes.headline_cells(d.lines, d.files, d.specs, d.geo))
    rows = reconcile.population_balance(lines, d.specs, d.geo, observed).collect()
    assert sorted(tuple(r) for r in rows) == [("AT", 2008, 1000.0, 1100.0, 60.0, 30.0, 10.0, 10.0),
                                              ("AT", 2009, 1100.0, 1200.0, None, 30.0, None, None)]


def test_shifts_equal_least_squares(spark):
    rng = np.random.default_rng(8)
    series = {f"s{i}": rng.normal(size=7 + i) * 5 + 3 * np.arange(7 + i) + 40 * (np.arange(7 + i) >= 4) * (i % 2) for i in range(9)}
    series |= {"line": 5 + 2.0 * np.arange(9), "step": 5 + 2.0 * np.arange(9) + 9 * (np.arange(9) >= 5), "zero": np.zeros(8), "short": np.ones(6)}
    rows = [(name, "inflow", 2008 + i, float(v), "b" if i == 5 else None) for name, y in series.items() for i, v in enumerate(y)]
    rows += [("open", "inflow", 2008 + i, None if i == 3 else 1.0, None) for i in range(9)]
    found = {r.entity: tuple(r)[2:] for r in shifts.level_shifts(
        spark.createDataFrame(rows, "entity string, flow_type string, period int, y double, flag string")).collect()}
    assert found.keys() == series.keys() - {"short"}
    assert found["line"] == found["zero"] == (None,) * 4
    assert found["step"] == (2013, pytest.approx(9), None, True)
    for name in (f"s{i}" for i in range(9)):
        y = series[name]
        t = np.arange(1, len(y) + 1)

        def fit(*columns):
            x = np.column_stack([np.ones(len(y)), t, *columns])
            b = np.linalg.lstsq(x, y)[0]
            return ((y - x @ b) ** 2).sum(), b[-1]

        s, k, c = min((fit(t >= k)[0], k, fit(t >= k)[1]) for k in range(4, len(y) - 1))
        assert found[name] == (2007 + k, pytest.approx(c), pytest.approx((fit()[0] - s) / (s / (len(y) - 3))), k == 6)
