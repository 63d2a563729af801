"""Fixed-effects regression against one dense least-squares fit with a column per entity and period."""

import numpy as np
import pytest

from cubewright.operators.panel_fit import panel_regression

SCHEMA = "entity string, period int, net_per_1000 double, gdp double, unemployment double"


def _rows(shift=0.0):
    rng = np.random.default_rng(3)
    rows = []
    for e in range(12):
        for p in range(2008, 2008 + 9):
            if rng.random() < 0.8:
                gdp, une = 20 + 3 * e + rng.normal() * 4, 5 + rng.normal() + p % 3
                rows.append((f"E{e}", p, 0.3 * gdp - 0.8 * une + e + p % 5 + rng.normal() + (shift if e == 4 else 0), gdp, une))
    return rows + [("E1", 2030, None, 1.0, 2.0), ("E2", 2030, 1.0, None, 2.0), ("single", 2010, 3.0, 4.0, 5.0)]


def _dense(rows):
    rows = [r for r in rows if None not in r]
    entities, periods = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    effects = np.array([[r[0] == e for e in entities] + [r[1] == p for p in periods] for r in rows], float)
    y, x = np.array([r[2] for r in rows]), np.array([r[3:] for r in rows])
    slope = np.linalg.lstsq(np.hstack([x, effects]), y, rcond=None)[0]
    z = x - effects @ np.linalg.lstsq(effects, x, rcond=None)[0]
    u = y - np.hstack([x, effects]) @ slope
    s = np.array([z[[r[0] == e for r in rows]].T @ u[[r[0] == e for r in rows]] for e in entities])
    inverse = np.linalg.inv(z.T @ z)
    return slope[:2], np.sqrt(np.diag(inverse @ s.T @ s @ inverse)), (len(rows), len(entities), len(periods))


def test_equals_dense_fit_and_ignores_entity_levels(spark):
    slope, error, counts = _dense(_rows())
    for shift in (0.0, 1000.0):
        got = panel_regression(spark.createDataFrame(_rows(shift), SCHEMA)).collect()
        assert [r.term for r in got] == ["gdp", "unemployment"]
        assert [r.estimate for r in got] == pytest.approx(slope.tolist(), abs=1e-8)
        assert [r.std_error for r in got] == pytest.approx(error.tolist(), abs=1e-8)
        assert all(tuple(r)[3:] == counts for r in got)


def test_no_estimate_without_own_variation(spark):
    flat = [(e, p, y, g, 2 * g) for e, p, y, g, u in _rows() if g is not None]
    for rows in (flat, []):
        got = panel_regression(spark.createDataFrame(rows, SCHEMA)).collect()
        assert len(got) == 2 and all(r.estimate is None and r.std_error is None for r in got)
