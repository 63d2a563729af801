"""Errors by month against separate fits of each month's panel, and the forest against its laws."""

import datetime as dt

import numpy as np
import pytest

from cubewright.operators import backtest, forecast
from cubewright.plans import forecasting


def test_last_month_describes_the_present_panel(spark, sf0001):
    rows = forecasting.forecast_accuracy_by_method(spark, sf0001).collect()
    now = forecasting.holdout_rmse(spark, sf0001).collect()
    last = max(r.vintage for r in rows)
    assert len({r.vintage for r in rows}) > 1
    for r in (r for r in rows if r.vintage == last):
        own = [x.rmse for x in now if (x.flow_type, x.method) == (r.flow_type, r.method)]
        known = [x for x in own if x is not None]
        assert (r.n_series, r.n_failed) == (len(own), len(own) - len(known))
        assert [r.mean_rmse, r.min_rmse, r.q25_rmse, r.median_rmse, r.q75_rmse, r.max_rmse] == pytest.approx(
            [np.mean(known), *np.quantile(known, [0, 0.25, 0.5, 0.75, 1])])


def test_each_version_of_a_series_has_its_own_error(spark):
    # Made-up series: A changes in March, B never does.
    value = {("A", 1): 0.0, ("A", 2): 0.0, ("A", 3): 50.0, ("B", 1): 9.0, ("B", 2): 9.0, ("B", 3): 9.0}
    rows = [(dt.date(2025, m, 1), e, "inflow", 2008 + i, 100 + 5.0 * i + i % 3 + (v if i == 9 else 0)) for (e, m), v in value.items() for i in range(10)]
    series = spark.createDataFrame(rows, "vintage date, entity string, flow_type string, period int, y double")
    got = {(r.vintage.month, r.method): (r.n_series, r.mean_rmse) for r in backtest.forecast_accuracy_by_method(series).collect()}
    for month in (1, 3):
        own = forecast.holdout_rmse(forecast.fit_series(series.where(series["vintage"] == dt.date(2025, month, 1)), scopes=("holdout",))).collect()
        for method in ("ARIMA", "Holt"):
            assert got[month, method] == (2, pytest.approx(np.mean([r.rmse for r in own if r.method == method])))
    assert got[1, "Holt"] == got[2, "Holt"] != got[3, "Holt"]


def test_forest_sees_training_years_alone(spark):
    rng = np.random.default_rng(2)
    rows = [(e, "inflow", 2008 + i, 7.0 if e == "flat" else float(v), 10.0 + i, 5.0 - i if e != "gap" or i else None)
            for e in ("a", "flat", "gap") for i, v in enumerate(rng.normal(size=10) * 10)]
    aligned = spark.createDataFrame([(*r, r[0] != "gap") for r in rows], "entity string, flow_type string, period int, y double, gdp double, "
                                                                          "unemployment double, complete boolean")
    choice = spark.createDataFrame([("a", "inflow", 1.5)], "entity string, flow_type string, rmse double")

    def run(frame):
        split = forecast.holdout_split(frame.select("entity", "flow_type", "period", "y"))
        return {(r.entity, r.period): r for r in backtest.backtest_forest(split, frame, choice, n_trees=20).collect()}

    found = run(aligned)
    assert sorted(found) == [(e, p) for e in ("a", "flat") for p in (2015, 2016, 2017)]
    assert all(found["flat", p].forecast == 7.0 and found["flat", p].forest_rmse == 0.0 for p in (2015, 2016, 2017))
    train = [r[3] for r in rows if r[0] == "a" and r[2] < 2015]
    assert all(min(train) <= found["a", p].forecast <= max(train) and found["a", p].chosen_rmse == 1.5 for p in (2015, 2016, 2017))
    later = aligned.selectExpr("entity", "flow_type", "period", *[f"if(period < 2015, {c}, {c} + 100) as {c}" for c in ("y", "gdp", "unemployment")],
                               "complete")
    assert {k: r.forecast for k, r in run(later).items()} == {k: r.forecast for k, r in found.items()}
