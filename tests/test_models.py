"""Series model kernels, model choice rules and grouped fits."""

import numpy as np
import pytest

from cubewright.functions import series_models as M
from cubewright.operators import forecast as FC

Y = np.array([100, 112, 119, 135, 138, 155, 160, 181.0])


def test_arima_fixed_parameters():
    s, lsum, nxt = M.arima_terms(Y, 0.5, -0.3)
    assert s == pytest.approx(935.534599, abs=1e-6)
    assert lsum == pytest.approx(0.056955, abs=1e-6)
    fc = M.arima_forecast({"ar": 0.5, "next_diff": nxt, "last": Y[-1]}, 3)
    assert fc == pytest.approx([185.853434, 188.280151, 189.493510], abs=1e-6)


def _dense_objective(x, phi, theta):
    m = len(x)
    gamma0 = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    gamma1 = (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    cov = np.zeros((m, m))
    for i in range(m):
        for j in range(m):
            k = abs(i - j)
            cov[i, j] = gamma0 if k == 0 else gamma1 * phi ** (k - 1)
    sign, logdet = np.linalg.slogdet(cov)
    s = x @ np.linalg.solve(cov, x)
    return m * np.log(s / m) + logdet


@pytest.mark.parametrize("phi,theta", [(0.5, -0.3), (-0.7, 0.2), (0.9, 0.85), (0.0, 0.0)])
def test_innovations_likelihood_equals_dense_gaussian(phi, theta):
    x = np.diff(Y)
    obj, _, _, _ = M._arma_objective(x, np.array([phi]), np.array([theta]))
    assert obj[0] == pytest.approx(_dense_objective(x, phi, theta), abs=1e-9)


def test_arima_fit_reaches_grid_optimum():
    fit = M.fit_arima(Y)
    x = np.diff(Y)
    g = np.linspace(-0.99, 0.99, 199)
    P, T = np.meshgrid(g, g)
    obj, _, _, _ = M._arma_objective(x, P.ravel(), T.ravel())
    assert fit["objective"] <= np.nanmin(obj) + 1e-6


def test_arima_constant_series_fails():
    assert M.fit_arima(np.array([5.0] * 8)) is None
    assert M.fit_arima(np.array([1.0, np.nan, 3, 4, 5])) is None


def test_arima_without_a_maximum_fails():
    line = 5.0 + 3.0 * np.arange(12)
    assert M.fit_arima(line) is None
    assert M.fit_arima(np.cumsum(np.where(np.arange(12) % 2, 4.0, -4.0))) is None
    noisy = np.random.default_rng(2).normal(size=(40, 17)).cumsum(axis=1)
    assert all(M.fit_arima(y) is not None for y in noisy)


def test_money_rounds_the_exact_value(spark):
    from cubewright.functions.columns import round2_decimal
    values = [2.675, 0.125, 0.375, 1.005, 2.665, -2.675, 1234567.885, 0.0, 99.999]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [float(r[0]) for r in df.select(round2_decimal(df.v)).collect()] == [round(v, 2) for v in values]


def test_one_pass_refits_the_model_that_is_chosen(spark):
    rng = np.random.default_rng(6)
    rows = [(f"E{e}", "inflow", 2008 + i, float(y)) for e, n in enumerate([4, 5, 6, 7, *[17] * 12])
            for i, y in enumerate(100 + 7 * e + rng.normal(size=n).cumsum() * 10 + e % 4 * 5 * np.arange(n))]
    series = spark.createDataFrame(rows, "entity string, flow_type string, period int, y double")
    fits = FC.fit_series(series, scopes=("holdout", "chosen")).cache()
    choice = FC.select_model(FC.series_eligibility(series), FC.holdout_rmse(fits)).cache()
    assert {r.method for r in choice.collect()} == {"ARIMA", "Holt"}
    full = fits.where("scope = 'full'")
    assert sorted((r.entity, r.method) for r in full.collect()) == sorted((r.entity, r.method) for r in choice.collect())
    both = FC.forecast_selected(choice, FC.fit_series(series, scopes=("full",)))
    assert sorted(map(tuple, FC.forecast_selected(choice, fits).collect())) == sorted(map(tuple, both.collect()))


def test_holt_fixed_parameters():
    level, trend, sse = M._holt_states(Y, 0.5, 0.3, 90.0, 10.0)
    assert sse == pytest.approx(177.602150, abs=1e-6)
    assert [level + k * trend for k in (1, 2, 3)] == pytest.approx([187.833702, 199.296340, 210.758978], abs=1e-6)


def test_holt_fit_is_near_least_squares():
    fit = M.fit_holt(Y)
    g = np.linspace(0, 1, 101)
    A, B = np.meshgrid(g, g)
    sse, _, _ = M._holt_grid(Y, A.ravel(), B.ravel())
    assert fit["sse"] <= sse.min() * 1.001 + 1e-9


def test_holt_continues_a_line_and_floor():
    line = 5.0 + 3.0 * np.arange(10)
    fit = M.fit_holt(line)
    assert M.holt_forecast(fit, 3) == pytest.approx([35.0, 38.0, 41.0], abs=1e-6)
    down = M.fit_holt(np.array([50, 40, 30, 20, 10.0]))
    assert np.maximum(M.holt_forecast(down, 5), 0) == pytest.approx([0, 0, 0, 0, 0], abs=1e-6)


def test_forest_within_training_range_and_seeded():
    rng = np.random.default_rng(0)
    X = np.c_[np.arange(17) + 2008, rng.random(17), rng.random(17)]
    y = rng.random(17) * 100
    Xf = np.c_[np.arange(5) + 2025, rng.random(5), rng.random(5)]
    p1 = M.forest_predict(X, y, Xf, seed=7)
    p2 = M.forest_predict(X, y, Xf, seed=7)
    assert np.array_equal(p1, p2)
    assert np.all(p1 >= y.min() - 1e-9) and np.all(p1 <= y.max() + 1e-9)


def test_forest_single_tree_fits_separable_data():
    X = np.c_[np.arange(8.0), np.zeros(8), np.zeros(8)]
    y = np.array([1, 1, 1, 1, 9, 9, 9, 9.0])
    pred = M.forest_predict(X, y, X, n_trees=50, depth=4, seed=1)
    assert pred[0] < 3 and pred[-1] > 7


def test_forests_grown_together_are_those_grown_alone():
    rng = np.random.default_rng(3)
    cases = []
    for n in (17, 9, 17, 2, 17):
        X = np.c_[np.arange(n) + 2008.0, rng.integers(0, 4, n), np.full(n, 5.0)]  # repeated and constant values
        cases.append((X, rng.integers(0, 50, n).astype(float), X[-2:] + 1, n + len(cases)))
    together = M.forest_predict_all(cases, n_trees=30)
    assert all(np.array_equal(found, M.forest_predict(*case[:3], n_trees=30, seed=case[3])) for found, case in zip(together, cases))


def test_select_model_rules(spark):
    elig = spark.createDataFrame(
        [("A", "inflow", 17, "validated"), ("B", "inflow", 17, "validated"), ("C", "inflow", 17, "validated"),
         ("D", "inflow", 17, "validated"), ("E", "inflow", 6, "unvalidated")],
        "entity string, flow_type string, n_rows long, status string")
    rmse = spark.createDataFrame(
        [("A", "inflow", "ARIMA", 5.0, False), ("A", "inflow", "Holt", 4.0, False),
         ("B", "inflow", "ARIMA", 5.0, False), ("B", "inflow", "Holt", 5.0, False),
         ("C", "inflow", "ARIMA", None, True), ("C", "inflow", "Holt", 9.0, False),
         ("D", "inflow", "ARIMA", None, True), ("D", "inflow", "Holt", None, True)],
        "entity string, flow_type string, method string, rmse double, fit_failed boolean")
    out = {r.entity: (r.method, r.status, r.rmse) for r in FC.select_model(elig, rmse).collect()}
    assert out == {"A": ("Holt", "validated", 4.0), "B": ("ARIMA", "validated", 5.0),
                   "C": ("Holt", "validated", 9.0), "D": ("ARIMA", "both_failed", None),
                   "E": ("ARIMA", "unvalidated", None)}
    summary = FC.error_summary(FC.select_model(elig, rmse)).collect()[0]
    assert (summary.n_validated, summary.n_failed, summary.median_rmse) == (3, 1, 5.0)


def test_eligibility_and_grouped_fits_independent_of_layout(spark):
    rows = []
    for name, n in (("S4", 4), ("S5", 5), ("S6", 6), ("S7", 7), ("S9", 9)):
        for i in range(n):
            rows.append((name, "inflow", 2008 + i, 100.0 + 7 * i + (i % 3)))
    rows.append(("BAD", "inflow", 2008, None))
    rows += [("BAD", "inflow", 2009 + i, float(i)) for i in range(8)]
    df = spark.createDataFrame(rows, "entity string, flow_type string, period int, y double")
    status = {r.entity: r.status for r in FC.series_eligibility(df).collect()}
    assert status == {"S4": "skipped", "S5": "unvalidated", "S6": "unvalidated", "S7": "validated",
                      "S9": "validated", "BAD": "validated"}
    a = {(r.entity, r.method, r.scope): r for r in FC.fit_series(df).collect()}
    b = {(r.entity, r.method, r.scope): r for r in FC.fit_series(df.orderBy("y").repartition(3)).collect()}
    assert set(a) == set(b)
    for k in a:
        assert a[k].ok == b[k].ok and a[k].forecast == b[k].forecast
    assert not a[("BAD", "ARIMA", "full")].ok
    assert a[("S9", "Holt", "full")].ok
    assert ("S4", "Holt", "full") not in a
    assert ("S6", "Holt", "holdout") not in a


def test_covariates_reach_the_forecast_years_from_an_older_history(spark):
    from cubewright.operators import forecast
    filled = spark.createDataFrame([("gdp", "AT", y, float(y)) for y in range(2010, 2024)],
                                   "measure string, geo string, period int, filled double")
    entity = spark.createDataFrame([("AT",)], "code string")
    ahead = forecast.extrapolate_covariates(filled, entity, first=2025).orderBy("period").collect()
    assert [(r.period, round(r.value, 6)) for r in ahead] == [(y, float(y)) for y in range(2025, 2030)]


def test_series_fitted_together_have_the_fits_they_have_alone():
    ys = np.abs(np.cumsum(np.random.default_rng(3).normal(0, 300, (9, 15)), axis=1) + 2000)
    ys[0], ys[1], ys[2, 4] = 5, np.arange(15) * 3, np.nan
    assert M.fit_holts(ys) == [M.fit_holt(y) for y in ys]
    assert M.fit_arimas(ys) == [M.fit_arima(y) for y in ys]
