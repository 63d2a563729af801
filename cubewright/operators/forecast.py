"""Forecasting every migration series in parallel.

A series is (entity, flow type) with one filled value per year. Series are
short: Spark gathers each into one row, Arrow ships many rows at a time to a
Python worker, and the NumPy kernels fit those of one length together. Everything
around the fits (eligibility, splits, covariates, model choice, reports) is plain
DataFrame work.

Gaps are filled before the hold-out split, so a training value can be an
interpolation that used a test value; the split follows the filled panel.
"""

from __future__ import annotations

import sys
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.functions import columns as C
from cubewright.functions import series_models as M
from cubewright.functions.shipping import ship_by_value

# The grouped functions below run in Python workers; their code (and the
# kernels) travels with each task instead of being installed on executors.
ship_by_value(M, sys.modules[__name__])

SERIES = ["entity", "flow_type"]
HORIZON = 5
N_TEST = 3
LABEL_BASE = 2024
METHOD_LABELS = {"ARIMA": "ARIMA(1,1,1)", "Holt": "Holt(linear trend)"}
FOREST_LABEL = "RandomForest(GDP+unemployment)"


def migration_series(filled: DataFrame, entity: DataFrame, *more: str) -> DataFrame:
    """(entity, flow_type, period, y) rows of inflow and outflow series of entities, and the columns named in `more`."""
    codes = C.broadcast_if_small(entity.select(F.col("code").alias("geo")))
    return (filled.where(F.col("measure").isin("inflow", "outflow")).join(codes, "geo", "left_semi")
            .select(F.col("geo").alias("entity"), F.col("measure").alias("flow_type"), "period",
                    F.col("filled").alias("y"), *more))


def series_eligibility(series: DataFrame) -> DataFrame:
    """skipped (< 5 rows), unvalidated (5-6 rows) or validated (>= 7 rows)."""
    g = series.groupBy(*SERIES).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    status = (F.when(F.col("n_rows") < 5, F.lit("skipped"))
              .when(F.col("n_rows") < 7, F.lit("unvalidated")).otherwise(F.lit("validated")))
    return g.withColumn("status", status)


def _with_counts(series: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SERIES)
    return series.withColumn("n_rows", F.count(F.lit(1)).over(w))


def holdout_split(series: DataFrame, n_test: int = N_TEST) -> DataFrame:
    """Train and test rows of validated series; the last n_test periods are test."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("period").desc())
    x = _with_counts(series).where(F.col("n_rows") >= 7).withColumn("_rk", F.row_number().over(w))
    return x.select(*SERIES, "period", "y",
                    F.when(F.col("_rk") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("part"))


def covariate_panel(filled: DataFrame) -> DataFrame:
    """Filled gdp and unemployment per (geo, period), one conditional aggregation."""
    return (filled.where(F.col("measure").isin("gdp", "unemployment")).groupBy("geo", "period")
            .agg(F.max(F.when(F.col("measure") == "gdp", F.col("filled"))).alias("gdp"),
                 F.max(F.when(F.col("measure") == "unemployment", F.col("filled"))).alias("unemployment")))


def align_covariates(series: DataFrame, filled: DataFrame) -> DataFrame:
    """Series rows (n >= 5) with gdp and unemployment of the same entity and year."""
    cov = covariate_panel(filled).withColumnRenamed("geo", "entity")
    x = _with_counts(series).where(F.col("n_rows") >= 5).join(cov, ["entity", "period"], "left")
    ok = F.col("gdp").isNotNull() & F.col("unemployment").isNotNull()
    complete = F.min(ok.cast("int")).over(Window.partitionBy(*SERIES)) == 1
    return x.select(*SERIES, "period", "y", "gdp", "unemployment", complete.alias("complete"))


def extrapolate_covariates(filled: DataFrame, entity: DataFrame, h: int = HORIZON,
                           first: int | None = None) -> DataFrame:
    """Linear least-squares trend of gdp and unemployment per entity, projected h years.

    The years follow the latest one of each series, or start at `first`.
    """
    codes = C.broadcast_if_small(entity.select(F.col("code").alias("geo")))
    x = filled.where(F.col("measure").isin("gdp", "unemployment")).join(codes, "geo", "left_semi")
    y, t = F.col("filled"), F.col("period").cast("double")
    g = x.groupBy("geo", "measure").agg(
        F.count(y).alias("_n"), F.count_distinct(F.when(y.isNotNull(), F.col("period"))).alias("_np"),
        F.regr_slope(y, t).alias("_b"), F.regr_intercept(y, t).alias("_a"), F.max("period").alias("_last"))
    g = g.where((F.col("_n") >= 2) & (F.col("_np") >= 2))
    start = F.lit(first) if first is not None else F.col("_last") + 1
    out = g.select(F.col("geo").alias("entity"), "measure", "_a", "_b",
                   F.explode(F.sequence(start, start + (h - 1))).alias("period"))
    v = F.col("_a") + F.col("_b") * F.col("period").cast("double")
    v = F.when((F.col("measure") == "unemployment") & (v < 0), F.lit(0.0)).otherwise(v)
    return out.select("entity", "measure", "period", v.alias("value"))


FIT_COLUMNS = {"method": "string", "scope": "string", "ok": "boolean", "p1": "double", "p2": "double", "sse": "double",
               "rmse": "double", "forecast": "array<double>"}


FITTED_TOGETHER = 32
FIT = {"ARIMA": (M.fit_arimas, M.arima_forecast, ("ar", "ma", None)), "Holt": (M.fit_holts, M.holt_forecast, ("alpha", "beta", "sse"))}


def _fit_alike(ys: np.ndarray, methods: tuple[str, ...], scopes: tuple[str, ...], h: int, n_test: int):
    """Fit the given methods to series of one length; scope 'chosen' refits the one with the lower hold-out error.

    Yields each series' row number in ys and the values of FIT_COLUMNS.
    """
    errors = {m: np.full(len(ys), np.inf) for m in ("ARIMA", "Holt")}
    for scope in scopes:
        test = scope == "holdout"
        if ys.shape[1] < (7 if test else 5):
            continue
        train, steps = (ys[:, :-n_test], n_test) if test else (ys, h)
        better = errors["Holt"] < errors["ARIMA"]
        tried = {"Holt": better, "ARIMA": ~better} if scope == "chosen" else dict.fromkeys(methods, np.full(len(ys), True))
        for method, mask in tried.items():
            fit_all, ahead, names = FIT[method]
            at = np.flatnonzero(mask)
            for i, fit in zip(at, fit_all(train[at])):
                label = (method, "full" if scope == "chosen" else scope)
                if fit is None:
                    yield i, *label, False, None, None, None, None, None
                    continue
                fc = ahead(fit, steps)
                ok = bool(np.all(np.isfinite(fc)))
                rmse = float(np.sqrt(np.mean((ys[i, -n_test:] - fc) ** 2))) if test and ok else None
                if rmse is not None:
                    errors[method][i] = rmse
                yield i, *label, ok, *(fit[name] if name else None for name in names), rmse, [float(v) for v in fc] if ok else None


def _fit_batches(keys: list[str], methods: tuple[str, ...], scopes: tuple[str, ...], h: int, n_test: int):
    def run(batches):
        for batch in batches:
            rows = []
            for _, alike in batch.groupby(batch["ys"].map(len)):
                for start in range(0, len(alike), FITTED_TOGETHER):
                    part = alike.iloc[start:start + FITTED_TOGETHER]
                    own = list(part[keys].itertuples(index=False, name=None))
                    ys = np.array([np.asarray(y, dtype=float) for y in part["ys"]])
                    rows += [(*own[i], *fit) for i, *fit in _fit_alike(ys, methods, scopes, h, n_test)]
            yield pd.DataFrame(rows, columns=[*keys, *FIT_COLUMNS])
    return run


def _spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition rows by series into as many tasks as the shuffle allows.

    Model fits are CPU-bound Python work per group; an explicit partition
    count keeps adaptive execution from merging small partitions into one
    task, and the grouped operator reuses this partitioning (no second shuffle).
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def fit_series(series: DataFrame, methods=("ARIMA", "Holt"), scopes=("holdout", "full"),
               h: int = HORIZON, n_test: int = N_TEST, keys: list[str] = SERIES) -> DataFrame:
    """One row per series (n >= 5), method and scope with parameters, error and forecasts.

    scope 'full' fits all rows and forecasts h steps; scope 'holdout' fits
    the train rows of validated series and scores n_test unclipped steps.
    'chosen' after 'holdout' gives 'full' rows of the model that `select_model`
    will choose, so that each series is fitted and refitted in one task.
    """
    run = F.sort_array(F.collect_list(F.struct("period", "y")))
    x = _spread(series.select(*keys, "period", "y"), keys).groupBy(*keys).agg(run["y"].alias("ys"))
    types = {**{k: series.schema[k].dataType.simpleString() for k in keys}, **FIT_COLUMNS}
    return x.mapInPandas(_fit_batches(keys, tuple(methods), tuple(scopes), h, n_test),
                         ", ".join(f"{name} {kind}" for name, kind in types.items()))


def _explode_forecast(fits: DataFrame) -> DataFrame:
    return fits.select("*", F.posexplode("forecast").alias("_i", "_v")).withColumn(
        "step", (F.col("_i") + 1).cast("int")).withColumn(
        "period", (F.lit(LABEL_BASE) + F.col("step")).cast("int")).withColumn(
        "value", F.when(F.col("_v") < 0, F.lit(0.0)).otherwise(F.col("_v")))


def forecast_holt(fits: DataFrame) -> DataFrame:
    x = _explode_forecast(fits.where((F.col("method") == "Holt") & (F.col("scope") == "full") & F.col("ok")))
    return x.select(*SERIES, "step", "period", "value", F.col("p1").alias("alpha"), F.col("p2").alias("beta"), "sse")


def forecast_arima(fits: DataFrame) -> DataFrame:
    x = _explode_forecast(fits.where((F.col("method") == "ARIMA") & (F.col("scope") == "full") & F.col("ok")))
    return x.select(*SERIES, "step", "period", "value", F.col("p1").alias("ar"), F.col("p2").alias("ma"))


def holdout_rmse(fits: DataFrame) -> DataFrame:
    x = fits.where(F.col("scope") == "holdout")
    failed = ~F.col("ok") | F.col("rmse").isNull()
    return x.select(*SERIES, "method", F.when(~failed, F.col("rmse")).alias("rmse"), failed.alias("fit_failed"))


def select_model(eligibility: DataFrame, rmse: DataFrame) -> DataFrame:
    """Holt only when its hold-out error is strictly lower; failures count as infinite."""
    piv = rmse.groupBy(*SERIES).agg(
        F.max(F.when(F.col("method") == "ARIMA", F.col("rmse"))).alias("_ra"),
        F.max(F.when(F.col("method") == "Holt", F.col("rmse"))).alias("_rh"))
    x = eligibility.where(F.col("n_rows") >= 5).join(piv, SERIES, "left")
    validated = F.col("status") == "validated"
    holt_wins = F.col("_rh").isNotNull() & (F.col("_ra").isNull() | (F.col("_rh") < F.col("_ra")))
    method = F.when(validated & holt_wins, F.lit("Holt")).otherwise(F.lit("ARIMA"))
    both_failed = validated & F.col("_ra").isNull() & F.col("_rh").isNull()
    status = F.when(both_failed, F.lit("both_failed")).otherwise(F.col("status"))
    rmse_col = F.when(validated, F.when(method == "Holt", F.col("_rh")).otherwise(F.col("_ra")))
    return x.select(*SERIES, "n_rows", status.alias("status"), method.alias("method"), rmse_col.alias("rmse"))


def forecast_selected(choice: DataFrame, fits: DataFrame) -> DataFrame:
    """Chosen model refitted on the full history; a failed refit gives no rows."""
    full = fits.where((F.col("scope") == "full") & F.col("ok"))
    x = _explode_forecast(choice.select(*SERIES, "method").join(full, SERIES + ["method"], "inner"))
    label = F.when(F.col("method") == "ARIMA", F.lit(METHOD_LABELS["ARIMA"])).otherwise(F.lit(METHOD_LABELS["Holt"]))
    return x.select(*SERIES, "period", "value", label.alias("method"))


def error_summary(choice: DataFrame) -> DataFrame:
    v = F.col("status") == "validated"
    return choice.agg(
        F.count_if(v & F.col("rmse").isNotNull()).cast("bigint").alias("n_validated"),
        F.count_if(F.col("status") == "both_failed").cast("bigint").alias("n_failed"),
        F.avg(F.when(v, F.col("rmse"))).alias("mean_rmse"),
        F.median(F.when(v, F.col("rmse"))).alias("median_rmse"))


def method_counts(choice: DataFrame) -> DataFrame:
    return (choice.where(F.col("status") == "validated").groupBy("method")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_series"))
            .orderBy(F.col("n_series").desc(), F.col("method").asc()))


def best_fit_series(choice: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("rmse").asc(), F.col("entity").asc(), F.col("flow_type").asc()]
    top = choice.where(F.col("rmse").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *SERIES, "method", "rmse")


def approx_median_rmse(choice: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of the chosen hold-out error by Spark's streaming quantile sketch."""
    v = choice.where(F.col("status") == "validated").select("rmse")
    return v.agg(F.count(F.lit(1)).cast("bigint").alias("n_validated"),
                 F.percentile_approx("rmse", [0.25, 0.5, 0.75], accuracy).alias("_q")).select(
        "n_validated", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


FOREST_SCHEMA = "entity string, flow_type string, period int, value double"


COVARIATES = ["period", "gdp", "unemployment"]


def _gathered(rows: DataFrame, *more: str) -> DataFrame:
    """One row per series, its values of each column as an array in order of the period."""
    columns = [*COVARIATES, "y", *more]
    run = F.sort_array(F.collect_list(F.struct(*columns)))
    return _spread(rows.select(*SERIES, *columns), SERIES).groupBy(*SERIES).agg(run.alias("run")).select(
        *SERIES, *[F.col("run")[c].alias(c) for c in columns])


def _forests(n_trees: int, depth: int, seed: int, h: int):
    def run(batches):
        for batch in batches:
            keys, cases = [], []
            for row in batch.itertuples(index=False):
                X = np.column_stack([np.asarray(getattr(row, c), dtype=float) for c in COVARIATES])
                y, ahead = np.asarray(row.y, dtype=float), np.asarray(row.future, dtype=bool)
                if (~ahead).sum() < 2 or ahead.sum() != h or not (np.isfinite(X).all() and np.isfinite(y[~ahead]).all()):
                    continue
                keys.append((row.entity, row.flow_type))
                cases.append((X[~ahead], y[~ahead], X[ahead], M.stable_seed(seed, *keys[-1])))
            found = M.forest_predict_all(cases, n_trees, depth)
            yield pd.DataFrame([(*key, LABEL_BASE + step, max(value, 0.0)) for key, values in zip(keys, found)
                                for step, value in enumerate(values.tolist(), 1)], columns=[*SERIES, "period", "value"])
    return run


def forecast_forest(aligned: DataFrame, future_covariates: DataFrame, n_trees: int = 200, depth: int = 4,
                    seed: int = 42, h: int = HORIZON) -> DataFrame:
    """Seeded random forest on (year, gdp, unemployment) per series with complete covariates.

    History rows and the h horizon rows (projected covariates) of a series
    travel in one row, and the forests of many series grow together.
    """
    hist = aligned.where(F.col("complete")).select(*SERIES, "period", "y", "gdp", "unemployment",
                                                  F.lit(False).alias("future"))
    fc = (future_covariates.where(F.col("period").between(LABEL_BASE + 1, LABEL_BASE + h))
          .groupBy("entity", "period").agg(
              F.max(F.when(F.col("measure") == "gdp", F.col("value"))).alias("gdp"),
              F.max(F.when(F.col("measure") == "unemployment", F.col("value"))).alias("unemployment")))
    keys = hist.select(*SERIES).distinct()
    fut = keys.join(fc, "entity").select(*SERIES, "period", F.lit(None).cast("double").alias("y"), "gdp",
                                         "unemployment", F.lit(True).alias("future"))
    return _gathered(hist.unionByName(fut), "future").mapInPandas(_forests(n_trees, depth, seed, h), FOREST_SCHEMA)


def fact_forecast(selected: DataFrame, forest: DataFrame, entity: DataFrame) -> DataFrame:
    """Forecast fact with dense ids in order (code, type, period, series model before forest)."""
    f = forest.select(*SERIES, "period", "value", F.lit(FOREST_LABEL).alias("method"), F.lit(1).alias("_m"))
    s = selected.select(*SERIES, "period", "value", "method", F.lit(0).alias("_m"))
    x = s.unionByName(f).where(F.col("value").isNotNull() & ~F.isnan("value"))
    ent = C.broadcast_if_small(entity.select("entity_id", F.col("code").alias("entity")))
    x = x.join(ent, "entity").withColumn(
        "type_id", F.when(F.col("flow_type") == "inflow", F.lit(1)).otherwise(F.lit(2)).cast("int"))
    x = x.withColumn("_ord", F.col("period") * 2 + F.col("_m"))
    from cubewright.operators.warehouse import dense_ids
    x = dense_ids(x, ["entity", "type_id"], "_ord")
    return x.select("id", "entity_id", (F.col("period") - 2007).cast("int").alias("time_id"), "type_id",
                    C.round2_decimal(F.col("value")).alias("value"), "method")


def forecast_lookup(fact: DataFrame, entity: DataFrame, types: DataFrame, code: str | None = None,
                    flow_type: str = "inflow") -> DataFrame:
    """Published forecasts of one entity and flow type, ordered by year and method.

    Without a code, those of the first one in binary order that has any.
    """
    t = types.where(F.col("name") == flow_type).select("type_id")
    x = fact.join(F.broadcast(t), "type_id").join(C.broadcast_if_small(entity.select("entity_id", "code")), "entity_id")
    x = x.where(F.col("code") == code) if code is not None else x.join(x.agg(F.min("code").alias("code")), "code", "left_semi")
    return x.select("code", (F.col("time_id") + 2007).cast("int").alias("period"), "method", "value").orderBy(
        "period", "method")


def forecast_revisions(old: DataFrame, new: DataFrame, entity: DataFrame, types: DataFrame,
                       old_created: datetime, new_created: datetime) -> DataFrame:
    """Two published forecast sets side by side, per entity, flow type, year and kind of model.

    The kind is 'forest' or 'series' (ARIMA or Holt), so a series whose chosen
    model changed stays one row. A side without the row is null.
    """
    codes = C.broadcast_if_small(entity.select("entity_id", "code"))
    flows = F.broadcast(types.select("type_id", F.col("name").alias("flow_type")))
    keys = ["code", "flow_type", "period", "kind"]

    def side(fact, prefix):
        kind = F.when(F.col("method") == FOREST_LABEL, "forest").otherwise("series")
        return fact.join(codes, "entity_id").join(flows, "type_id").select(
            "code", "flow_type", (F.col("time_id") + 2007).cast("int").alias("period"), kind.alias("kind"),
            F.col("method").alias(f"{prefix}_method"), F.col("value").alias(f"{prefix}_value"))

    return side(old, "old").join(side(new, "new"), keys, "full").select(
        *keys, "old_method", "old_value", "new_method", "new_value",
        F.lit(old_created).cast("timestamp").alias("old_created_at"), F.lit(new_created).cast("timestamp").alias("new_created_at"))


def _series_sql(select: str) -> str:
    from cubewright.operators.star import _warehouse_sql
    return _warehouse_sql(", series AS (SELECT f.geo AS entity, f.measure AS flow_type, f.period, f.filled AS y "
                          "FROM filled f JOIN dim_entity e ON e.code = f.geo "
                          "WHERE f.measure IN ('inflow', 'outflow'))\n" + select)


# DuckDB statements for the series bookkeeping around the model fits.
SERIES_ELIGIBILITY_SQL = _series_sql(
    "SELECT entity, flow_type, count(*) AS n_rows, CASE WHEN count(*) < 5 THEN 'skipped' "
    "WHEN count(*) < 7 THEN 'unvalidated' ELSE 'validated' END AS status FROM series GROUP BY entity, flow_type")
HOLDOUT_SPLIT_SQL = _series_sql(
    "SELECT entity, flow_type, period, y, CASE WHEN rk <= 3 THEN 'test' ELSE 'train' END AS part FROM ("
    "SELECT *, row_number() OVER (PARTITION BY entity, flow_type ORDER BY period DESC) AS rk, "
    "count(*) OVER (PARTITION BY entity, flow_type) AS n FROM series) WHERE n >= 7")
