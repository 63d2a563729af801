"""How well the forecasts would have done: model errors after each month's deliveries, and the forest's."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.functions import series_models as M
from cubewright.functions.shipping import ship_by_value
from cubewright.operators import forecast, gaps

ship_by_value(sys.modules[__name__])

SERIES = forecast.SERIES
QUANTILES = {"min_rmse": 0.0, "q25_rmse": 0.25, "median_rmse": 0.5, "q75_rmse": 0.75, "max_rmse": 1.0}


def series_by_month(history: DataFrame, files: DataFrame) -> DataFrame:
    """Filled migration series as known at the end of every month with deliveries.

    Returns (vintage, entity, flow_type, period, y); the vintage is the month's first day.
    """
    months = files.select(F.trunc("received_at", "month").alias("vintage")).distinct()
    end = F.add_months("vintage", 1)
    flows = history.where(F.col("measure").isin("inflow", "outflow"))
    known = flows.join(F.broadcast(months), (F.col("known_from") < end) & (F.col("known_to").isNull() | (F.col("known_to") >= end)))
    filled = gaps.interpolate(known, ["vintage", *gaps.SERIES])
    return filled.select("vintage", F.col("geo").alias("entity"), F.col("measure").alias("flow_type"), "period", F.col("filled").alias("y"))


def forecast_accuracy_by_method(series: DataFrame) -> DataFrame:
    """Distribution of hold-out errors per vintage, flow type and model, over the series of `series_by_month`.

    A series is fitted once for each different run of values that it had, and
    the errors serve all vintages with those values.
    """
    runs = series.groupBy("vintage", *SERIES).agg(F.sort_array(F.collect_list(F.struct("period", "y"))).alias("run"))
    versions = runs.groupBy(*SERIES, "run").agg(F.min("vintage").alias("since"), F.collect_list("vintage").alias("vintages"))
    keys = [*SERIES, "since"]
    fits = forecast.fit_series(versions.select(*keys, F.inline("run")), scopes=("holdout",), keys=keys)
    errors = fits.select(*keys, "method", F.when(F.col("ok"), F.col("rmse")).alias("rmse"))
    x = errors.join(versions.select(*keys, "vintages"), keys).withColumn("vintage", F.explode("vintages"))
    return x.groupBy("vintage", "flow_type", "method").agg(
        F.count("*").alias("n_series"), F.count_if(F.col("rmse").isNull()).alias("n_failed"), F.avg("rmse").alias("mean_rmse"),
        *[F.percentile("rmse", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def _trend(periods: np.ndarray, values: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Least-squares line through the values, read at the periods ahead."""
    centre = periods.mean()
    slope = ((periods - centre) * values).sum() / ((periods - centre) ** 2).sum()
    return values.mean() + slope * (ahead - centre)


def _forest_errors(n_trees: int, depth: int, seed: int):
    def run(batches):
        for batch in batches:
            tests, cases = [], []
            for row in batch.itertuples(index=False):
                period, gdp, jobless, y = (np.asarray(a, dtype=float) for a in (row.period, row.gdp, row.unemployment, row.y))
                test = np.asarray(row.part) == "test"
                periods, ahead = period[~test], period[test]
                later = np.column_stack([ahead, _trend(periods, gdp[~test], ahead), np.maximum(_trend(periods, jobless[~test], ahead), 0)])
                tests.append((row.entity, row.flow_type, ahead, y[test]))
                cases.append((np.column_stack([period, gdp, jobless])[~test], y[~test], later,
                              M.stable_seed(seed, row.entity, row.flow_type)))
            rows = []
            for (entity, flow, periods, actual), (_, known, _, _), guess in zip(tests, cases, M.forest_predict_all(cases, n_trees, depth)):
                # A mean of training values lies among them, but for rounding.
                guess = np.clip(guess, known.min(), known.max())
                error = float(np.sqrt(np.mean((actual - guess) ** 2)))
                rows += [(entity, flow, int(p), a, g, error) for p, a, g in zip(periods, actual.tolist(), guess.tolist())]
            yield pd.DataFrame(rows, columns=[*SERIES, "period", "actual", "forecast", "forest_rmse"])
    return run


def backtest_forest(split: DataFrame, aligned: DataFrame, choice: DataFrame, n_trees: int = 200, depth: int = 4,
                    seed: int = 42) -> DataFrame:
    """Forest forecasts of each series' test years, learnt from its training years alone.

    GDP and unemployment of the test years are projected from the training
    years too. Series with a missing value or covariate are left out. The
    error of the chosen series model stands beside the forest's.
    """
    whole = aligned.groupBy(*SERIES).agg((F.min("complete") & (F.count("y") == F.count("*"))).alias("whole")).where("whole")
    rows = (split.join(aligned.select(*SERIES, "period", "gdp", "unemployment"), [*SERIES, "period"])
            .join(whole.select(*SERIES), SERIES, "left_semi"))
    tested = forecast._gathered(rows, "part").mapInPandas(
        _forest_errors(n_trees, depth, seed),
        "entity string, flow_type string, period int, actual double, forecast double, forest_rmse double")
    return tested.join(choice.select(*SERIES, F.col("rmse").alias("chosen_rmse")), SERIES, "left")
