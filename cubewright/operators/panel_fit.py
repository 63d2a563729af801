"""Regression within entities over time: fixed effects for entities and periods.

Entities are as many as the data hold, periods only a few. So entity effects are
removed by subtracting each entity's means, and periods enter as columns. Tasks
add up small matrices of products over their entities; only the sums, of a size
that depends on the number of periods, reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.functions.shipping import ship_by_value
from cubewright.session import materialize

ship_by_value(sys.modules[__name__])

TERMS = ("gdp", "unemployment")
SINGULAR = 1e-10


def centred(rows: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Columns y, the regressors and one per period, less the entity's means; `rows` starts with the period."""
    columns = np.column_stack([rows[:, 1:], rows[:, :1] == periods])
    return columns - columns.mean(axis=0)


def _sum_over(entities: DataFrame, periods: np.ndarray, products: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of a size x size matrix per entity over all entities."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            for rows in batch["rows"]:
                total += products(centred(np.array([list(r) for r in rows]), periods))
        yield pd.DataFrame({"place": np.arange(size * size), "value": total.ravel()})

    sums = entities.select("rows").mapInPandas(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(size * size)
    for place, value in sums.collect():
        out[place] = value
    return out.reshape(size, size)


def panel_regression(panel: DataFrame) -> DataFrame:
    """Least squares of net_per_1000 on gdp and unemployment with entity and period effects.

    Rows lacking any of the three are left out. Standard errors allow for any
    dependence among the rows of one entity. Both are null where the regressors
    do not vary apart from each other and the effects.
    """
    spark = panel.sparkSession
    used = panel.select("entity", *[F.col(c).cast("double").alias(c) for c in ("period", "net_per_1000", *TERMS)]).dropna()
    entities = materialize(used.groupBy("entity").agg(
        F.collect_list(F.array("period", "net_per_1000", *TERMS)).alias("rows")))  # one row per year
    periods = np.array(sorted(r[0] for r in entities.select(F.explode("rows").alias("r")).select(F.col("r")[0]).distinct().collect()))
    n_entities, n_rows = entities.agg(F.count("*"), F.coalesce(F.sum(F.size("rows")), F.lit(0))).first()
    estimate, error = [None] * len(TERMS), [None] * len(TERMS)

    product = _sum_over(entities, periods, lambda x: x.T @ x, 3 + len(periods))
    by_period = np.linalg.pinv(product[3:, 3:], hermitian=True) @ product[3:, :3] if len(periods) else np.zeros((0, 3))
    left = product[:3, :3] - product[:3, 3:] @ by_period  # products of what the effects do not explain
    spread = left[1:, 1:]
    scale = np.sqrt(np.maximum(np.diag(product)[1:3], 1e-300))
    if n_rows and np.linalg.eigvalsh(spread / np.outer(scale, scale))[0] > SINGULAR:
        slope = np.linalg.solve(spread, left[1:, 0])

        def clustered(x: np.ndarray) -> np.ndarray:
            own = x[:, :3] - x[:, 3:] @ by_period
            s = own[:, 1:].T @ (own[:, 0] - own[:, 1:] @ slope)
            return np.outer(s, s)

        inverse = np.linalg.inv(spread)
        variance = inverse @ _sum_over(entities, periods, clustered, len(TERMS)) @ inverse
        estimate, error = slope.tolist(), np.sqrt(np.maximum(np.diag(variance), 0)).tolist()
    return spark.createDataFrame(
        [(t, b, e, n_rows, n_entities, len(periods)) for t, b, e in zip(TERMS, estimate, error)],
        "term string, estimate double, std_error double, n_rows bigint, n_entities bigint, n_periods bigint")
