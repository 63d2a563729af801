"""Statistics against worked values and brute-force NumPy."""

import math

import numpy as np
import pytest
from cubewright.operators import trends

PROFILE_SCHEMA = ("entity string, inflow_per_1000 double, outflow_per_1000 double, net_per_1000 double, "
                  "gdp double, unemployment double")


def _profile(spark, rows):
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def test_trends(spark):
    panel = spark.createDataFrame(
        [("A", 2008, 10, 5, 5), ("A", 2024, 30, None, 20), ("B", 2008, None, 5, None), ("B", 2024, 10, 5, 5)],
        "entity string, period int, inflow long, outflow long, net long")
    totals = {r.period: (r.inflow, r.outflow, r.net) for r in trends.period_totals(panel).collect()}
    assert totals == {2008: (10, 10, 5), 2024: (40, 5, 25)}
    change = {r.measure: r.pct_change for r in trends.endpoint_change(trends.period_totals(panel)).collect()}
    assert change["inflow"] == pytest.approx(300.0) and change["outflow"] == pytest.approx(-50.0)
    means = trends.recent_net_mean(panel, 2024, 2024)
    top = trends.top_net_entities(means, k=5).collect()
    assert [(r.rank, r.entity) for r in top] == [(1, "A"), (2, "B")]
