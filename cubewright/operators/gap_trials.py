"""How good are filled-in values? Known observations are hidden, filled again and compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.operators import cubes
from cubewright.operators.gaps import SERIES

GAP_LENGTHS = (1, 2, 3)


def gap_fill_accuracy(obs: DataFrame, lengths: tuple[int, ...] = GAP_LENGTHS) -> DataFrame:
    """Errors of gap filling per dataset, length of the gap and its place in the series.

    Every run of known values is hidden once, overlapping runs included, and
    filled from what is left of its series: on a line between the values around
    it, or with the nearest one at either end ('start', 'end'). Runs that leave
    nothing known are passed over.
    """
    up = Window.partitionBy(*SERIES).orderBy("period")
    down = Window.partitionBy(*SERIES).orderBy(F.desc("period"))
    known = F.when(F.col("value").isNotNull(), F.struct("pos", "value"))

    def run(length: int) -> F.Column:
        return F.struct(F.lit(length).alias("gap_length"), F.collect_list("value").over(up.rowsBetween(0, length - 1)).alias("hidden"),
                        F.last(known, True).over(down.rowsBetween(Window.unboundedPreceding, -length)).alias("after"))

    runs = (obs.withColumn("pos", F.row_number().over(up))
            .select("dataset", "measure", "pos", F.last(known, True).over(up.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                    F.array(*[run(n) for n in lengths]).alias("runs"))
            .select("dataset", "measure", "pos", "before", F.inline("runs"))
            .where((F.size("hidden") == F.col("gap_length")) & (F.col("before").isNotNull() | F.col("after").isNotNull())))
    a, i, b, j = (F.col(c) for c in ("before.value", "before.pos", "after.value", "after.pos"))
    rows = runs.select("*", F.posexplode("hidden").alias("step", "value"))
    filled = F.coalesce(a + (b - a) * (F.col("pos") + F.col("step") - i) / (j - i), a, b)
    place = F.when(i.isNull(), "start").when(j.isNull(), "end").otherwise("inside")
    return (rows.select("dataset", "measure", "gap_length", place.alias("place"), "value", (filled - F.col("value")).alias("error"))
            .groupBy("dataset", "measure", "gap_length", "place")
            .agg(F.count("*").alias("n_values"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error"),
                 F.try_divide(F.sum(F.abs("error")), F.sum(F.abs("value"))).alias("relative_error")))


# DuckDB statement: every run beside all rows of its series.
GAP_FILL_ACCURACY_SQL = cubes._WITH + """
, runs AS (
  SELECT s.dataset, s.measure, s.geo, s.pos AS p, g,
         count(r.value) FILTER (r.pos BETWEEN s.pos AND s.pos + g - 1) AS n,
         max(r.pos) FILTER (r.pos < s.pos) AS i, arg_max(r.value, r.pos) FILTER (r.pos < s.pos) AS a,
         min(r.pos) FILTER (r.pos >= s.pos + g) AS j, arg_min(r.value, r.pos) FILTER (r.pos >= s.pos + g) AS b
  FROM ordered s CROSS JOIN range(1, 4) t(g) JOIN ordered r ON r.dataset = s.dataset AND r.geo = s.geo AND r.value IS NOT NULL
  GROUP BY ALL),
errors AS (
  SELECT h.dataset, h.measure, g, r.value, CASE WHEN i IS NULL THEN 'start' WHEN j IS NULL THEN 'end' ELSE 'inside' END AS place,
         coalesce(a + (b - a) * (r.pos - i) / (j - i), a, b) - r.value AS error
  FROM runs h JOIN ordered r ON r.dataset = h.dataset AND r.geo = h.geo AND r.pos BETWEEN p AND p + g - 1
  WHERE n = g AND (i IS NOT NULL OR j IS NOT NULL))
SELECT dataset, measure, CAST(g AS INT) AS gap_length, place, count(*) AS n_values, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error, sum(abs(error)) / nullif(sum(abs(value)), 0) AS relative_error
FROM errors GROUP BY ALL"""
