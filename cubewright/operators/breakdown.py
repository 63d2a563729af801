"""Who migrates: the lines beside each headline series, which split it by one dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.functions import columns as C
from cubewright.operators import cubes

SPLITS = ("sex", "age", "citizen")


def flow_breakdown(dl: DataFrame, specs: DataFrame, geo: DataFrame, observations: DataFrame,
                   splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Yearly flows of member units by category, with their share of the headline value.

    A line counts when it meets its dataset's filter in every dimension but one
    of `splits`. Lines that repeat change nothing; where repeats differ in
    value, the amount is null. Categories may overlap, so shares need not add
    up to one. Gaps are not filled.
    """
    flows = F.broadcast(specs.where("kind = 'flow'").select("dataset", "measure", "filter"))
    missed = F.filter(F.transform("filter", lambda f: F.struct(
        f["dim"].alias("dimension"), F.get(F.col("parts"), F.array_position("dims", f["dim"]).cast("int") - 1).alias("category"),
        f["value"].alias("headline"))), lambda m: m["category"] != m["headline"])  # a dimension the file lacks has no category
    lines = (dl.join(flows, "dataset").withColumn("missed", missed)
             .where((F.size("missed") == 1) & F.get("missed", F.lit(0))["dimension"].isin(*splits))
             .join(C.broadcast_if_small(cubes.members(geo), bound=geo), "geo", "left_semi")
             .select("*", F.col("missed")[0]["dimension"].alias("dimension"), F.col("missed")[0]["category"].alias("category")))
    keys = ["dataset", "measure", "geo", "period", "dimension", "category"]
    cells = cubes.explode_cells(lines, keep=["measure", "dimension", "category"])
    # Null is a value too: min and max skip it, the count shows it.
    amounts = cells.groupBy(*keys).agg(F.min("value").alias("least"), F.max("value").alias("most"),
                                       F.count("value").alias("known"), F.count("*").alias("copies"))
    amount = F.when((F.col("least") == F.col("most")) & (F.col("known") == F.col("copies")), F.col("least"))
    totals = observations.select("dataset", "geo", "period", F.col("value").alias("total"))
    return (amounts.withColumn("amount", amount).join(totals, ["dataset", "geo", "period"], "left")
            .select("dataset", "measure", "geo", "period", "dimension", "category", "amount", "total",
                    F.try_divide("amount", "total").alias("share")))


# DuckDB statement over the common table expressions of the cube operators.
FLOW_BREAKDOWN_SQL = cubes._WITH + """
, missed AS (
  SELECT g.file_name, g.line_no, g.dataset, s.measure, g.geo,
         list_filter(s.filter, lambda f: list_position(g.dims, f.dim) > 0 AND g.parts[list_position(g.dims, f.dim)] <> f.value) AS m,
         g.dims, g.parts
  FROM dgeo g JOIN dataset_specs s USING (dataset)
  WHERE s.kind = 'flow' AND g.geo IN (SELECT geo FROM geo_units WHERE is_member)),
split AS (
  SELECT *, m[1].dim AS dimension, parts[list_position(dims, m[1].dim)] AS category FROM missed
  WHERE len(m) = 1 AND m[1].dim IN ('sex', 'age', 'citizen')),
amounts AS (
  SELECT x.dataset, x.measure, x.geo, c.period, x.dimension, x.category,
         CASE WHEN count(DISTINCT coalesce(CAST(c.value AS VARCHAR), 'null')) = 1 THEN min(c.value) END AS amount
  FROM split x JOIN cells c USING (file_name, line_no) GROUP BY ALL)
SELECT a.*, o.value AS total, CASE WHEN o.value <> 0 THEN a.amount / o.value END AS share
FROM amounts a LEFT JOIN obs o USING (dataset, geo, period)"""
