"""Trend summaries of the wide panel: totals, changes, recent means, top entities, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_MEASURES = ["inflow", "outflow", "net", "gdp", "unemployment",
                    "inflow_per_1000", "outflow_per_1000", "net_per_1000"]


def period_totals(panel: DataFrame) -> DataFrame:
    """Yearly sums of inflow, outflow and net, each skipping its own nulls, 0 when all are null."""
    return panel.groupBy("period").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("inflow", "outflow", "net")])


def endpoint_change(totals: DataFrame, first: int = 2008, last: int = 2024) -> DataFrame:
    """Percentage change of total inflow and outflow between two years."""
    rows = []
    for m in ("inflow", "outflow"):
        rows.append(totals.agg(
            F.max(F.when(F.col("period") == first, F.col(m))).alias("first_value"),
            F.max(F.when(F.col("period") == last, F.col(m))).alias("last_value")).select(
            F.lit(m).alias("measure"), F.col("first_value").cast("bigint"), F.col("last_value").cast("bigint")))
    x = rows[0].unionByName(rows[1])
    fv, lv = F.col("first_value").cast("double"), F.col("last_value").cast("double")
    pct = F.when(fv.isNotNull() & lv.isNotNull() & (fv != 0), F.lit(100.0) * (lv / fv - F.lit(1.0)))
    return x.withColumn("pct_change", pct)


def recent_net_mean(panel: DataFrame, start: int = 2022, end: int = 2024) -> DataFrame:
    return (panel.where(F.col("period").between(start, end)).groupBy("entity")
            .agg(F.avg("net").alias("mean_net"), F.count(F.lit(1)).cast("bigint").alias("n_periods")))


def top_net_entities(means: DataFrame, k: int = 5) -> DataFrame:
    """The k entities with the greatest mean net (nulls last, ties by code)."""
    top = means.orderBy(F.col("mean_net").desc_nulls_last(), F.col("entity").asc()).limit(k)
    w = Window.orderBy(F.col("mean_net").desc_nulls_last(), F.col("entity").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "entity", "mean_net")


def top_entity_history(panel: DataFrame, top: DataFrame) -> DataFrame:
    t = F.broadcast(top.select("rank", "entity"))
    return panel.join(t, "entity").select("rank", "entity", "period", "net", "net_per_1000")


def entity_profile(panel: DataFrame) -> DataFrame:
    """Per-entity means of the yearly measures (means of yearly rates, not ratios of sums)."""
    return panel.groupBy("entity").agg(
        *[F.avg(c).cast("double").alias(c) for c in PROFILE_MEASURES],
        F.count(F.lit(1)).cast("bigint").alias("n_periods"))


def _panel_sql(select: str) -> str:
    from cubewright.operators.star import _warehouse_sql
    return _warehouse_sql(select)


# DuckDB statements for the trend summaries of the wide panel.
PERIOD_TOTALS_SQL = _panel_sql(
    "SELECT period, CAST(coalesce(sum(inflow), 0) AS BIGINT) AS inflow, "
    "CAST(coalesce(sum(outflow), 0) AS BIGINT) AS outflow, CAST(coalesce(sum(net), 0) AS BIGINT) AS net "
    "FROM wide_panel GROUP BY period")
RECENT_NET_MEAN_SQL = _panel_sql(
    "SELECT entity, avg(net) AS mean_net, count(*) AS n_periods FROM wide_panel "
    "WHERE period BETWEEN 2022 AND 2024 GROUP BY entity")
ENTITY_PROFILE_SQL = _panel_sql(
    "SELECT entity, avg(inflow) AS inflow, avg(outflow) AS outflow, avg(net) AS net, avg(gdp) AS gdp, "
    "avg(unemployment) AS unemployment, avg(inflow_per_1000) AS inflow_per_1000, "
    "avg(outflow_per_1000) AS outflow_per_1000, avg(net_per_1000) AS net_per_1000, count(*) AS n_periods "
    "FROM wide_panel GROUP BY entity")
TOP_NET_ENTITIES_SQL = _panel_sql(
    "SELECT CAST(row_number() OVER (ORDER BY mean_net DESC NULLS LAST, entity) AS INT) AS rank, entity, mean_net "
    "FROM (SELECT entity, avg(net) AS mean_net FROM wide_panel WHERE period BETWEEN 2022 AND 2024 GROUP BY entity) "
    "ORDER BY rank LIMIT 5")
ENDPOINT_CHANGE_SQL = _panel_sql("""
, totals AS (SELECT period, CAST(coalesce(sum(inflow), 0) AS BIGINT) AS inflow,
                    CAST(coalesce(sum(outflow), 0) AS BIGINT) AS outflow FROM wide_panel GROUP BY period),
ends AS (
  SELECT 'inflow' AS measure, max(CASE WHEN period = 2008 THEN inflow END) AS first_value,
         max(CASE WHEN period = 2024 THEN inflow END) AS last_value FROM totals
  UNION ALL
  SELECT 'outflow', max(CASE WHEN period = 2008 THEN outflow END), max(CASE WHEN period = 2024 THEN outflow END)
  FROM totals)
SELECT measure, first_value, last_value,
       CASE WHEN first_value <> 0 THEN 100.0 * (CAST(last_value AS DOUBLE) / first_value - 1) END AS pct_change
FROM ends""")
TOP_ENTITY_HISTORY_SQL = _panel_sql("""
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY mean_net DESC NULLS LAST, entity) AS INT) AS rank, entity
  FROM (SELECT entity, avg(net) AS mean_net FROM wide_panel WHERE period BETWEEN 2022 AND 2024 GROUP BY entity)
  ORDER BY rank LIMIT 5)
SELECT t.rank, w.entity, w.period, w.net, w.net_per_1000 FROM wide_panel w JOIN top t USING (entity)""")
