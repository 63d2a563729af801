"""Dimensions and facts of the panel warehouse.

Dimensions are small and derived from reference tables; facts are keyed by
broadcast lookups of those dimensions. Dense surrogate ids follow a declared
order without a global single-task window over fact rows: rows are numbered
within their series and offset by a running sum over the series counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright.functions import columns as C

FLOW_TYPES = {"inflow": 1, "outflow": 2}
INDICATORS = {"population": 1, "gdp": 2, "unemployment": 3}
BASE_YEAR = 2007


def _code_map(col: str, mapping: dict[str, int]):
    expr = None
    for name, code in mapping.items():
        expr = (F.when(F.col(col) == name, F.lit(code)) if expr is None
                else expr.when(F.col(col) == name, F.lit(code)))
    return expr.cast("int")


def dim_entity(geo: DataFrame) -> DataFrame:
    """Member units with ids ranked by code in binary order, from 1."""
    iso = F.col("member_since").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    joined = F.when(iso, F.try_to_timestamp(F.col("member_since"), F.lit("yyyy-MM-dd")).cast("date"))
    w = Window.orderBy(F.col("geo"))
    return (geo.where(F.col("is_member"))
            .select(F.row_number().over(w).cast("int").alias("entity_id"), "name",
                    F.col("geo").alias("code"), F.col("region_group").alias("region"),
                    joined.alias("joined_on")))


def dim_time(spark: SparkSession, first: int = 2008, last: int = 2024) -> DataFrame:
    """One row per year; time_id = year - 2007."""
    return spark.range(first, last + 1).select(
        (F.col("id") - BASE_YEAR).cast("int").alias("time_id"), F.col("id").cast("int").alias("period"),
        F.lit(None).cast("int").alias("quarter"), F.lit(None).cast("int").alias("month"))


def extend_time_dim(time: DataFrame, first: int = 2025, last: int = 2029) -> DataFrame:
    """Horizon years missing from the time dimension, ready to append."""
    spark = time.sparkSession
    horizon = dim_time(spark, first, last)
    return horizon.join(time.select("period"), "period", "left_anti").select("time_id", "period", "quarter", "month")


def dim_flow_type(specs: DataFrame) -> DataFrame:
    return specs.where(F.col("kind") == "flow").select(
        _code_map("measure", FLOW_TYPES).alias("type_id"), F.col("measure").alias("name"),
        F.lit("migration flow").alias("category"))


def dim_source(specs: DataFrame) -> DataFrame:
    text = F.array_join(F.transform("filter", lambda f: F.concat(f["dim"], F.lit("="), f["value"])), ", ")
    return specs.select(F.col("source_id").cast("int").alias("source_id"), F.col("description").alias("name"),
                        "dataset", "kind", text.alias("filter_text"))


def dim_indicator(specs: DataFrame) -> DataFrame:
    return specs.where(F.col("kind") == "indicator").select(
        _code_map("measure", INDICATORS).alias("indicator_id"), F.col("measure").alias("name"),
        "unit", "description")


def dense_ids(df: DataFrame, groups: list[str], within: str, out: str = "id") -> DataFrame:
    """Ids 1, 2, ... without gaps in the order (groups..., within).

    Each row is numbered inside its group (groups are short series), and
    each group is offset by the rows of all groups before it. Only the
    per-group counts, one row per series, pass through an ordered window.
    """
    counts = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*groups).orderBy(within)
    return (df.join(offsets, groups, "inner")
            .withColumn(out, (F.col("_off") + F.row_number().over(inner)).cast("bigint")).drop("_off"))


def _keyed(filled: DataFrame, specs: DataFrame, entity: DataFrame, time: DataFrame,
           measure_col: str, mapping: dict[str, int]) -> DataFrame:
    spec = F.broadcast(specs.select("dataset", F.col("source_id").cast("int").alias("source_id")))
    ent = C.broadcast_if_small(entity.select("entity_id", F.col("code").alias("geo")))
    tim = F.broadcast(time.select("time_id", "period"))
    x = filled.where(F.col("measure").isin(list(mapping))).withColumn(measure_col, _code_map("measure", mapping))
    return x.join(spec, "dataset", "inner").join(ent, "geo", "inner").join(tim, "period", "inner")


def flow_rows(filled: DataFrame, specs: DataFrame, entity: DataFrame, time: DataFrame) -> DataFrame:
    """Rounded filled counts keyed to the dimensions, not yet numbered."""
    x = _keyed(filled, specs, entity, time, "type_id", FLOW_TYPES)
    return x.withColumn("amount", C.rint_long(F.col("filled"))).withColumn("_raw", F.rint(F.col("filled")))


def fact_flow(filled: DataFrame, specs: DataFrame, entity: DataFrame, time: DataFrame,
              keep_raw: bool = False) -> DataFrame:
    """Migration fact: rounded filled counts keyed to the dimensions."""
    x = dense_ids(flow_rows(filled, specs, entity, time), ["type_id", "geo"], "period")
    cols = ["id", "entity_id", "time_id", "type_id", "source_id", "amount", "is_imputed", "flag"]
    return x.select(*cols, *(["_raw"] if keep_raw else []))


def fact_indicator(filled: DataFrame, specs: DataFrame, entity: DataFrame, time: DataFrame,
                   keep_raw: bool = False) -> DataFrame:
    """Indicator fact: filled values as two-place decimals keyed to the dimensions."""
    x = _keyed(filled, specs, entity, time, "indicator_id", INDICATORS)
    rounded = F.rint(F.col("filled") * 100.0) / 100.0
    x = x.withColumn("value", rounded.try_cast("decimal(18,2)")).withColumn("_raw", rounded)
    x = dense_ids(x, ["indicator_id", "geo"], "period")
    cols = ["id", "entity_id", "time_id", "indicator_id", "source_id", "value", "is_imputed", "flag"]
    return x.select(*cols, *(["_raw"] if keep_raw else []))


# DuckDB common table expressions building dimensions and facts on top of the
# gap-filled panel (`filled`) of the cube statements.
WAREHOUSE_CTES = r"""
dim_entity AS (
  SELECT CAST(row_number() OVER (ORDER BY geo) AS INT) AS entity_id, name, geo AS code, region_group AS region,
         CASE WHEN regexp_full_match(member_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(member_since AS DATE) END AS joined_on
  FROM geo_units WHERE is_member),
dim_time AS (
  SELECT CAST(p - 2007 AS INT) AS time_id, CAST(p AS INT) AS period, CAST(NULL AS INT) AS quarter,
         CAST(NULL AS INT) AS month FROM range(2008, 2025) t(p)),
keyed AS (
  SELECT f.*, e.entity_id, t.time_id, s.source_id,
         CASE f.measure WHEN 'inflow' THEN 1 WHEN 'outflow' THEN 2 END AS type_id,
         CASE f.measure WHEN 'population' THEN 1 WHEN 'gdp' THEN 2 WHEN 'unemployment' THEN 3 END AS indicator_id
  FROM filled f JOIN dataset_specs s USING (dataset) JOIN dim_entity e ON e.code = f.geo
       JOIN dim_time t USING (period)),
fact_flow AS (
  SELECT CAST(row_number() OVER (ORDER BY type_id, geo, period) AS BIGINT) AS id, entity_id, time_id,
         CAST(type_id AS INT) AS type_id, source_id,
         CAST(round_even(filled, 0) AS BIGINT) AS amount, is_imputed, flag
  FROM keyed WHERE type_id IS NOT NULL),
fact_indicator AS (
  SELECT CAST(row_number() OVER (ORDER BY indicator_id, geo, period) AS BIGINT) AS id, entity_id, time_id,
         CAST(indicator_id AS INT) AS indicator_id, source_id,
         CAST(round_even(filled * 100, 0) / 100 AS DECIMAL(18, 2)) AS value, is_imputed, flag
  FROM keyed WHERE indicator_id IS NOT NULL),
star_flow AS (
  SELECT e.code, e.name, e.region, t.period, CASE f.type_id WHEN 1 THEN 'inflow' ELSE 'outflow' END AS flow_type,
         f.amount
  FROM fact_flow f JOIN dim_entity e USING (entity_id) JOIN dim_time t USING (time_id)),
star_indicator AS (
  SELECT e.code, t.period,
         CASE f.indicator_id WHEN 1 THEN 'population' WHEN 2 THEN 'gdp' ELSE 'unemployment' END AS indicator,
         CAST(f.value AS DOUBLE) AS value
  FROM fact_indicator f JOIN dim_entity e USING (entity_id) JOIN dim_time t USING (time_id)),
wide AS (
  SELECT i.code AS entity, i.period, i.amount AS inflow, o.amount AS outflow, i.amount - o.amount AS net,
         g.value AS gdp, u.value AS unemployment, p.value AS population
  FROM (SELECT * FROM star_flow WHERE flow_type = 'inflow') i
  JOIN (SELECT * FROM star_flow WHERE flow_type = 'outflow') o USING (code, period)
  JOIN (SELECT * FROM star_indicator WHERE indicator = 'population') p USING (code, period)
  JOIN (SELECT * FROM star_indicator WHERE indicator = 'gdp') g USING (code, period)
  JOIN (SELECT * FROM star_indicator WHERE indicator = 'unemployment') u USING (code, period)),
wide_panel AS (
  SELECT *, CASE WHEN population <> 0 THEN 1000.0 * inflow / population END AS inflow_per_1000,
         CASE WHEN population <> 0 THEN 1000.0 * outflow / population END AS outflow_per_1000,
         CASE WHEN population <> 0 THEN 1000.0 * net / population END AS net_per_1000
  FROM wide),
net_balance AS (
  SELECT entity_id, time_id,
         CAST(sum(CASE WHEN type_id = 1 THEN amount ELSE 0 END) AS BIGINT) AS inflow,
         CAST(sum(CASE WHEN type_id = 2 THEN amount ELSE 0 END) AS BIGINT) AS outflow
  FROM fact_flow GROUP BY entity_id, time_id)"""

# DuckDB statements for the catalogue dimensions and the horizon extension.
DIM_FLOW_TYPE_SQL = """
SELECT CAST(CASE measure WHEN 'inflow' THEN 1 WHEN 'outflow' THEN 2 END AS INT) AS type_id, measure AS name,
       'migration flow' AS category FROM dataset_specs WHERE kind = 'flow'"""
DIM_SOURCE_SQL = """
SELECT source_id, description AS name, dataset, kind,
       array_to_string(list_transform(filter, lambda f: f.dim || '=' || f.value), ', ') AS filter_text
FROM dataset_specs"""
DIM_INDICATOR_SQL = """
SELECT CAST(CASE measure WHEN 'population' THEN 1 WHEN 'gdp' THEN 2 WHEN 'unemployment' THEN 3 END AS INT)
       AS indicator_id, measure AS name, unit, description FROM dataset_specs WHERE kind = 'indicator'"""
EXTEND_TIME_DIM_SQL = """
SELECT CAST(p - 2007 AS INT) AS time_id, CAST(p AS INT) AS period, CAST(NULL AS INT) AS quarter,
       CAST(NULL AS INT) AS month
FROM range(2025, 2030) t(p) WHERE p NOT IN (SELECT period FROM time_periods)"""
