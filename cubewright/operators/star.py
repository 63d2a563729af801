"""Star joins over the warehouse and the panel built from them.

Dimension sides are broadcast after a size check. The wide panel is one
conditional aggregation over the stacked measures rather than a chain of
four joins, so it costs a single shuffle on (code, period).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.functions import columns as C

MEASURES = ["inflow", "outflow", "population", "gdp", "unemployment"]


def star_flow(fact: DataFrame, entity: DataFrame, time: DataFrame, types: DataFrame) -> DataFrame:
    """Migration fact rows with entity code, name, region, year and flow type."""
    e = C.broadcast_if_small(entity.select("entity_id", "code", "name", "region"))
    t = F.broadcast(time.select("time_id", "period"))
    y = F.broadcast(types.select("type_id", F.col("name").alias("flow_type")))
    return (fact.join(e, "entity_id").join(t, "time_id").join(y, "type_id")
            .select("code", "name", "region", "period", "flow_type", "amount"))


def star_indicator(fact: DataFrame, entity: DataFrame, time: DataFrame, indicators: DataFrame) -> DataFrame:
    """Indicator fact rows with entity code, year and indicator name; value as double."""
    e = C.broadcast_if_small(entity.select("entity_id", "code"))
    t = F.broadcast(time.select("time_id", "period"))
    i = F.broadcast(indicators.select("indicator_id", F.col("name").alias("indicator")))
    return (fact.join(e, "entity_id").join(t, "time_id").join(i, "indicator_id")
            .select("code", "period", "indicator", F.col("value").cast("double").alias("value")))


def wide_panel(flows: DataFrame, indicators: DataFrame) -> DataFrame:
    """One row per (entity, period) having all five measures, plus net and rates per 1,000."""
    stacked = flows.select("code", "period", F.col("flow_type").alias("measure"),
                           F.col("amount").alias("count"), F.lit(None).cast("double").alias("value")).unionByName(
        indicators.select("code", "period", F.col("indicator").alias("measure"),
                          F.lit(None).cast("bigint").alias("count"), "value"))
    aggs = []
    for m in MEASURES:
        src = "count" if m in ("inflow", "outflow") else "value"
        aggs.append(F.max(F.when(F.col("measure") == m, F.col(src))).alias(m))
        aggs.append(F.count_if(F.col("measure") == m).alias(f"_has_{m}"))
    g = stacked.groupBy("code", "period").agg(*aggs)
    g = g.where(" AND ".join(f"_has_{m} > 0" for m in MEASURES))
    pop = F.col("population")

    def per_1000(c):
        return F.when(pop.isNotNull() & (pop != 0), F.lit(1000.0) * F.col(c).cast("double") / pop)

    net = F.try_subtract(F.col("inflow"), F.col("outflow"))
    return g.select(
        F.col("code").alias("entity"), "period", "inflow", "outflow", net.alias("net"), "gdp", "unemployment",
        "population", per_1000("inflow").alias("inflow_per_1000"), per_1000("outflow").alias("outflow_per_1000"),
        F.when(pop.isNotNull() & (pop != 0), F.lit(1000.0) * net.cast("double") / pop).alias("net_per_1000"))


def net_balance(fact: DataFrame, types: DataFrame, *more: str) -> DataFrame:
    """Inflow, outflow and net per (entity, time) and the columns named in `more`, by conditional sums over all sources."""
    y = F.broadcast(types.select("type_id", F.col("name").alias("_type")))
    x = fact.join(y, "type_id")
    inflow = F.sum(F.when(F.col("_type") == "inflow", F.col("amount")).otherwise(F.lit(0)))
    outflow = F.sum(F.when(F.col("_type") == "outflow", F.col("amount")).otherwise(F.lit(0)))
    g = (x.where(F.col("_type").isin("inflow", "outflow")).groupBy(*more, "entity_id", "time_id")
         .agg(inflow.cast("bigint").alias("inflow"), outflow.cast("bigint").alias("outflow")))
    return g.withColumn("net", F.try_subtract(F.col("inflow"), F.col("outflow")))


def net_balance_for_entity(view: DataFrame, entity_id: int | None = None) -> DataFrame:
    """Rows of one entity, by default of the smallest id that has any."""
    if entity_id is None:
        return view.join(view.agg(F.min("entity_id").alias("entity_id")), "entity_id", "left_semi")
    return view.where(F.col("entity_id") == entity_id)


def preview_facts(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n fact rows with the smallest surrogate id."""
    return fact.orderBy("id").limit(n)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, one short aggregate each."""
    from functools import reduce
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _warehouse_sql(select: str) -> str:
    from cubewright.operators.cubes import _WITH
    from cubewright.operators.warehouse import WAREHOUSE_CTES
    return _WITH + "," + WAREHOUSE_CTES + "\n" + select


# DuckDB statements for the dimensional model and its joins.
DIM_ENTITY_SQL = _warehouse_sql("SELECT * FROM dim_entity")
FACT_FLOW_SQL = _warehouse_sql("SELECT * FROM fact_flow")
FACT_INDICATOR_SQL = _warehouse_sql("SELECT * FROM fact_indicator")
STAR_FLOW_SQL = _warehouse_sql("SELECT * FROM star_flow")
STAR_INDICATOR_SQL = _warehouse_sql("SELECT * FROM star_indicator")
WIDE_PANEL_SQL = _warehouse_sql(
    "SELECT entity, period, inflow, outflow, net, gdp, unemployment, population, inflow_per_1000, "
    "outflow_per_1000, net_per_1000 FROM wide_panel")
NET_BALANCE_SQL = _warehouse_sql("SELECT entity_id, time_id, inflow, outflow, inflow - outflow AS net FROM net_balance")
NET_BALANCE_FOR_ENTITY_SQL = _warehouse_sql(
    "SELECT entity_id, time_id, inflow, outflow, inflow - outflow AS net FROM net_balance "
    "WHERE entity_id = (SELECT min(entity_id) FROM net_balance)")
PREVIEW_FACTS_SQL = _warehouse_sql("SELECT * FROM fact_flow ORDER BY id LIMIT 10")
TABLE_COUNTS_SQL = _warehouse_sql("""
SELECT 'dim_entity' AS table_name, count(*) AS row_count FROM dim_entity
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_flow_type', count(*) FROM dataset_specs WHERE kind = 'flow'
UNION ALL SELECT 'dim_source', count(*) FROM dataset_specs
UNION ALL SELECT 'dim_indicator', count(*) FROM dataset_specs WHERE kind = 'indicator'
UNION ALL SELECT 'fact_flow', count(*) FROM fact_flow
UNION ALL SELECT 'fact_indicator', count(*) FROM fact_indicator""")
