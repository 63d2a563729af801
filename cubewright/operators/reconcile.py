"""Do the figures fit together? Regions against countries and the union, migration against population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.functions import columns as C
from cubewright.operators import cubes
from cubewright.operators.star import _warehouse_sql

UNION = "XU_ALL"
POPULATION_PARTS = {"JAN": "pop_start", "DEC": "pop_end", "NATGROW": "natural_growth"}


def country_panel(panel: DataFrame, geo: DataFrame) -> DataFrame:
    """The wide panel per country and year, summed over its regions.

    Rates are ratios of sums, and GDP and unemployment are weighted by
    population, each over the regions that have both figures. Regions without a
    country form a group of their own.
    """
    regions = geo.where("level = 2").select(F.col("geo").alias("entity"), "country")
    names = geo.select(F.col("geo").alias("country"), "name")
    people = F.col("population")

    def per_person(amount: Column, counted: str) -> Column:
        both = F.col(counted).isNotNull() & people.isNotNull()
        return F.try_divide(F.sum(F.when(both, amount)), F.sum(F.when(both, people)))

    sums = [F.sum(c).alias(c) for c in ("inflow", "outflow", "net", "population")]
    rates = [per_person(F.col(c) * 1000.0, c).alias(f"{c}_per_1000") for c in ("inflow", "outflow", "net")]
    means = [per_person(F.col(c) * people, c).alias(c) for c in ("gdp", "unemployment")]
    totals = (panel.join(C.broadcast_if_small(regions, bound=geo), "entity").groupBy("country", "period")
              .agg(F.count("*").alias("n_regions"), *sums, *rates, *means))
    return (totals.join(C.broadcast_if_small(names, bound=geo), "country", "left")
            .select("country", "name", "period", "n_regions", "inflow", "outflow", "net", "population",
                    "inflow_per_1000", "outflow_per_1000", "net_per_1000", "gdp", "unemployment"))


def union_reconciliation(dl: DataFrame, specs: DataFrame, geo: DataFrame, filled: DataFrame, aggregate: str = UNION) -> DataFrame:
    """The published total of `aggregate` beside the sum of the regions, per dataset and year.

    Copies of the published figure that differ leave it null. `imputed` tells how
    much of the sum was filled in rather than reported.
    """
    summable = specs.where(F.col("measure").isin("inflow", "outflow", "population"))
    keys = ["dataset", "measure", "period"]
    cells = cubes.explode_cells(cubes.matching_lines(dl.where(F.col("geo") == aggregate), summable), keep=["measure"])
    published = (cells.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
                 .groupBy(*keys).agg(F.count("value").alias("n_published"), F.max("value").alias("value")))
    regions = C.broadcast_if_small(geo.where("level = 2").select("geo"), bound=geo)
    summed = (filled.join(F.broadcast(summable.select("dataset")), "dataset", "left_semi").join(regions, "geo", "left_semi")
              .groupBy(*keys).agg(F.sum("filled").alias("summed"), F.count("filled").alias("n_regions"),
                                  F.sum(F.when(F.col("is_imputed"), F.col("filled"))).alias("imputed")))
    one = F.when(F.col("n_published") == 1, F.col("value"))
    return (published.join(summed, keys, "full").withColumn("published", one)
            .select(*keys, "published", F.coalesce("n_published", F.lit(0)).alias("n_published"), "summed",
                    F.coalesce("n_regions", F.lit(0)).alias("n_regions"), F.coalesce("imputed", F.lit(0.0)).alias("imputed"),
                    (F.col("summed") - F.col("published")).alias("difference"), F.try_divide("summed", "published").alias("ratio")))


def population_balance(dl: DataFrame, specs: DataFrame, geo: DataFrame, observations: DataFrame) -> DataFrame:
    """Yearly population change of member units against natural growth plus net migration.

    `residual` is what these leave unexplained; a large one points to misreported
    flows. Only reported figures count: none is filled in, and copies that differ
    are null.
    """
    stocks = specs.where("measure = 'population'").withColumn("filter", F.filter("filter", lambda f: f["dim"] != "indic"))
    part = F.get(F.col("parts"), F.array_position("dims", F.lit("indic")).cast("int") - 1)
    lines = (cubes.matching_lines(dl, stocks).withColumn("part", part).where(F.col("part").isin(*POPULATION_PARTS))
             .join(C.broadcast_if_small(cubes.members(geo), bound=geo), "geo", "left_semi"))
    cells = cubes.explode_cells(lines, keep=["part"])

    def agreed(value: Column, chosen: Column) -> Column:
        """The one value of the chosen cells, null if they differ or some are null."""
        low, high = F.min(F.when(chosen, value)), F.max(F.when(chosen, value))
        return F.when((low == high) & (F.count_if(chosen) == F.count_if(chosen & value.isNotNull())), low)

    parts = cells.groupBy("geo", "period").agg(
        *[agreed(F.col("value"), F.col("part") == code).alias(name) for code, name in POPULATION_PARTS.items()])
    flow = lambda measure: F.max(F.when(F.col("measure") == measure, F.col("value")))
    net = (observations.where(F.col("measure").isin("inflow", "outflow")).groupBy("geo", "period")
           .agg((flow("inflow") - flow("outflow")).alias("net_migration")))
    residual = F.col("pop_end") - F.col("pop_start") - F.col("natural_growth") - F.col("net_migration")
    return (parts.join(net, ["geo", "period"], "left").withColumn("residual", residual)
            .select(F.col("geo").alias("entity"), "period", *POPULATION_PARTS.values(), "net_migration", "residual",
                    F.try_divide(F.col("residual") * 1000.0, "pop_start").alias("residual_per_1000")))


# DuckDB statements over the common table expressions of the cube and warehouse operators.
COUNTRY_PANEL_SQL = _warehouse_sql("""
SELECT u.country, any_value(c.name) AS name, w.period, count(*) AS n_regions, sum(inflow) AS inflow, sum(outflow) AS outflow,
       sum(net) AS net, sum(population) AS population,
       1000.0 * sum(inflow) FILTER (population IS NOT NULL) / nullif(sum(population) FILTER (inflow IS NOT NULL), 0) AS inflow_per_1000,
       1000.0 * sum(outflow) FILTER (population IS NOT NULL) / nullif(sum(population) FILTER (outflow IS NOT NULL), 0) AS outflow_per_1000,
       1000.0 * sum(net) FILTER (population IS NOT NULL) / nullif(sum(population) FILTER (net IS NOT NULL), 0) AS net_per_1000,
       sum(gdp * population) / nullif(sum(population) FILTER (gdp IS NOT NULL), 0) AS gdp,
       sum(unemployment * population) / nullif(sum(population) FILTER (unemployment IS NOT NULL), 0) AS unemployment
FROM wide_panel w JOIN geo_units u ON u.geo = w.entity AND u.level = 2 LEFT JOIN geo_units c ON c.geo = u.country
GROUP BY u.country, w.period""")

_LINE_MEETS = """coalesce(list_bool_and(list_transform(s.filter, lambda f: {skip}
  CASE WHEN list_position(g.dims, f.dim) > 0 THEN g.parts[list_position(g.dims, f.dim)] = f.value ELSE true END)), true)"""

UNION_RECONCILIATION_SQL = cubes._WITH + f"""
, total AS (
  SELECT dataset, s.measure, c.period, count(DISTINCT c.value) AS n_published,
         CASE WHEN count(DISTINCT c.value) = 1 THEN min(c.value) END AS published
  FROM dgeo g JOIN dataset_specs s USING (dataset) JOIN cells c USING (file_name, line_no, dataset)
  WHERE g.geo = '{UNION}' AND s.measure IN ('inflow', 'outflow', 'population') AND {_LINE_MEETS.format(skip="")}
  GROUP BY ALL),
regions AS (
  SELECT dataset, measure, period, sum(filled) AS summed, count(filled) AS n_regions,
         coalesce(sum(filled) FILTER (is_imputed), 0) AS imputed
  FROM filled JOIN geo_units USING (geo) WHERE level = 2 AND measure IN ('inflow', 'outflow', 'population') GROUP BY ALL)
SELECT dataset, measure, period, published, coalesce(n_published, 0) AS n_published, summed, coalesce(n_regions, 0) AS n_regions,
       coalesce(imputed, 0) AS imputed, summed - published AS difference, summed / nullif(published, 0) AS ratio
FROM total FULL JOIN regions USING (dataset, measure, period)"""

POPULATION_BALANCE_SQL = cubes._WITH + f"""
, stock AS (
  SELECT g.geo, c.period, g.parts[list_position(g.dims, 'indic')] AS part,
         CASE WHEN count(DISTINCT coalesce(CAST(c.value AS VARCHAR), 'null')) = 1 THEN min(c.value) END AS value
  FROM dgeo g JOIN dataset_specs s USING (dataset) JOIN cells c USING (file_name, line_no)
  WHERE s.measure = 'population' AND g.geo IN (SELECT geo FROM geo_units WHERE is_member)
    AND list_position(g.dims, 'indic') > 0 AND g.parts[list_position(g.dims, 'indic')] IN ('JAN', 'DEC', 'NATGROW')
    AND {_LINE_MEETS.format(skip="f.dim = 'indic' OR")}
  GROUP BY ALL),
wide AS (
  SELECT geo AS entity, period, max(value) FILTER (part = 'JAN') AS pop_start, max(value) FILTER (part = 'DEC') AS pop_end,
         max(value) FILTER (part = 'NATGROW') AS natural_growth FROM stock GROUP BY ALL),
net AS (
  SELECT i.geo AS entity, i.period, i.value - o.value AS net_migration FROM obs i JOIN obs o USING (geo, period)
  WHERE i.measure = 'inflow' AND o.measure = 'outflow')
SELECT *, pop_end - pop_start - natural_growth - net_migration AS residual,
       1000 * (pop_end - pop_start - natural_growth - net_migration) / nullif(pop_start, 0) AS residual_per_1000
FROM wide LEFT JOIN net USING (entity, period)"""
