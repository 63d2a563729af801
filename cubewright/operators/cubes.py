"""Reading wide cube lines: headers, cells, headline series and observations.

A cube file is a header line plus data lines. The header's first tab cell
packs the dimension names (`freq,unit,geo\\TIME_PERIOD`), every other cell is
a period. A data line's first cell packs the dimension values with commas;
every other cell is `number flag`, `:` (missing) or junk.

Work happens per line and per cell with built-in expressions. The only
lookups are per-file headers and the member list, both broadcast after a
size check; aggregations are partial before their shuffle, so a key holding
a large share of the rows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.functions import columns as C
from cubewright.operators.deliveries import CURRENT_DELIVERIES_CTE, current_deliveries

FIRST_PERIOD = 2008
LAST_PERIOD = 2024


def header_table(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file with a header: dims, period cells and cell count.

    Columns: file_name, dims array<string>, periods array<struct<position,
    name, period>>, n_cells int. A file with two line-0 rows uses the one
    with the smallest line_id.
    """
    head = lines.where(F.col("line_no") == 0).join(files.select("file_name"), "file_name", "left_semi")
    cells = F.split(F.col("text"), "\t", -1)
    dims = F.transform(F.split(F.substring_index(F.get(cells, 0), "\\", 1), ",", -1), lambda d: C.strip(d))
    positions = F.sequence(F.lit(1), F.greatest(F.size(cells) - 1, F.lit(1)))

    def period_cell(pos):
        name = C.strip(F.get(cells, pos))
        period = F.when(name.rlike("^[0-9]+$"), name.try_cast("int"))
        return F.struct(pos.alias("position"), name.alias("name"), period.alias("period"))

    periods = F.when(F.size(cells) > 1, F.transform(positions, period_cell)).otherwise(
        F.array().cast("array<struct<position:int,name:string,period:int>>"))
    # Taken apart where the lines are read: what is left after grouping may be one task's.
    parsed = F.struct(dims.alias("dims"), periods.alias("periods"), F.size(cells).alias("n_cells"))
    return (head.select("file_name", "line_id", parsed.alias("head")).groupBy("file_name")
            .agg(F.min_by("head", "line_id").alias("head")).select("file_name", "head.*"))


def read_cube_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per dimension and per period column of each file's header."""
    h = header_table(lines, files)
    dims = h.select("file_name", F.posexplode("dims").alias("position", "name")).select(
        "file_name", F.lit("dimension").alias("kind"), F.col("position").cast("int").alias("position"),
        "name", F.lit(None).cast("int").alias("period"))
    periods = h.select("file_name", F.explode("periods").alias("p")).select(
        "file_name", F.lit("period").alias("kind"), F.col("p.position").cast("int").alias("position"),
        F.col("p.name").alias("name"), F.col("p.period").alias("period"))
    return dims.unionByName(periods)


def data_lines(lines: DataFrame, chosen: DataFrame, headers: DataFrame,
               first: int = FIRST_PERIOD, last: int = LAST_PERIOD, bound: DataFrame | None = None,
               specs: DataFrame | None = None) -> DataFrame:
    """Valid data lines of the chosen files, with their first cell taken apart and the others still in `text`.

    chosen holds file_name, dataset and any extra per-file columns to carry.
    A data line has line_no > 0, non-empty text and as many comma parts in
    its first cell as its header has dimensions. Most uses keep few of the lines,
    so the other cells are split only by `explode_cells`. With `specs`, each file's
    filter is worked out once here, and not for every line by `matching_lines`.
    """
    per_file = chosen.join(headers, "file_name", "inner").withColumn(
        "window", F.filter("periods", lambda p: (p["period"] >= first) & (p["period"] <= last)))
    if specs is not None:
        per_file = with_filter(per_file, specs)
    per_file = C.broadcast_if_small(per_file, 100_000, bound=bound)
    body = (lines.where((F.col("line_no") > 0) & (F.col("text") != ""))
            .select("file_name", "line_no", "text")
            .join(per_file, "file_name", "inner"))
    key = F.substring_index("text", "\t", 1)
    parts = F.split(key, ",", -1)
    geo_index = F.array_position(F.col("dims"), "geo")
    return (body.withColumn("series_key", key).withColumn("parts", parts)
            .where(F.size("parts") == F.size("dims"))
            .withColumn("geo", F.when(geo_index > 0, F.element_at("parts", geo_index.cast("int")))))


def explode_cells(dl: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One parsed cell per data line and window period."""
    keep = keep or []
    cells = F.split(F.col("text"), "\t", -1)
    out = dl.select("file_name", "line_no", "dataset", *keep, "series_key", "geo", cells.alias("cells"), "window").select(
        "*", F.explode("window").alias("p"))
    raw = F.get(F.col("cells"), F.col("p.position"))
    return out.select("file_name", "line_no", "dataset", *keep, "series_key", "geo",
                      F.col("p.period").alias("period"), raw.alias("raw")).select(
        "file_name", "line_no", "dataset", *keep, "series_key", "geo", "period", "raw",
        C.cell_value(F.col("raw")).alias("value"), C.cell_flag(F.col("raw")).alias("flag"))


def current_data_lines(lines: DataFrame, files: DataFrame, first: int = FIRST_PERIOD,
                       last: int = LAST_PERIOD, headers: DataFrame | None = None, specs: DataFrame | None = None) -> DataFrame:
    cur = (current_deliveries(lines, files).where(F.col("status") == "current")
           .select("file_name", "dataset"))
    headers = headers if headers is not None else header_table(lines, files)
    return data_lines(lines, cur, headers, first, last, bound=files, specs=specs)


def parse_cells(lines: DataFrame, files: DataFrame, first: int = FIRST_PERIOD,
                last: int = LAST_PERIOD) -> DataFrame:
    """Parsed cells of current files: value and flag per data line and period."""
    return explode_cells(current_data_lines(lines, files, first, last))


def members(geo: DataFrame) -> DataFrame:
    return geo.where(F.col("is_member")).select("geo").distinct()


def with_filter(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Files or lines with their dataset's measure and `req`, the position and value of each part that its filter asks for.

    A filter pair whose dimension the header lacks is ignored.
    """
    spec = F.broadcast(specs.select("dataset", "measure", "filter"))
    req = F.filter(F.transform(F.col("filter"), lambda f: F.struct(
        F.array_position(F.col("dims"), f["dim"]).cast("int").alias("idx"), f["value"].alias("value"))),
        lambda r: r["idx"] > 0)
    return files.join(spec, "dataset", "inner").withColumn("req", req).drop("filter")


def matching_lines(dl: DataFrame, specs: DataFrame) -> DataFrame:
    """Data lines that meet their dataset's filter exactly, of whatever unit.

    Lines that `data_lines` gave with their file's filter keep that one.
    """
    x = dl if "req" in dl.columns else with_filter(dl, specs)
    return x.where(F.forall("req", lambda r: F.element_at(F.col("parts"), r["idx"]) == r["value"]))


def headline_lines(dl: DataFrame, specs: DataFrame, geo: DataFrame) -> DataFrame:
    """Data lines of each dataset's headline series for member units."""
    return matching_lines(dl, specs).join(C.broadcast_if_small(members(geo), bound=geo), "geo", "left_semi")


def headline_cells(lines: DataFrame, files: DataFrame, specs: DataFrame, geo: DataFrame,
                   first: int = FIRST_PERIOD, last: int = LAST_PERIOD,
                   dl: DataFrame | None = None) -> DataFrame:
    """Parsed cells of headline series of member units; repeats are kept."""
    dl = dl if dl is not None else current_data_lines(lines, files, first, last, specs=specs)
    cells = explode_cells(headline_lines(dl, specs, geo), keep=["measure"])
    return cells.select("file_name", "line_no", "dataset", "measure", "geo", "period", "value", "flag")


def cell_versions(cells: DataFrame, *more: str) -> DataFrame:
    """Distinct (value, flag) versions per (dataset, geo, period).

    Nulls group together, so null equals null. Partial aggregation collapses
    repeats map-side, so a heavily repeated cell costs one row per task.
    """
    return (cells.groupBy(*more, "dataset", "measure", "geo", "period", "value", "flag")
            .agg(F.count(F.lit(1)).alias("n"), F.collect_set("file_name").alias("files")))


def _group_versions(versions: DataFrame, *more: str) -> DataFrame:
    return versions.groupBy(*more, "dataset", "measure", "geo", "period").agg(
        F.sum("n").cast("bigint").alias("n_cells"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("files")))).alias("files"),
        F.first("value").alias("value"), F.first("flag").alias("flag"))


def cell_conflicts(cells: DataFrame) -> DataFrame:
    """Cells delivered more than once with differing contents."""
    g = _group_versions(cell_versions(cells))
    return g.where(F.col("n_versions") > 1).select("dataset", "geo", "period", "n_cells", "n_versions", "files")


def quarantined_cells(cells: DataFrame) -> DataFrame:
    """The individual headline cells of conflicting groups."""
    bad = cell_conflicts(cells).select("dataset", "geo", "period")
    return cells.join(bad, ["dataset", "geo", "period"], "left_semi")


def observations(cells: DataFrame, *more: str) -> DataFrame:
    """One observation per (dataset, geo, period) and the columns named in `more`; conflicts nulled and marked.

    After the map-side combine of repeated cells, rows are partitioned once
    by series (dataset, geo): collapsing versions and the gap-filling window
    downstream both reuse that partitioning instead of shuffling again.
    """
    g = _group_versions(cell_versions(cells, *more).repartition("dataset", "geo"), *more)
    conflict = F.col("n_versions") > 1
    return g.select(*more, "dataset", "measure", "geo", "period",
                    F.when(~conflict, F.col("value")).alias("value"),
                    F.when(~conflict, F.col("flag")).alias("flag"),
                    conflict.alias("is_conflict"))


def rejected_geos(dl: DataFrame, geo: DataFrame) -> DataFrame:
    """Geographic codes of current data lines that are not panel entities."""
    counts = dl.groupBy("dataset", "geo").agg(F.count(F.lit(1)).alias("n_lines"))
    units = geo.select("geo", "level", "is_member")
    exact = units.select(F.col("geo").alias("u_geo"), F.col("level").alias("u_level"),
                         F.col("is_member").alias("u_member"))
    near = units.select(F.col("geo").alias("matched_geo"))
    x = (counts.join(exact, counts["geo"] == exact["u_geo"], "left")
         .where(F.col("u_member").isNull() | ~F.col("u_member")))
    x = x.join(near, F.upper(C.strip(x["geo"])) == near["matched_geo"], "left")
    reason = (F.when(F.col("u_level") == 0, F.lit("aggregate"))
              .when(F.col("u_geo").isNotNull(), F.lit("non_member"))
              .when(F.col("matched_geo").isNotNull(), F.lit("near_match"))
              .otherwise(F.lit("unknown")))
    return x.select("dataset", "geo", reason.alias("reason"),
                    F.when(F.col("u_geo").isNull(), F.col("matched_geo")).alias("matched_geo"),
                    F.col("n_lines").cast("bigint").alias("n_lines"))


def approx_series_count(dl: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct series keys and geo codes per dataset (HyperLogLog++)."""
    return dl.groupBy("dataset").agg(
        F.approx_count_distinct("series_key", rsd).cast("bigint").alias("n_series"),
        F.approx_count_distinct("geo", rsd).cast("bigint").alias("n_geos"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"))


# DuckDB common table expressions over the raw tables, from headers to
# observations; the statements below select from them.
CUBE_CTES = r"""
headers AS (
  SELECT file_name, arg_min(text, line_id) AS text FROM cube_lines
  WHERE line_no = 0 AND file_name IN (SELECT file_name FROM cube_files) GROUP BY file_name),
hsplit AS (
  SELECT file_name, string_split(text, chr(9)) AS cells FROM headers),
hdims AS (
  SELECT file_name, cells,
         list_transform(string_split(split_part(cells[1], '\', 1), ','),
                        lambda d: regexp_replace(d, '^\s+|\s+$', '', 'g')) AS dims
  FROM hsplit),
hperiods AS (
  SELECT file_name, pos - 1 AS position, regexp_replace(cells[pos], '^\s+|\s+$', '', 'g') AS name
  FROM (SELECT file_name, cells, unnest(generate_series(2, len(cells))) AS pos FROM hdims WHERE len(cells) > 1)),
hperiod AS (
  SELECT file_name, CAST(position AS INT) AS position, name,
         CASE WHEN regexp_full_match(name, '[0-9]+') THEN TRY_CAST(name AS INT) END AS period
  FROM hperiods),
cur AS (
  SELECT d.file_name, d.dataset FROM deliveries d WHERE d.status = 'current'),
dlines AS (
  SELECT l.file_name, l.line_no, c.dataset, h.dims, string_split(l.text, chr(9)) AS cells
  FROM cube_lines l JOIN cur c USING (file_name) JOIN hdims h USING (file_name)
  WHERE l.line_no > 0 AND l.text <> ''),
dvalid AS (
  SELECT file_name, line_no, dataset, dims, cells, cells[1] AS series_key, string_split(cells[1], ',') AS parts
  FROM dlines WHERE len(string_split(cells[1], ',')) = len(dims)),
dgeo AS (
  SELECT *, CASE WHEN list_position(dims, 'geo') > 0 THEN parts[list_position(dims, 'geo')] END AS geo FROM dvalid),
parsed AS (
  SELECT g.file_name, g.line_no, g.dataset, g.series_key, g.geo, p.period, g.cells[p.position + 1] AS raw
  FROM dgeo g JOIN hperiod p USING (file_name) WHERE p.period BETWEEN 2008 AND 2024),
cells AS (
  SELECT file_name, line_no, dataset, series_key, geo, period, raw,
         CASE WHEN regexp_full_match(tok[1], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(tok[1] AS DOUBLE) END AS value,
         tok[2] AS flag
  FROM (SELECT *, regexp_split_to_array(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '\s+') AS tok FROM parsed)),
headline_lines AS (
  SELECT g.file_name, g.line_no, g.dataset, s.measure, g.geo FROM dgeo g JOIN dataset_specs s USING (dataset)
  WHERE coalesce(list_bool_and(list_transform(s.filter, lambda f:
          CASE WHEN list_position(g.dims, f.dim) > 0 THEN g.parts[list_position(g.dims, f.dim)] = f.value ELSE true END)), true)
    AND g.geo IN (SELECT geo FROM geo_units WHERE is_member)),
headline AS (
  SELECT c.file_name, c.line_no, c.dataset, h.measure, c.geo, c.period, c.value, c.flag
  FROM cells c JOIN headline_lines h USING (file_name, line_no)),
groups AS (
  SELECT dataset, measure, geo, period, count(*) AS n_cells,
         CAST(count(DISTINCT (coalesce(CAST(value AS VARCHAR), '<null>'), coalesce(flag, '<null>'))) AS INT) AS n_versions,
         list_sort(list_distinct(list(file_name))) AS files,
         any_value(value) AS value, any_value(flag) AS flag
  FROM headline GROUP BY dataset, measure, geo, period),
obs AS (
  SELECT dataset, measure, geo, period,
         CASE WHEN n_versions = 1 THEN value END AS value,
         CASE WHEN n_versions = 1 THEN flag END AS flag,
         n_versions > 1 AS is_conflict
  FROM groups),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, geo ORDER BY period) AS pos FROM obs),
known AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER w_up AS i,
    last_value(value IGNORE NULLS) OVER w_up AS a,
    last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER w_down AS j,
    last_value(value IGNORE NULLS) OVER w_down AS b
  FROM ordered
  WINDOW w_up AS (PARTITION BY dataset, geo ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_down AS (PARTITION BY dataset, geo ORDER BY period DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
filled AS (
  SELECT dataset, measure, geo, period, value, flag, is_conflict,
         coalesce(value, CASE WHEN a IS NOT NULL AND b IS NOT NULL
                              THEN a + (b - a) * CAST(pos - i AS DOUBLE) / CAST(j - i AS DOUBLE) END, a, b) AS filled,
         value IS NULL AS is_imputed
  FROM known)"""

_WITH = "WITH " + CURRENT_DELIVERIES_CTE + "," + CUBE_CTES

# DuckDB statement: header dimensions and period columns of every file.
READ_CUBE_HEADERS_SQL = _WITH + """
SELECT file_name, 'dimension' AS kind, CAST(pos - 1 AS INT) AS position, dims[pos] AS name, CAST(NULL AS INT) AS period
FROM (SELECT file_name, dims, unnest(generate_series(1, len(dims))) AS pos FROM hdims)
UNION ALL
SELECT file_name, 'period', position, name, period FROM hperiod"""

# DuckDB statement: parsed cells of current files.
PARSE_CELLS_SQL = _WITH + "\nSELECT * FROM cells"

# DuckDB statement: headline cells of member units.
HEADLINE_CELLS_SQL = _WITH + "\nSELECT * FROM headline"

# DuckDB statement: conflicting headline cell groups.
CELL_CONFLICTS_SQL = _WITH + """
SELECT dataset, geo, period, CAST(n_cells AS BIGINT) AS n_cells, n_versions, files FROM groups WHERE n_versions > 1"""

# DuckDB statement: the long panel of observations.
OBSERVATIONS_SQL = _WITH + "\nSELECT * FROM obs"

# DuckDB statement: the gap-filled panel.
INTERPOLATE_GAPS_SQL = _WITH + """
SELECT dataset, measure, geo, period, value, flag, filled, is_imputed FROM filled"""

# DuckDB statement: data-quality counts per dataset and period.
IMPUTATION_SUMMARY_SQL = _WITH + """
SELECT dataset, period, count(*) AS n_rows, count(*) FILTER (WHERE is_imputed) AS n_imputed,
       count(*) FILTER (WHERE filled IS NULL) AS n_unfilled, count(*) FILTER (WHERE is_conflict) AS n_conflicts,
       count(flag) AS n_flagged
FROM filled GROUP BY dataset, period"""

# DuckDB statement: flag distribution per dataset and period.
FLAG_COUNTS_SQL = _WITH + """
SELECT dataset, period, flag, count(*) AS n_obs, count(*) FILTER (WHERE value IS NULL) AS n_null_value
FROM obs GROUP BY dataset, period, flag"""

# DuckDB statement: geographic codes of current data lines that are not entities.
REJECTED_GEOS_SQL = _WITH + """
, lg AS (SELECT dataset, geo, count(*) AS n_lines FROM dgeo GROUP BY dataset, geo)
SELECT lg.dataset, lg.geo,
       CASE WHEN u.level = 0 THEN 'aggregate' WHEN u.geo IS NOT NULL THEN 'non_member'
            WHEN n.geo IS NOT NULL THEN 'near_match' ELSE 'unknown' END AS reason,
       CASE WHEN u.geo IS NULL THEN n.geo END AS matched_geo, lg.n_lines
FROM lg LEFT JOIN geo_units u ON lg.geo = u.geo
        LEFT JOIN geo_units n ON upper(regexp_replace(lg.geo, '^\\s+|\\s+$', '', 'g')) = n.geo
WHERE u.geo IS NULL OR NOT u.is_member"""
