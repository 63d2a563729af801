"""What the deliveries said at any past moment.

Within a slice the complete file with the latest release counts, of those that
have arrived. So each file is current for at most one stretch of time, and its
cells hold for that stretch. Running sums over the starts and ends of these
stretches give every observation's history without comparing files in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.functions import columns as C
from cubewright.operators import cubes
from cubewright.operators.deliveries import CURRENT_DELIVERIES_CTE, current_deliveries

SLICE = ["dataset", "slice_code"]
CELL = ["dataset", "measure", "geo", "period"]


def _audited(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files with what ranks them among the complete files of their slice; null when incomplete."""
    complete = current_deliveries(lines, files).where("status <> 'incomplete'").select("file_name", F.lit(True).alias("_complete"))
    return (files.select("file_name", *SLICE, "released_at", "received_at").join(complete, "file_name", "left")
            .withColumn("_rank", F.when(F.col("_complete"), F.struct("released_at", "file_name"))))


def slice_currency_timeline(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per arriving file: the file that is current for its slice from then on.

    `changed` tells whether that differs from the slice's previous arrival, and
    `next_arrival` until when it is certain to hold.
    """
    order = Window.partitionBy(*SLICE).orderBy("received_at", "file_name")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = _audited(lines, files).withColumn("current_file", F.max("_rank").over(so_far)["file_name"])
    return x.select(*SLICE, F.row_number().over(order).cast("bigint").alias("arrival_no"), "file_name", "received_at", "current_file",
                    (~F.col("current_file").eqNullSafe(F.lag("current_file").over(order))).alias("changed"),
                    F.lead("received_at").over(order).alias("next_arrival"))


def current_spans(lines: DataFrame, files: DataFrame) -> DataFrame:
    """When each file was current: (file_name, dataset, since, until), until null if it still is."""
    best = _audited(lines, files).groupBy(*SLICE, "received_at").agg(F.max("_rank").alias("_rank"))
    order = Window.partitionBy(*SLICE).orderBy("received_at")
    x = best.withColumn("file_name", F.max("_rank").over(order.rowsBetween(Window.unboundedPreceding, 0))["file_name"])
    x = x.withColumn("_before", F.lag("file_name").over(order)).where(~F.col("file_name").eqNullSafe(F.col("_before")))
    return x.select("file_name", "dataset", F.col("received_at").alias("since"), F.lead("received_at").over(order).alias("until"))


def panel_history(lines: DataFrame, files: DataFrame, specs: DataFrame, geo: DataFrame) -> DataFrame:
    """Every headline observation with the spans of time in which the deliveries said so.

    Files that arrive at the same time count as one arrival. An observation that
    disappears and returns has a gap between its spans; a delivery that repeats
    what was known begins none. Open spans have no `known_to`.
    """
    spans = current_spans(lines, files)
    once_current = spans.select("file_name", "dataset")
    found = cubes.data_lines(lines, once_current, cubes.header_table(lines, once_current), bound=files, specs=specs)
    versions = (cubes.explode_cells(cubes.headline_lines(found, specs, geo), keep=["measure"])
                .select("file_name", *CELL, "value", "flag").distinct())
    dated = versions.join(C.broadcast_if_small(spans.drop("dataset"), bound=files), "file_name")
    ends = F.filter(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
                            F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))), lambda e: e["at"].isNotNull())
    # How many current files hold each version of a cell; a file that repeats its predecessor cancels out.
    events = (dated.select(*CELL, F.struct("value", "flag").alias("version"), F.explode(ends).alias("e"))
              .groupBy(*CELL, "version", "e.at").agg(F.sum("e.change").alias("change")).where("change <> 0"))
    holding = F.sum("change").over(Window.partitionBy(*CELL, "version").orderBy("at"))
    turns = events.withColumn("_after", holding).withColumn(
        "turn", (F.col("_after") > 0).cast("int") - (F.col("_after") > F.col("change")).cast("int"))
    # Versions are numbered within a cell: when one holds alone, the sum of the numbers that hold is its own.
    cell = Window.partitionBy(*CELL)
    numbered = turns.where("turn <> 0").withColumn("number", F.dense_rank().over(cell.orderBy("version")))
    numbered = numbered.withColumn("versions", F.sort_array(F.collect_set("version").over(cell)))
    moments = numbered.groupBy(*CELL, "at").agg(F.sum("turn").alias("n"), F.sum(F.col("turn") * F.col("number")).alias("sum"),
                                                F.first("versions").alias("versions"))
    order = cell.orderBy("at")
    n, total = F.sum("n").over(order), F.sum("sum").over(order).cast("int")
    x = moments.select(*CELL, "at", "versions", n.alias("n"), total.alias("total"))
    said = F.when(F.col("n") > 0, F.struct(F.when(F.col("n") == 1, F.get("versions", F.col("total") - 1)).alias("version"),
                                           (F.col("n") > 1).alias("is_conflict")))
    x = x.withColumn("said", said).withColumn("_first", F.row_number().over(order) == 1).withColumn("_before", F.lag("said").over(order))
    x = x.where(F.col("_first") | ~F.col("said").eqNullSafe(F.col("_before"))).withColumn("known_to", F.lead("at").over(order))
    return x.where("said is not null").select(*CELL, F.col("said.version.value").alias("value"), F.col("said.version.flag").alias("flag"),
                                              "said.is_conflict", F.col("at").alias("known_from"), "known_to")


# DuckDB statement: the current file of a slice after each arrival, by looking back from every file.
SLICE_CURRENCY_TIMELINE_SQL = "WITH " + CURRENT_DELIVERIES_CTE + """
, arrivals AS (
  SELECT f.dataset, f.slice_code, f.file_name, f.received_at, f.released_at, a.complete,
         row_number() OVER (PARTITION BY f.dataset, f.slice_code ORDER BY f.received_at, f.file_name) AS arrival_no
  FROM cube_files f JOIN audited a USING (file_name)),
chosen AS (
  SELECT a.dataset, a.slice_code, a.arrival_no, a.file_name, a.received_at,
         (SELECT b.file_name FROM arrivals b
          WHERE b.complete AND b.dataset = a.dataset AND b.slice_code = a.slice_code AND b.arrival_no <= a.arrival_no
          ORDER BY b.released_at DESC, b.file_name DESC LIMIT 1) AS current_file
  FROM arrivals a)
SELECT c.*, c.current_file IS DISTINCT FROM p.current_file AS changed, n.received_at AS next_arrival
FROM chosen c
LEFT JOIN chosen p ON p.dataset = c.dataset AND p.slice_code = c.slice_code AND p.arrival_no = c.arrival_no - 1
LEFT JOIN chosen n ON n.dataset = c.dataset AND n.slice_code = c.slice_code AND n.arrival_no = c.arrival_no + 1"""
