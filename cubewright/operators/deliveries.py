"""Delivery bookkeeping: which delivered file is current for each slice.

Files arrive per (dataset, slice_code); a slice can be delivered again with a
later release and revised values, files can be truncated, and old versions
can arrive late. A file is complete when its sender declared a line count and
that many non-empty lines are present. The current file of a slice is its
complete file with the latest release (ties: greatest file name); arrival
time plays no part, so a late old version never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.functions import columns as C


def lines_present(lines: DataFrame) -> DataFrame:
    """Non-empty line count per file; a partial aggregate before the shuffle."""
    return (lines.where(F.col("text") != "")
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_present")))


def audit_files(files: DataFrame, present: DataFrame) -> DataFrame:
    """Status of every delivered file given its non-empty line count."""
    f = (files.join(present, "file_name", "left")
         .withColumn("lines_present", F.coalesce(F.col("lines_present"), F.lit(0)).cast("bigint")))
    complete = F.col("declared_lines").isNotNull() & (F.col("declared_lines").cast("bigint") == F.col("lines_present"))
    f = f.withColumn("complete", complete)
    w = Window.partitionBy("dataset", "slice_code").orderBy(
        F.col("complete").desc(), F.col("released_at").desc(), F.col("file_name").desc())
    f = f.withColumn("_rank", F.row_number().over(w))
    status = (F.when(~F.col("complete"), F.lit("incomplete"))
              .when(F.col("_rank") == 1, F.lit("current"))
              .otherwise(F.lit("superseded")))
    return f.select("file_name", "dataset", "slice_code", "released_at", "lines_present",
                    status.alias("status"))


def current_deliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per delivered file with its line count and status.

    status is 'current', 'superseded' (complete but replaced by a newer
    complete release of its slice) or 'incomplete'. Lines of files not listed
    in cube_files are ignored.
    """
    present = lines_present(lines.join(files.select("file_name"), "file_name", "left_semi"))
    return audit_files(files, present)


def current_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The current file of every slice, with its dataset."""
    return (current_deliveries(lines, files).where(F.col("status") == "current")
            .select("file_name", "dataset", "slice_code"))


def late_deliveries(files: DataFrame) -> DataFrame:
    """Files that arrived after a newer release of their slice had arrived.

    Among the files of a slice received strictly earlier than f, the one with
    the latest release (ties: greatest name) is f's newer_file when its
    release is later than f's. A running maximum over arrival order finds it
    without pairing files.
    """
    order = F.unix_micros(F.col("received_at").cast("timestamp"))
    w = (Window.partitionBy("dataset", "slice_code").orderBy(order)
         .rangeBetween(Window.unboundedPreceding, -1))
    best = F.max(F.struct(F.col("released_at"), F.col("file_name"))).over(w)
    f = files.withColumn("_best", best)
    late = f.where(F.col("_best.released_at") > F.col("released_at"))
    micros = (F.unix_micros(F.col("received_at").cast("timestamp"))
              - F.unix_micros(F.col("released_at").cast("timestamp")))
    return late.select(
        "file_name", "dataset", "slice_code", "released_at", "received_at",
        F.col("_best.file_name").alias("newer_file"),
        F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("delay_days"))


CURRENT_DELIVERIES_CTE = """
present AS (
  SELECT l.file_name, count(*) AS n FROM cube_lines l
  WHERE l.text <> '' AND l.file_name IN (SELECT file_name FROM cube_files) GROUP BY l.file_name),
audited AS (
  SELECT f.file_name, f.dataset, f.slice_code, f.released_at,
         CAST(coalesce(p.n, 0) AS BIGINT) AS lines_present,
         (f.declared_lines IS NOT NULL AND f.declared_lines = coalesce(p.n, 0)) AS complete
  FROM cube_files f LEFT JOIN present p USING (file_name)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, slice_code
            ORDER BY complete DESC, released_at DESC, file_name DESC) AS rk FROM audited),
deliveries AS (
  SELECT file_name, dataset, slice_code, released_at, lines_present,
         CASE WHEN NOT complete THEN 'incomplete' WHEN rk = 1 THEN 'current' ELSE 'superseded' END AS status
  FROM ranked)"""

# DuckDB statement giving the delivery audit over the raw tables.
CURRENT_DELIVERIES_SQL = "WITH " + CURRENT_DELIVERIES_CTE + "\nSELECT * FROM deliveries"

# DuckDB statement listing late files and the newer release that beat them.
LATE_DELIVERIES_SQL = """
WITH pairs AS (
  SELECT f.file_name, f.dataset, f.slice_code, f.released_at, f.received_at, g.file_name AS g_name,
         row_number() OVER (PARTITION BY f.file_name ORDER BY g.released_at DESC, g.file_name DESC) AS rk
  FROM cube_files f JOIN cube_files g
    ON f.dataset = g.dataset AND f.slice_code = g.slice_code
   AND g.released_at > f.released_at AND g.received_at < f.received_at)
SELECT file_name, dataset, slice_code, released_at, received_at, g_name AS newer_file,
       CAST(floor((epoch_us(received_at) - epoch_us(released_at)) / 86400000000.0) AS BIGINT) AS delay_days
FROM pairs WHERE rk = 1"""
