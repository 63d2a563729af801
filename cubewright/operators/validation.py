"""Per-file validation and revision reports over delivered cube lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.functions import columns as C
from cubewright.operators.cubes import FIRST_PERIOD, LAST_PERIOD, data_lines, explode_cells, header_table
from cubewright.operators.deliveries import current_deliveries

# Lines are compared with their predecessor inside blocks of this many line
# numbers; each block's last line is copied into the next block, so a file of
# any size is checked in bounded window partitions.
REPEAT_BLOCK = 4096


def with_repeat_flag(lines: DataFrame) -> DataFrame:
    """Lines with is_repeat: the text equals that of the line numbered one lower.

    One shuffle by (file, block of line numbers); the line before each block
    is copied into it, so no comparison crosses a partition.
    """
    own = lines.select("file_name", "line_no", "text",
                       F.floor(F.col("line_no") / REPEAT_BLOCK).alias("_block"), F.lit(True).alias("_own"))
    carry = (lines.where(F.pmod(F.col("line_no"), F.lit(REPEAT_BLOCK)) == REPEAT_BLOCK - 1)
             .select("file_name", "line_no", "text",
                     (F.floor(F.col("line_no") / REPEAT_BLOCK) + 1).alias("_block"), F.lit(False).alias("_own")))
    w = Window.partitionBy("file_name", "_block").orderBy("line_no", F.col("_own").asc())
    x = own.unionByName(carry).withColumn("_prev_no", F.lag("line_no").over(w)).withColumn(
        "_prev_text", F.lag("text").over(w))
    repeat = F.coalesce((F.col("_prev_no") == F.col("line_no") - 1) & (F.col("_prev_text") == F.col("text")),
                        F.lit(False))
    return x.where(F.col("_own")).select("file_name", "line_no", "text", repeat.alias("is_repeat"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no) of lines whose text equals the line numbered one lower."""
    return with_repeat_flag(lines).where("is_repeat").select("file_name", "line_no", "is_repeat")


def line_defects(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Empty, short, long, badly keyed, repeated lines and junk cells per file."""
    lines = lines.join(files.select("file_name"), "file_name", "left_semi")
    heads = C.broadcast_if_small(header_table(lines, files).select("file_name", "dims", "n_cells"), 100_000,
                                 bound=files)
    cells = F.split(F.col("text"), "\t", -1)
    x = with_repeat_flag(lines).join(heads, "file_name", "left").withColumn("_cells", cells)
    has_head = F.col("n_cells").isNotNull()
    data = has_head & (F.col("line_no") > 0) & (F.col("text") != "")
    n_parts = F.size(F.split(F.get(F.col("_cells"), 0), ",", -1))
    tail = F.slice(F.col("_cells"), 2, F.greatest(F.size(F.col("_cells")) - 1, F.lit(0)))

    def is_junk(c):
        t = C.strip(c)
        return (t != "") & ~t.startswith(":") & C.parse_number(F.get(C.cell_tokens(c), 0)).isNull()

    junk = F.size(F.filter(tail, is_junk))
    per_line = x.select(
        "file_name",
        (has_head & (F.col("text") == "")).alias("empty"),
        (data & (F.size("_cells") < F.col("n_cells"))).alias("short"),
        (data & (F.size("_cells") > F.col("n_cells"))).alias("long"),
        (data & (n_parts != F.size("dims"))).alias("bad_key"),
        (data & F.coalesce(F.col("is_repeat"), F.lit(False))).alias("repeated"),
        F.when(data, junk).otherwise(0).alias("junk"))
    agg = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("empty").alias("n_empty"),
        F.count_if("short").alias("n_short"), F.count_if("long").alias("n_long"),
        F.count_if("bad_key").alias("n_bad_key"), F.count_if("repeated").alias("n_repeated"),
        F.sum("junk").alias("n_junk"))
    cols = ["n_lines", "n_empty", "n_short", "n_long", "n_bad_key", "n_repeated", "n_junk"]
    out = files.select("file_name").join(agg, "file_name", "left")
    return out.select("file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def revision_diff(lines: DataFrame, files: DataFrame, first: int = FIRST_PERIOD,
                  last: int = LAST_PERIOD) -> DataFrame:
    """Cells that changed between each slice's current file and its previous complete release."""
    audit = current_deliveries(lines, files)
    w = Window.partitionBy("dataset", "slice_code").orderBy(F.col("released_at").desc(), F.col("file_name").desc())
    prev = (audit.where(F.col("status") == "superseded").withColumn("_rk", F.row_number().over(w))
            .where(F.col("_rk") == 1).select("file_name", "dataset", "slice_code", F.lit("old").alias("role")))
    cur = audit.where(F.col("status") == "current").select("file_name", "dataset", "slice_code",
                                                          F.lit("new").alias("role"))
    cur = cur.join(prev.select("dataset", "slice_code"), ["dataset", "slice_code"], "left_semi")
    prev = prev.join(cur.select("dataset", "slice_code"), ["dataset", "slice_code"], "left_semi")
    chosen = cur.unionByName(prev)
    heads = header_table(lines, files)
    cells = explode_cells(data_lines(lines, chosen, heads, first, last, bound=files), keep=["slice_code", "role"])
    first_line = (cells.groupBy("dataset", "slice_code", "role", "series_key", "period")
                  .agg(F.min_by(F.struct("value", "flag"), "line_no").alias("c")))
    old = first_line.where(F.col("role") == "old").select(
        "dataset", "slice_code", "series_key", "period",
        F.col("c.value").alias("old_value"), F.col("c.flag").alias("old_flag"), F.lit(True).alias("_old"))
    new = first_line.where(F.col("role") == "new").select(
        "dataset", "slice_code", "series_key", "period",
        F.col("c.value").alias("new_value"), F.col("c.flag").alias("new_flag"), F.lit(True).alias("_new"))
    keys = ["dataset", "slice_code", "series_key", "period"]
    j = old.join(new, keys, "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("removed"))
              .when(~(F.col("old_value").eqNullSafe(F.col("new_value")))
                    | ~(F.col("old_flag").eqNullSafe(F.col("new_flag"))), F.lit("revised")))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*keys, "old_value", "old_flag", "new_value", "new_flag", "change"))
