"""Lasting jumps in migration series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.operators.forecast import SERIES

MIN_ROWS = 7
ALIKE = 1e-9
EXACT = 1e-12


def level_shifts(flows: DataFrame) -> DataFrame:
    """The strongest lasting shift away from trend in every series of `MIN_ROWS` or more years.

    `flows` holds entity, flow_type, period, y and flag. Each year but the first
    three and the last two is tried as the start of a shift: a line plus a constant from
    that year on is fitted by least squares, and the year that leaves the smallest
    squared error wins, the earliest among equals. `f` compares that error with
    the plain line's. `is_marked` tells whether the sender flagged a break ('b')
    there. A series on a line has no shift, and null in these columns; series with unfilled
    years are left out.

    With the trend taken out of both the series and the step, the shift is a
    regression on one variable, so it follows from sums of the residuals.
    """
    series = Window.partitionBy(*SERIES)
    up = series.orderBy("period")
    x = (flows.select("*", F.row_number().over(up).alias("t"), F.count("*").over(series).alias("n"), F.count("y").over(series).alias("known"),
                      F.avg("y").over(series).alias("mean"))
         .where((F.col("n") >= MIN_ROWS) & (F.col("known") == F.col("n"))).withColumn("d", F.col("t") - (F.col("n") + 1) / 2))
    x = x.withColumn("dd", F.sum(F.col("d") * F.col("d")).over(series))
    slope = F.sum(F.col("d") * (F.col("y") - F.col("mean"))).over(series) / F.col("dd")
    x = x.withColumn("r", F.col("y") - F.col("mean") - slope * F.col("d"))
    # From here on, row t stands for the step that starts there; m years lie on it.
    whole = up.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = (x.withColumn("m", F.col("n") - F.col("t") + 1).withColumn("tilt", F.col("m") * (F.col("t") - 1) / 2 / F.col("dd"))
         .withColumn("rs", F.collect_list("r").over(whole))
         .withColumn("shift", F.try_divide(F.sum("r").over(up.rowsBetween(0, Window.unboundedFollowing)),
                                           F.col("m") - F.col("m") * F.col("m") / F.col("n") - F.col("tilt") * F.col("tilt") * F.col("dd"))))

    def left(r, i):
        step = F.when(i + 1 >= F.col("t"), 1.0).otherwise(0.0) - F.col("m") / F.col("n") - F.col("tilt") * (i + 1 - (F.col("n") + 1) / 2)
        return F.pow(r - F.col("shift") * step, F.lit(2))

    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, v: s + v)
    x = (x.withColumn("s", total(F.transform("rs", left))).withColumn("s0", total(F.transform("rs", lambda r: r * r)))
         .withColumn("size", F.sum(F.col("y") * F.col("y")).over(series))
         .where((F.col("t") >= 4) & (F.col("t") <= F.col("n") - 2)))
    best = x.withColumn("least", F.min("s").over(series)).where(F.col("s") <= F.col("least") * (1 + ALIKE))
    f = F.when(F.col("s") > F.col("size") * EXACT, (F.col("s0") - F.col("s")) / (F.col("s") / (F.col("n") - 3)))
    found = F.struct(F.col("period").alias("shift_period"), "shift", f.alias("f"),
                     F.coalesce(F.contains("flag", F.lit("b")), F.lit(False)).alias("is_marked"))
    return (best.groupBy(*SERIES).agg(F.min_by(F.when(F.col("s0") > F.col("size") * EXACT, found), "t").alias("found"))
            .select(*SERIES, "found.*"))
