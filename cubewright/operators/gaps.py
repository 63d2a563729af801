"""Gap filling and data-quality summaries of the long panel.

A series is (dataset, geo). Its rows are ordered by period and numbered by
position: the fill is linear in position between the nearest known values,
flat before the first and after the last known value, and years that were
never delivered are not created. Series are short (one row per year), so
windows partitioned by series are cheap and never concentrate a large key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["dataset", "geo"]


def interpolate(obs: DataFrame, series: list[str], order: str = "period",
                value: str = "value", out: str = "filled") -> DataFrame:
    """Linear interpolation by position within each series.

    filled = a + (b - a) (p - i) / (j - i) between the nearest known rows
    i < p < j, the nearest known value at both ends, null for a series
    without any value. Two windows (ascending and descending) keep it linear
    in series length.
    """
    asc = Window.partitionBy(*series).orderBy(F.col(order).asc())
    desc = Window.partitionBy(*series).orderBy(F.col(order).desc())
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_pos").alias("pos"), F.col(value).alias("v")))
    x = obs.withColumn("_pos", F.row_number().over(asc))
    x = x.withColumn("_prev", F.last(known, ignorenulls=True).over(asc.rowsBetween(Window.unboundedPreceding, 0)))
    x = x.withColumn("_next", F.last(known, ignorenulls=True).over(desc.rowsBetween(Window.unboundedPreceding, 0)))
    a, i = F.col("_prev.v"), F.col("_prev.pos")
    b, j = F.col("_next.v"), F.col("_next.pos")
    inner = F.when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(),
                   a + (b - a) * (F.col("_pos") - i).cast("double") / (j - i).cast("double"))
    filled = F.coalesce(F.col(value), inner, a, b)
    return x.withColumn(out, filled).drop("_pos", "_prev", "_next")


def interpolate_gaps(obs: DataFrame) -> DataFrame:
    """Fill each (dataset, geo) series; is_imputed marks every originally missing value."""
    x = interpolate(obs, SERIES)
    return x.select("dataset", "measure", "geo", "period", "value", "flag", "filled",
                    F.col("value").isNull().alias("is_imputed"))


def imputation_summary(filled: DataFrame, obs: DataFrame) -> DataFrame:
    """Rows, imputed, unfilled, conflicting and flagged counts per dataset and period."""
    conflicts = obs.select("dataset", "geo", "period", "is_conflict")
    x = filled.join(conflicts, ["dataset", "geo", "period"], "left")
    return x.groupBy("dataset", "period").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("is_imputed")).cast("bigint").alias("n_imputed"),
        F.count_if(F.col("filled").isNull()).cast("bigint").alias("n_unfilled"),
        F.count_if(F.coalesce(F.col("is_conflict"), F.lit(False))).cast("bigint").alias("n_conflicts"),
        F.count_if(F.col("flag").isNotNull()).cast("bigint").alias("n_flagged"))


def imputation_counts(filled_with_conflict: DataFrame) -> DataFrame:
    """imputation_summary when the filled panel already carries is_conflict."""
    x = filled_with_conflict
    return x.groupBy("dataset", "period").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("is_imputed")).cast("bigint").alias("n_imputed"),
        F.count_if(F.col("filled").isNull()).cast("bigint").alias("n_unfilled"),
        F.count_if(F.col("is_conflict")).cast("bigint").alias("n_conflicts"),
        F.count_if(F.col("flag").isNotNull()).cast("bigint").alias("n_flagged"))


def series_coverage(obs: DataFrame) -> DataFrame:
    """First and last year, observed and missing values and the longest missing run per series."""
    w = Window.partitionBy(*SERIES).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    x = obs.withColumn("_island", F.count("value").over(w))
    runs = (x.where(F.col("value").isNull()).groupBy(*SERIES, "_island")
            .agg(F.count(F.lit(1)).alias("_len"))
            .groupBy(*SERIES).agg(F.max("_len").cast("int").alias("longest_gap")))
    base = obs.groupBy("dataset", "measure", "geo").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count(F.lit(1)).cast("bigint").alias("n_periods"),
        F.count("value").cast("bigint").alias("n_values"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("n_missing"),
        F.count("flag").cast("bigint").alias("n_flagged"))
    return (base.join(runs, SERIES, "left")
            .select("dataset", "measure", "geo", "first_period", "last_period", "n_periods", "n_values",
                    "n_missing", F.coalesce(F.col("longest_gap"), F.lit(0)).alias("longest_gap"), "n_flagged"))


def flag_counts(obs: DataFrame) -> DataFrame:
    """Observations per dataset, period and quality flag (null flag is its own group)."""
    return obs.groupBy("dataset", "period", "flag").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_obs"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("n_null_value"))
