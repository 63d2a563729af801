"""Ingest queries over a folder of delivery tables.

Each function takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame, so callers decide when and where rows are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubewright.operators import breakdown, cubes, deliveries, gap_trials, gaps, history, reconcile, validation
from cubewright.session import apply_job_conf, unique_name, work_root
from cubewright.sources.store import TableStore
from cubewright.sources.tables import read_deliveries


def _inputs(spark: SparkSession, folder: str):
    apply_job_conf(spark)
    return read_deliveries(spark, folder)


def current_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return deliveries.current_deliveries(d.lines, d.files)


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return deliveries.late_deliveries(d.files)


def read_cube_headers(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return cubes.read_cube_headers(d.lines, d.files)


def parse_cells(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return cubes.parse_cells(d.lines, d.files)


def headline_cells(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return cubes.headline_cells(d.lines, d.files, d.specs, d.geo)


def cell_conflicts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Conflict report; the conflicting cells themselves become the store's table `quarantined_cells`."""
    d = _inputs(spark, folder)
    store = TableStore(spark, root or f"{work_root(spark)}/cubewright/{unique_name('conflicts')}")
    cells = cubes.quarantined_cells(cubes.headline_cells(d.lines, d.files, d.specs, d.geo))
    path = store.write_version("quarantined_cells", cells, "conflicts")
    kept = spark.read.parquet(path)
    store.commit("conflicts", {**store.current(), "quarantined_cells": (path, kept.count())})
    return cubes.cell_conflicts(kept)


def observations(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return cubes.observations(cubes.headline_cells(d.lines, d.files, d.specs, d.geo))


def interpolate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return gaps.interpolate_gaps(cubes.observations(cubes.headline_cells(d.lines, d.files, d.specs, d.geo)))


def imputation_summary(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    obs = cubes.observations(cubes.headline_cells(d.lines, d.files, d.specs, d.geo))
    x = gaps.interpolate(obs, gaps.SERIES)
    return gaps.imputation_counts(x.withColumn("is_imputed", x["value"].isNull()))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return gaps.series_coverage(cubes.observations(cubes.headline_cells(d.lines, d.files, d.specs, d.geo)))


def flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return gaps.flag_counts(cubes.observations(cubes.headline_cells(d.lines, d.files, d.specs, d.geo)))


def rejected_geos(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return cubes.rejected_geos(cubes.current_data_lines(d.lines, d.files), d.geo)


def approx_series_count(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return cubes.approx_series_count(cubes.current_data_lines(d.lines, d.files))


def line_defects(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return validation.line_defects(d.lines, d.files)


def revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return validation.revision_diff(d.lines, d.files)


def slice_currency_timeline(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return history.slice_currency_timeline(d.lines, d.files)


def panel_history(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    return history.panel_history(d.lines, d.files, d.specs, d.geo)


def flow_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    lines = cubes.current_data_lines(d.lines, d.files)
    observed = cubes.observations(cubes.headline_cells(d.lines, d.files, d.specs, d.geo, dl=lines))
    return breakdown.flow_breakdown(lines, d.specs, d.geo, observed)


def gap_fill_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return gap_trials.gap_fill_accuracy(observations(spark, folder))


def union_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    lines = cubes.current_data_lines(d.lines, d.files)
    filled = gaps.interpolate_gaps(cubes.observations(cubes.headline_cells(d.lines, d.files, d.specs, d.geo, dl=lines)))
    return reconcile.union_reconciliation(lines, d.specs, d.geo, filled)


def population_balance(spark: SparkSession, folder: str) -> DataFrame:
    d = _inputs(spark, folder)
    lines = cubes.current_data_lines(d.lines, d.files)
    observed = cubes.observations(cubes.headline_cells(d.lines, d.files, d.specs, d.geo, dl=lines))
    return reconcile.population_balance(lines, d.specs, d.geo, observed)
