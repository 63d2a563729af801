"""Readers for the raw delivery tables of the warehouse.

All readers take the folder that holds the Parquet tables as an argument.
Column selection happens here so Parquet scans read only what jobs use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("cube_lines", "cube_files", "dataset_specs", "geo_units", "time_periods")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Deliveries:
    """The raw inputs of one load: delivered lines and files plus reference tables."""

    lines: DataFrame
    files: DataFrame
    specs: DataFrame
    geo: DataFrame
    time: DataFrame | None = None


def read_deliveries(spark: SparkSession, folder: str, with_time: bool = False) -> Deliveries:
    """Read cube_lines, cube_files, dataset_specs, geo_units (and time_periods)."""
    lines = read_table(spark, folder, "cube_lines").select("line_id", "file_name", "line_no", "text")
    files = read_table(spark, folder, "cube_files").select(
        "file_name", "dataset", "slice_code", "released_at", "received_at", "declared_lines", "checksum")
    specs = read_table(spark, folder, "dataset_specs")
    geo = read_table(spark, folder, "geo_units")
    time = read_table(spark, folder, "time_periods") if with_time else None
    return Deliveries(lines, files, specs, geo, time)
