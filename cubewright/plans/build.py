"""Lazy construction of the whole warehouse from delivered cubes.

`WarehouseBuild` wires the ingest, gap filling, dimensions and facts
together once, so every query and job shares one plan. With
`materialize=True` the filled panel (the expensive part: it reads every
current cube line) is cut from its lineage and reused by every later step.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.operators import cubes, gaps, integrity, star, warehouse
from cubewright.session import apply_job_conf, materialize
from cubewright.sources.tables import Deliveries, read_deliveries

WAREHOUSE_TABLES = ["dim_entity", "dim_time", "dim_flow_type", "dim_source", "dim_indicator",
                    "fact_flow", "fact_indicator"]


class WarehouseBuild:
    def __init__(self, deliveries: Deliveries, first: int = 2008, last: int = 2024,
                 materialize_panel: bool = True):
        self.d = deliveries
        self.first, self.last = first, last
        self.materialize_panel = materialize_panel

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "WarehouseBuild":
        apply_job_conf(spark)
        return cls(read_deliveries(spark, folder, with_time=True), **kw)

    @property
    def spark(self) -> SparkSession:
        return self.d.lines.sparkSession

    @cached_property
    def headline(self) -> DataFrame:
        return cubes.headline_cells(self.d.lines, self.d.files, self.d.specs, self.d.geo, self.first, self.last)

    @cached_property
    def filled(self) -> DataFrame:
        """Gap-filled panel with value, flag, filled, is_imputed and is_conflict."""
        obs = cubes.observations(self.headline)
        x = gaps.interpolate(obs, gaps.SERIES).withColumn("is_imputed", F.col("value").isNull())
        return materialize(x) if self.materialize_panel else x

    @cached_property
    def dim_entity(self) -> DataFrame:
        return warehouse.dim_entity(self.d.geo)

    @cached_property
    def dim_time(self) -> DataFrame:
        return warehouse.dim_time(self.spark, self.first, self.last)

    @cached_property
    def dim_flow_type(self) -> DataFrame:
        return warehouse.dim_flow_type(self.d.specs)

    @cached_property
    def dim_source(self) -> DataFrame:
        return warehouse.dim_source(self.d.specs)

    @cached_property
    def dim_indicator(self) -> DataFrame:
        return warehouse.dim_indicator(self.d.specs)

    def fact_flow(self, keep_raw: bool = False) -> DataFrame:
        return warehouse.fact_flow(self.filled, self.d.specs, self.dim_entity, self.dim_time, keep_raw)

    def fact_indicator(self, keep_raw: bool = False) -> DataFrame:
        return warehouse.fact_indicator(self.filled, self.d.specs, self.dim_entity, self.dim_time, keep_raw)

    def tables(self, keep_raw: bool = False) -> dict[str, DataFrame]:
        return {
            "dim_entity": self.dim_entity, "dim_time": self.dim_time, "dim_flow_type": self.dim_flow_type,
            "dim_source": self.dim_source, "dim_indicator": self.dim_indicator,
            "fact_flow": self.fact_flow(keep_raw), "fact_indicator": self.fact_indicator(keep_raw),
        }

    def star_flow(self) -> DataFrame:
        return star.star_flow(self.fact_flow(), self.dim_entity, self.dim_time, self.dim_flow_type)

    def star_indicator(self) -> DataFrame:
        return star.star_indicator(self.fact_indicator(), self.dim_entity, self.dim_time, self.dim_indicator)

    def wide_panel(self) -> DataFrame:
        return star.wide_panel(self.star_flow(), self.star_indicator())

    def net_balance(self) -> DataFrame:
        return star.net_balance(self.fact_flow(), self.dim_flow_type)

    def checks(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        plain = {k: v.drop("_raw") for k, v in tables.items()}
        return {
            "conform_violations": integrity.conform_violations(tables),
            "null_violations": integrity.null_violations(plain),
            "key_violations": integrity.key_violations(plain),
            "orphan_facts": integrity.orphan_facts(plain),
        }
