"""Warehouse queries over a folder of delivery tables: dimensions, facts, checks, star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubewright.operators import integrity, star, warehouse
from cubewright.plans.build import WarehouseBuild
from cubewright.session import apply_job_conf
from cubewright.sources.tables import read_table


def dim_entity(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseBuild.from_folder(spark, folder).dim_entity


def dim_flow_type(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseBuild.from_folder(spark, folder).dim_flow_type


def dim_source(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseBuild.from_folder(spark, folder).dim_source


def dim_indicator(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseBuild.from_folder(spark, folder).dim_indicator


def fact_flow(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseBuild.from_folder(spark, folder).fact_flow()


def fact_indicator(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseBuild.from_folder(spark, folder).fact_indicator()


def extend_time_dim(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return warehouse.extend_time_dim(read_table(spark, folder, "time_periods"))


def conform_violations(spark: SparkSession, folder: str) -> DataFrame:
    b = WarehouseBuild.from_folder(spark, folder)
    return integrity.conform_violations(b.tables(keep_raw=True))


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.null_violations(WarehouseBuild.from_folder(spark, folder).tables())


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.key_violations(WarehouseBuild.from_folder(spark, folder).tables())


def star_flow(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseBuild.from_folder(spark, folder).star_flow()


def star_indicator(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseBuild.from_folder(spark, folder).star_indicator()


def wide_panel(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseBuild.from_folder(spark, folder).wide_panel()


def net_balance(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseBuild.from_folder(spark, folder).net_balance()


def net_balance_for_entity(spark: SparkSession, folder: str, entity_id: int | None = None) -> DataFrame:
    return star.net_balance_for_entity(WarehouseBuild.from_folder(spark, folder).net_balance(), entity_id)


def preview_facts(spark: SparkSession, folder: str) -> DataFrame:
    return star.preview_facts(WarehouseBuild.from_folder(spark, folder).fact_flow())


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return star.table_counts(WarehouseBuild.from_folder(spark, folder).tables())
