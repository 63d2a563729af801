"""Analysis queries over the panel: trends, correlation, regression and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubewright.operators import cluster, forecast, panel_fit, peers, reconcile, shifts, stats, trends
from cubewright.plans.build import WarehouseBuild
from cubewright.sources.tables import read_table


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return WarehouseBuild.from_folder(spark, folder).wide_panel()


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    return trends.period_totals(_panel(spark, folder))


def endpoint_change(spark: SparkSession, folder: str) -> DataFrame:
    return trends.endpoint_change(trends.period_totals(_panel(spark, folder)))


def recent_net_mean(spark: SparkSession, folder: str) -> DataFrame:
    return trends.recent_net_mean(_panel(spark, folder))


def top_net_entities(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_net_entities(trends.recent_net_mean(_panel(spark, folder)))


def top_entity_history(spark: SparkSession, folder: str) -> DataFrame:
    panel = _panel(spark, folder)
    return trends.top_entity_history(panel, trends.top_net_entities(trends.recent_net_mean(panel)))


def entity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trends.entity_profile(_panel(spark, folder))


def pearson_tests(spark: SparkSession, folder: str) -> DataFrame:
    return stats.pearson_tests(trends.entity_profile(_panel(spark, folder)))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(trends.entity_profile(_panel(spark, folder)))


def regression_line(spark: SparkSession, folder: str) -> DataFrame:
    return stats.regression_line(trends.entity_profile(_panel(spark, folder)))


def panel_regression(spark: SparkSession, folder: str) -> DataFrame:
    return panel_fit.panel_regression(_panel(spark, folder))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    return stats.standardized_features(trends.entity_profile(_panel(spark, folder)))


def kmeans_elbow(spark: SparkSession, folder: str) -> DataFrame:
    return cluster.kmeans_elbow(stats.standardized_features(trends.entity_profile(_panel(spark, folder))))


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    return cluster.kmeans_assign(stats.standardized_features(trends.entity_profile(_panel(spark, folder))))


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    return cluster.cluster_members(kmeans_assign(spark, folder))


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    profile = trends.entity_profile(_panel(spark, folder))
    return cluster.cluster_profile(cluster.kmeans_assign(stats.standardized_features(profile)), profile)


def country_panel(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.country_panel(_panel(spark, folder), read_table(spark, folder, "geo_units"))


def similar_entities(spark: SparkSession, folder: str) -> DataFrame:
    return peers.similar_entities(_panel(spark, folder))


def level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    build = WarehouseBuild.from_folder(spark, folder)
    return shifts.level_shifts(forecast.migration_series(build.filled, build.dim_entity, "flag"))
