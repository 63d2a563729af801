"""Forecast queries over a folder of delivery tables.

Forecasting rereads the delivered cubes and works on the unrounded filled
panel, not on the warehouse's rounded facts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cubewright.operators import backtest, forecast as FC, history
from cubewright.plans.build import WarehouseBuild
from cubewright.session import apply_job_conf, materialize
from cubewright.sources.tables import read_deliveries


class ForecastBuild:
    """The forecast flow wired once over a warehouse build."""

    def __init__(self, build: WarehouseBuild, methods=("ARIMA", "Holt"), scopes=("holdout", "chosen")):
        self.b = build
        self.methods, self.scopes = methods, scopes

    @cached_property
    def series(self) -> DataFrame:
        return FC.migration_series(self.b.filled, self.b.dim_entity)

    @cached_property
    def eligibility(self) -> DataFrame:
        return FC.series_eligibility(self.series)

    @cached_property
    def fits(self) -> DataFrame:
        """Model fits, computed once for all that read them."""
        return materialize(FC.fit_series(self.series, self.methods, self.scopes))

    @cached_property
    def choice(self) -> DataFrame:
        return FC.select_model(self.eligibility, FC.holdout_rmse(self.fits))

    @cached_property
    def selected(self) -> DataFrame:
        return FC.forecast_selected(self.choice, self.fits)

    @cached_property
    def aligned(self) -> DataFrame:
        return FC.align_covariates(self.series, self.b.filled)

    @cached_property
    def future_covariates(self) -> DataFrame:
        return FC.extrapolate_covariates(self.b.filled, self.b.dim_entity)

    @cached_property
    def forest(self) -> DataFrame:
        """Forest forecasts, grown once: numbering the forecast fact reads them twice."""
        ahead = FC.extrapolate_covariates(self.b.filled, self.b.dim_entity, first=FC.LABEL_BASE + 1)
        return materialize(FC.forecast_forest(self.aligned, ahead))

    @cached_property
    def fact(self) -> DataFrame:
        return FC.fact_forecast(self.selected, self.forest, self.b.dim_entity)


def _fb(spark: SparkSession, folder: str, **kw) -> ForecastBuild:
    return ForecastBuild(WarehouseBuild.from_folder(spark, folder), **kw)


def series_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return _fb(spark, folder).eligibility


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return FC.holdout_split(_fb(spark, folder).series)


def align_covariates(spark: SparkSession, folder: str) -> DataFrame:
    return _fb(spark, folder).aligned


def extrapolate_covariates(spark: SparkSession, folder: str) -> DataFrame:
    return _fb(spark, folder).future_covariates


def forecast_holt(spark: SparkSession, folder: str) -> DataFrame:
    return FC.forecast_holt(_fb(spark, folder, methods=("Holt",), scopes=("full",)).fits)


def forecast_arima(spark: SparkSession, folder: str) -> DataFrame:
    return FC.forecast_arima(_fb(spark, folder, methods=("ARIMA",), scopes=("full",)).fits)


def holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return FC.holdout_rmse(_fb(spark, folder, scopes=("holdout",)).fits)


def select_model(spark: SparkSession, folder: str) -> DataFrame:
    return _fb(spark, folder, scopes=("holdout",)).choice


def forecast_selected(spark: SparkSession, folder: str) -> DataFrame:
    return _fb(spark, folder).selected


def forecast_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _fb(spark, folder).forest


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return FC.error_summary(_fb(spark, folder, scopes=("holdout",)).choice)


def method_counts(spark: SparkSession, folder: str) -> DataFrame:
    return FC.method_counts(_fb(spark, folder, scopes=("holdout",)).choice)


def best_fit_series(spark: SparkSession, folder: str) -> DataFrame:
    return FC.best_fit_series(_fb(spark, folder, scopes=("holdout",)).choice)


def approx_median_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return FC.approx_median_rmse(_fb(spark, folder, scopes=("holdout",)).choice)


def fact_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _fb(spark, folder).fact


def forecast_accuracy_by_method(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    d = read_deliveries(spark, folder)
    known = history.panel_history(d.lines, d.files, d.specs, d.geo)
    return backtest.forecast_accuracy_by_method(materialize(backtest.series_by_month(known, d.files)))


def backtest_forest(spark: SparkSession, folder: str) -> DataFrame:
    fb = _fb(spark, folder, scopes=("holdout",))
    return backtest.backtest_forest(FC.holdout_split(fb.series), fb.aligned, fb.choice)
