"""Approximate summaries and samples of timesheets, over a folder of
extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce_analytics.operators import sketches
from workforce_analytics.operators.latest import effective_timesheets
from workforce_analytics.sources.extracts import sized_extracts


def approx_distinct_employees_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_employees_per_project(sized_extracts(spark, data_dir).timesheets)


def approx_hours_quantiles_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_hours_quantiles_by_project(effective_timesheets(sized_extracts(spark, data_dir).timesheets))


def heavy_hitter_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_projects(sized_extracts(spark, data_dir).timesheets)


def timesheet_stratified_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    return sketches.timesheet_stratified_sample(sized_extracts(spark, data_dir).timesheets, fraction, seed)
