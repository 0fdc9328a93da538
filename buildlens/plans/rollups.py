"""Roll-up jobs over builds, jobs and effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildlens.operators import performance, rollups, trends
from buildlens.plans.defaults import DEFAULT_NOW
from buildlens.sources.tables import read_tables


def build_progress(spark: SparkSession, location: str, q: str = "") -> DataFrame:
    t = read_tables(spark, location)
    return rollups.build_progress(t.build_attributes, q)


def fleet_metrics(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rollups.fleet_metrics(t.builds, t.build_attributes, t.projects)


def build_verdicts(spark: SparkSession, location: str, now: str = DEFAULT_NOW) -> DataFrame:
    t = read_tables(spark, location)
    return rollups.build_verdicts(t.builds, t.build_attributes, F.lit(now).cast("timestamp"))


def status_summaries(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rollups.status_summaries(t.builds, t.build_attributes)


def effect_summaries(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rollups.effect_summaries(t.build_effects, t.builds)


def daily_build_stats(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rollups.daily_build_stats(t.builds)


def queue_wait_times(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rollups.queue_wait_times(t.builds)


def approx_duration_quantiles(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rollups.approx_duration_quantiles(t.builds)


def approx_distinct_commits(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rollups.approx_distinct_commits(t.builds)


def flaky_attributes(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rollups.flaky_attributes(t.builds, t.build_attributes)


def top_failing_attributes(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    t = read_tables(spark, location)
    return rollups.top_failing_attributes(t.builds, t.build_attributes, k)


def effect_success_rates(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rollups.effect_success_rates(t.build_effects, t.builds)


def build_duration_trend(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return trends.build_duration_trend(t.projects, t.builds)


def slowest_attributes(spark: SparkSession, location: str, runs: int = 50, k: int = 10) -> DataFrame:
    t = read_tables(spark, location)
    return trends.slowest_attributes(t.builds, t.build_attributes, runs, k)


def failure_streaks(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return trends.failure_streaks(t.projects, t.builds, t.build_attributes)


def builder_load(spark: SparkSession, location: str) -> DataFrame:
    return performance.builder_load(read_tables(spark, location).build_attributes)


def delivery_performance(spark: SparkSession, location: str, effect: str = "deploy") -> DataFrame:
    t = read_tables(spark, location)
    return performance.delivery_performance(t.builds, t.build_effects, effect)


def machine_time_use(spark: SparkSession, location: str) -> DataFrame:
    """Machine time per project and month, by what became of the jobs it was spent on."""
    t = read_tables(spark, location)
    return performance.machine_time_use(t.builds, t.build_attributes)
