"""Maintenance jobs: each reads a snapshot, writes the next snapshot of the tables it
changes into a new folder, and returns the list of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildlens.operators import check_runs, deployments, reruns
from buildlens.operators import maintenance as m
from buildlens.plans._io import output_dir, write_result
from buildlens.plans.defaults import DEFAULT_NOW, DEFAULT_SYSTEMS
from buildlens.session import cut_lineage
from buildlens.sources import deliveries as d
from buildlens.sources.tables import read_tables, spread


def _now(now: str):
    return F.lit(now).cast("timestamp")


def _write_tables(tables: dict[str, DataFrame], path: str) -> None:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}.parquet")


def apply_retention(spark: SparkSession, location: str, now: str = DEFAULT_NOW, days: int = 90,
                    output: str | None = None) -> DataFrame:
    t = read_tables(spark, location)
    expired, kept = m.apply_retention(t.builds, t.build_attributes, t.build_effects, t.work_queue,
                                      t.failed_builds, _now(now), days)
    path = output_dir(expired, "retention", output)
    _write_tables(kept, f"{path}/tables")
    return write_result(expired, "retention", f"{path}/expired")


def settle_interrupted(spark: SparkSession, location: str, cutoff: str = DEFAULT_NOW,
                       now: str = DEFAULT_NOW, output: str | None = None) -> DataFrame:
    t = read_tables(spark, location)
    changes, tables = m.settle_interrupted(t.build_effects, t.work_queue, _now(cutoff), _now(now))
    path = output_dir(changes, "settle_interrupted", output)
    _write_tables(tables, f"{path}/tables")
    return write_result(changes, "settle_interrupted", f"{path}/changes")


def unblocked_backlog(spark: SparkSession, location: str) -> DataFrame:
    return m.unblocked_backlog(read_tables(spark, location).work_queue)


def dedupe_backlog(spark: SparkSession, location: str) -> DataFrame:
    return m.dedupe_backlog(read_tables(spark, location).work_queue)


def apply_cancellations(spark: SparkSession, location: str, now: str = DEFAULT_NOW,
                        output: str | None = None) -> DataFrame:
    t = read_tables(spark, location)
    changes, tables = m.apply_cancellations(t.work_queue, t.builds, t.build_attributes, _now(now))
    path = output_dir(changes, "cancellations", output)
    _write_tables(tables, f"{path}/tables")
    return write_result(changes, "cancellations", f"{path}/changes")


def apply_restarts(spark: SparkSession, location: str, systems: tuple[str, ...] = DEFAULT_SYSTEMS,
                   output: str | None = None) -> DataFrame:
    t = read_tables(spark, location)
    changes, tables = m.apply_restarts(t.work_queue, t.builds, t.build_attributes, t.build_effects,
                                       t.failed_builds, list(systems))
    path = output_dir(changes, "restarts", output)
    _write_tables(tables, f"{path}/tables")
    return write_result(changes, "restarts", f"{path}/changes")


def update_failure_cache(spark: SparkSession, location: str, url_prefix: str = "",
                         output: str | None = None) -> DataFrame:
    t = read_tables(spark, location)
    return write_result(m.update_failure_cache(t.failed_builds, t.build_attributes, t.builds, url_prefix),
                        "failed_builds", output)


def sync_check_runs(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The checks to create or update at the forge; the check runs are written anew."""
    t = read_tables(spark, location)
    report, stored = check_runs.sync_check_runs(t.builds, t.build_attributes, t.projects, t.check_runs)
    path = output_dir(report, "check_runs", output)
    _write_tables({"check_runs": stored}, f"{path}/tables")
    return write_result(report, "check_runs", f"{path}/report")


def apply_attribute_results(spark: SparkSession, location: str, results: DataFrame,
                            output: str | None = None) -> DataFrame:
    """Fold a batch of job starts and completions into the stored attributes."""
    t = read_tables(spark, location)
    return write_result(m.apply_attribute_results(t.build_attributes, results), "attribute_results", output)


def apply_build_transitions(spark: SparkSession, location: str, transitions: DataFrame,
                            output: str | None = None) -> DataFrame:
    """Fold a batch of build status transitions into the stored builds; effects of
    failed or cancelled builds that were still pending are written as failed."""
    t = read_tables(spark, location)
    builds, effects = m.apply_build_transitions(t.builds, t.build_effects, transitions)
    path = output_dir(builds, "build_transitions", output)
    effects.write.mode("overwrite").parquet(f"{path}/failed_effects")
    return write_result(builds, "build_transitions", f"{path}/builds")


def apply_effect_events(spark: SparkSession, location: str, events: DataFrame,
                        output: str | None = None) -> DataFrame:
    """Record a batch of effect triggers, discoveries, starts and finishes."""
    t = read_tables(spark, location)
    builds, effects = m.apply_effect_events(t.build_effects, t.builds, events)
    path = output_dir(effects, "effect_events", output)
    builds.write.mode("overwrite").parquet(f"{path}/builds")
    return write_result(effects, "effect_events", f"{path}/effects")


def apply_reruns(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Reset the builds and jobs that queued re-runs and re-run clicks on checks ask for;
    writes the tables anew and returns what was reset."""
    t = read_tables(spark, location)
    clicks = d.rerun_events(cut_lineage(d.decode_deliveries(spread(t.deliveries))))
    asked = cut_lineage(reruns.requested_reruns(t.work_queue, clicks, t.projects, t.builds, t.build_attributes, t.check_runs))
    report, tables = reruns.apply_reruns(asked, t.builds, t.build_attributes, t.build_effects, t.failed_builds)
    path = output_dir(report, "reruns", output)
    _write_tables(tables, f"{path}/tables")
    return write_result(report, "reruns", f"{path}/report")


def start_effects(spark: SparkSession, location: str, now: str = DEFAULT_NOW, output: str | None = None) -> DataFrame:
    """Start the deploy steps of the builds that may deploy; writes the builds, effects and
    work queue anew and returns what becomes of each step."""
    t = read_tables(spark, location)
    report, tables = deployments.start_effects(t.builds, t.projects, t.discovered_effects, t.build_effects, t.work_queue, _now(now))
    path = output_dir(report, "started_effects", output)
    _write_tables(tables, f"{path}/tables")
    return write_result(report, "started_effects", f"{path}/report")
