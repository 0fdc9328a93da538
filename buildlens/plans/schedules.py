"""Schedule jobs over the stored schedule entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildlens.operators import schedules as s
from buildlens.plans._io import output_dir, write_result
from buildlens.plans.defaults import DEFAULT_NOW, DEFAULT_WEEK_START
from buildlens.sources.tables import read_tables


def _resolved(spark: SparkSession, location: str) -> DataFrame:
    return s.resolve_schedules(read_tables(spark, location).scheduled_effects)


def resolve_schedules(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Resolve every spec; malformed ones are written apart without failing the job."""
    resolved = _resolved(spark, location)
    path = output_dir(resolved, "resolved_schedules", output)
    resolved.where(~F.col("ok")).select("project_id", "schedule_name", "effect", "when_spec").write.mode(
        "overwrite").parquet(f"{path}/rejects")
    return write_result(resolved.select(*s.RESOLVED_COLUMNS), "resolved_schedules", f"{path}/resolved")


def due_schedules(spark: SparkSession, location: str, now: str = DEFAULT_NOW,
                  output: str | None = None) -> DataFrame:
    """Entries due at now; the schedule table with their new last_run is written."""
    t = read_tables(spark, location)
    due = s.due_schedules(_resolved(spark, location), F.lit(now).cast("timestamp")).select(
        "project_id", "schedule_name", "effect", "new_last_run")
    path = output_dir(due, "due_schedules", output)
    due = write_result(due, "due_schedules", f"{path}/due")
    key = ["project_id", "schedule_name", "effect"]
    t.scheduled_effects.join(due, key, "left").select(
        *key, "when_spec", F.coalesce("new_last_run", "last_run").alias("last_run")
    ).write.mode("overwrite").parquet(f"{path}/scheduled_effects")
    return due


def next_occurrences(spark: SparkSession, location: str, now: str = DEFAULT_NOW) -> DataFrame:
    return s.next_occurrences(_resolved(spark, location).where("ok"), F.lit(now).cast("timestamp")).select(
        "project_id", "schedule_name", "effect", "next_at")


def schedule_overview(spark: SparkSession, location: str, now: str = DEFAULT_NOW) -> DataFrame:
    return s.schedule_overview(_resolved(spark, location), F.lit(now).cast("timestamp"))


def replace_schedules(spark: SparkSession, location: str, discovered: DataFrame,
                      refreshed: DataFrame) -> DataFrame:
    """The schedule table after replacing the refreshed projects' sets."""
    return s.replace_schedules(read_tables(spark, location).scheduled_effects, discovered, refreshed)


def schedule_reliability(spark: SparkSession, location: str, start: str = DEFAULT_WEEK_START,
                         end: str = DEFAULT_NOW) -> DataFrame:
    """Per schedule entry the runs expected in a span: missed, failed, and the latest run."""
    runs = read_tables(spark, location).scheduled_effect_runs
    return s.schedule_reliability(_resolved(spark, location), runs, F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
