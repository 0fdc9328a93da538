"""Jobs over the stored tables as a whole: loading with quality counts, and the
public export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildlens.functions import clean_terminal
from buildlens.plans._io import output_dir, write_result
from buildlens.sources.tables import read_tables, table_quality

STORED = ["projects", "builds", "build_attributes", "build_effects", "scheduled_effects",
          "failed_builds", "work_queue"]


def load_ci_tables(spark: SparkSession, location: str, register: bool = True) -> DataFrame:
    """Read the stored tables with their declared schemas, register them as temporary
    views for later jobs, and report rows read and rows breaking a declared key or
    required column per table."""
    t = read_tables(spark, location)
    tables = {name: t[name] for name in STORED}
    if register:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return table_quality(tables)


def _iso(column: str):
    # ISO-8601 in UTC with microseconds and a Z suffix (the session clock is UTC).
    return F.date_format(column, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias(column)


def export_public_views(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the public shapes of builds and projects (internal counters dropped,
    errors cleaned of terminal escapes, timestamps as ISO text); returns the written
    build rows."""
    t = read_tables(spark, location)
    public_builds = t.builds.select(
        "id", "project_id", "number", "status", "commit_sha", "branch", "pr_number",
        clean_terminal("error").alias("error"), _iso("created_at"), _iso("started_at"), _iso("finished_at"),
    )
    public_projects = t.projects.select(
        "id", "forge", "owner", "name", "default_branch", "url", "private", "enabled",
        _iso("created_at"), _iso("updated_at"),
    )
    path = output_dir(public_builds, "public_views", output)
    public_projects.write.mode("overwrite").json(f"{path}/projects")
    return write_result(public_builds, "public_views", f"{path}/builds")
