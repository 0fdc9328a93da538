"""Re-runs of builds and single jobs, asked for in the work queue or at the forge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.operators.maintenance import requests, restart_builds


def requested_reruns(work_queue: DataFrame, clicks: DataFrame, projects: DataFrame, builds: DataFrame,
                     attrs: DataFrame, checks: DataFrame) -> DataFrame:
    """The builds (attr null) and jobs that pending re-runs and clicks on checks mean.

    A click means the build it names, if that belongs to the clicked repository's project,
    else the newest build of its commit; and the job for which its check was reported, else
    the whole build. Builds and jobs that do not exist are left out.
    """
    queued = requests(work_queue.where(F.col("status") == "pending"), "rerun").select("build_id", "attr")
    repos = projects.where(F.col("forge") == "github").groupBy("forge_repo_id").agg(F.min("id").alias("project_id"))
    clicked = clicks.join(repos, "forge_repo_id").select("project_id", "commit_sha", "name", "build_id")
    own = builds.select(F.col("id").alias("build_id"), "project_id", F.col("id").alias("_own"))
    newest = builds.groupBy("project_id", "commit_sha").agg(F.max("id").alias("_newest"))
    jobs = checks.groupBy("project_id", F.col("sha").alias("commit_sha"), "name").agg(F.max("attr").alias("attr"))
    found = clicked.join(own, ["build_id", "project_id"], "left").join(newest, ["project_id", "commit_sha"], "left").join(
        jobs, ["project_id", "commit_sha", "name"], "left").select(F.coalesce("_own", "_newest").alias("build_id"), "attr")
    asked = queued.unionByName(found).distinct().join(builds.select(F.col("id").alias("build_id")), "build_id", "left_semi")
    named = asked.where("attr is not null").join(attrs, ["build_id", "attr"], "left_semi")
    return asked.where("attr is null").unionByName(named.select("build_id", "attr"))


def apply_reruns(asked: DataFrame, builds: DataFrame, attrs: DataFrame, effects: DataFrame,
                 failed_builds: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Reset what requested_reruns found: a build with all its jobs and effects, or one job and
    its build. Cached failures of the reset jobs go. Returns one row per row reset or deleted,
    those already pending included, and the updated tables."""
    whole = asked.where("attr is null").select("build_id")
    hit = builds.select(F.col("id").alias("build_id"), "project_id").join(asked, "build_id", "left_semi")
    jobs = attrs.join(whole, "build_id", "left_semi").unionByName(
        attrs.join(whole, "build_id", "left_anti").join(asked, ["build_id", "attr"], "left_semi")).join(hit, "build_id")
    gone = failed_builds.join(jobs.select("project_id", F.col("drv_path").alias("derivation")), ["project_id", "derivation"], "left_semi")

    def reset(kind: str, rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), "project_id", F.col(key).alias("id"), F.lit(None).cast("string").alias("derivation"))

    report = reset("build", hit, "build_id").unionByName(reset("attribute", jobs, "id")).unionByName(
        reset("effect", effects.join(whole, "build_id", "left_semi").join(hit, "build_id"), "id")).unionByName(
        gone.select(F.lit("cached_failure").alias("kind"), "project_id", F.lit(None).cast("long").alias("id"), "derivation").distinct())
    modes = asked.withColumn("mode", F.when(F.col("attr").isNull(), "full").otherwise("job"))
    return report, restart_builds(modes, builds, attrs, effects, failed_builds, [])[1]
