"""The checks that commits show at the forge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.schemas import ATTR_FAILURES, ATTR_UNFINISHED, BUILD_FINISHED

BUILD_CHECK = "ci/build"


def sync_check_runs(builds: DataFrame, attrs: DataFrame, projects: DataFrame,
                    check_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The checks each GitHub commit should show after its finished builds, and the stored
    check runs afterwards.

    A build has one check for itself and one per finished job, named after the last part of
    the job's name; where jobs share a name a failing one stands for it. The newest build
    with a check decides it. Passing job checks are reported only where they correct
    something: a check already shown, or a failure of an earlier build. A check that is
    already stored is updated, any other created.
    """
    hub = projects.where(F.col("forge") == "github").select(F.col("id").alias("project_id"))
    finished = builds.where(F.col("status").isin(BUILD_FINISHED)).join(hub, "project_id", "left_semi").select(
        "project_id", F.col("commit_sha").alias("sha"), F.col("id").alias("build_id"), F.col("status").alias("result"))
    whole = finished.select(
        "project_id", "sha", "build_id", F.lit(BUILD_CHECK).alias("name"), F.lit(None).cast("string").alias("attr"),
        F.when(F.col("result") == "succeeded", "success").when(F.col("result") == "cancelled", "cancelled")
        .otherwise("failure").alias("conclusion"))
    failing = F.col("status").isin(ATTR_FAILURES + ["cancelled"])
    jobs = attrs.where(~F.col("status").isin(ATTR_UNFINISHED)).select(
        "build_id", "attr", F.concat(F.lit("ci/"), F.substring_index("attr", ".", -1)).alias("name"),
        F.when(failing, "failure").otherwise("success").alias("conclusion")
    ).where(F.col("name") != BUILD_CHECK).join(finished.drop("result"), "build_id")
    # The smallest of these is the newest build's failing job, or else its first one:
    # 'failure' sorts before 'success'.
    choice = F.min(F.struct((-F.col("build_id")).alias("newest"), "conclusion", "attr"))
    key = ["project_id", "sha", "name"]
    decided = whole.unionByName(jobs).groupBy(*key).agg(
        choice.alias("c"), F.bool_or(F.col("conclusion") == "failure").alias("failed_once"))
    stored = check_runs.groupBy(*key).agg(F.max("external_id").alias("external_id"), F.lit(True).alias("shown"))
    shown = F.coalesce("shown", F.lit(False))
    report = decided.join(stored, key, "left").where(
        (F.col("name") == BUILD_CHECK) | (F.col("c.conclusion") == "failure") | shown | F.col("failed_once")
    ).select(*key, "c.attr", (-F.col("c.newest")).alias("build_id"), "c.conclusion",
             F.when(shown, "update").otherwise("create").alias("action"), "external_id")
    new_attr = report.where(F.col("action") == "update").select(*key, F.col("attr").alias("new_attr"), F.lit(True).alias("updated"))
    after = check_runs.join(new_attr, key, "left").withColumn(
        "attr", F.when(F.col("updated"), F.col("new_attr")).otherwise(F.col("attr"))).select(*check_runs.columns)
    return report, after
