"""What merging a pull request would change among the jobs of its target branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.functions import running_last
from buildlens.schemas import ATTR_FAILURES

PASSING = ("succeeded", "skipped_local")


def pull_request_impact(builds: DataFrame, attrs: DataFrame) -> DataFrame:
    """Jobs that each pull request adds, removes, breaks or fixes.

    A pull request is judged by its last finished and evaluated build, against the last such
    build of its target branch before that one. The branch's builds reach the pull requests
    by one pass over builds in order, not by pairs, and jobs meet in one aggregation over
    those of the builds compared.
    """
    judged = builds.where(F.col("status").isin("succeeded", "failed") & F.col("eval_completed")).select(
        "project_id", "branch", "pr_number", "number", F.col("id").alias("build_id"),
        F.when(F.col("pr_number").isNull(), F.col("id")).alias("_own"))
    placed = running_last(judged, "_own", [F.col("number"), F.col("build_id")], ["project_id", "branch"], name="base_build_id")
    pulls = placed.where("pr_number is not null").groupBy("project_id", "pr_number").agg(
        F.max(F.struct("number", "build_id", "base_build_id")).alias("_last")).select(
        "project_id", "pr_number", "_last.build_id", "_last.base_build_id").where("base_build_id is not null")
    results = attrs.select(F.col("build_id").alias("_build"), "attr", F.struct("id", "status").alias("_result"))
    sides = pulls.select("*", F.explode(F.array("build_id", "base_build_id")).alias("_build")).join(results, "_build")
    of_base = F.col("_build") == F.col("base_build_id")
    both = sides.groupBy("project_id", "pr_number", "attr", "build_id", "base_build_id").agg(
        F.max(F.when(of_base, F.col("_result"))).getField("status").alias("base_status"),
        F.max(F.when(~of_base, F.col("_result"))).getField("status").alias("pr_status"))

    def passes(side: str):
        return F.col(side).isin(*PASSING)

    def fails(side: str):
        return F.col(side).isin(*ATTR_FAILURES)

    change = (F.when(F.col("base_status").isNull(), "added").when(F.col("pr_status").isNull(), "removed")
              .when(passes("base_status") & fails("pr_status"), "broken")
              .when(fails("base_status") & passes("pr_status"), "fixed"))
    return both.withColumn("change", change).where("change is not null").select(
        "project_id", "pr_number", "attr", "build_id", "base_build_id", "change", "base_status", "pr_status")
