"""Which stored artifacts are still needed, and which commits broke a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.operators.commits import commits_between
from buildlens.operators.graph import needed_closure
from buildlens.session import cut_lineage

# Why a path is kept, strongest first.
REASONS = ("latest", "unfinished", "needed")


def store_cleanup_plan(store_paths: DataFrame, attrs: DataFrame, latest: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every stored path with keep and the strongest reason for it.

    latest: build_id and attr of the latest results, which are kept like unfinished attributes,
    with their derivation and outputs. A kept derivation keeps all that any build's job record
    says it needs, step by step, and the outputs of every attribute it was built for.
    """
    outputs = F.filter(F.map_values("outputs"), lambda path: path.isNotNull())
    a = attrs.select("build_id", "attr", "drv_path", "status", outputs.alias("outputs"))
    first = a.join(latest.select("build_id", "attr").distinct().withColumn("_latest", F.lit(0)), ["build_id", "attr"], "left")
    rank = F.coalesce("_latest", F.when(F.col("status").isin("pending", "building"), 1))
    held = cut_lineage(first.withColumn("rank", rank).where("rank is not null").select("drv_path", "outputs", "rank"))
    own = held.select(F.explode(F.concat(F.coalesce("outputs", F.array().cast("array<string>")), F.array("drv_path"))).alias("path"), "rank")
    needs = jobs.select(F.col("drv_path").alias("path"), F.explode("needed").alias("needed"))
    closure = needed_closure(held.where("drv_path is not null").select(F.col("drv_path").alias("path")), needs)
    built = a.join(closure.withColumnRenamed("path", "drv_path"), "drv_path", "left_semi").select(F.explode("outputs").alias("path"))
    kept = own.unionByName(closure.unionByName(built).withColumn("rank", F.lit(2))).where("path is not null").groupBy("path").agg(F.min("rank").alias("rank"))
    reason = reduce(lambda found, n: found.when(F.col("rank") == n, REASONS[n]), range(1, len(REASONS)), F.when(F.col("rank") == 0, REASONS[0]))
    return store_paths.select("path").join(kept, "path", "left").select("path", F.col("rank").isNotNull().alias("keep"), reason.alias("reason"))


def regression_suspects(projects: DataFrame, builds: DataFrame, attrs: DataFrame, commit_edges: DataFrame) -> DataFrame:
    """For each job that now fails on its project's default branch, the commits between its last
    pass and its first failure after that: what the failing commit has in its history and the
    passing one has not."""
    b = builds.where("pr_number is null").join(
        projects.select(F.col("id").alias("project_id"), F.col("default_branch").alias("branch")), ["project_id", "branch"]).select(
        F.col("id").alias("build_id"), "project_id", "number", "commit_sha")
    passed = F.col("status").isin("succeeded", "skipped_local")
    place = F.struct("number", "build_id", "id", "commit_sha")
    results = attrs.where(passed | (F.col("status") == "failed")).join(b, "build_id").select("project_id", "attr", passed.alias("passed"), place.alias("_at"))
    results = cut_lineage(results)
    good = results.where("passed").groupBy("project_id", "attr").agg(F.max("_at").alias("_good"))
    broken = results.where("not passed").join(good, ["project_id", "attr"]).where("_at > _good").groupBy("project_id", "attr").agg(
        F.min("_at").alias("_bad"), F.first("_good").alias("_good"))
    broken = cut_lineage(broken.select(
        "project_id", "attr", F.col("_good.build_id").alias("good_build_id"), F.col("_bad.build_id").alias("bad_build_id"),
        F.col("_good.commit_sha").alias("good"), F.col("_bad.commit_sha").alias("bad")).where("good != bad"))
    suspects = commits_between(broken.select("project_id", "good", "bad"), commit_edges)
    rows = broken.join(suspects, ["project_id", "good", "bad"])
    built = builds.select("project_id", F.col("commit_sha").alias("sha"), F.lit(True).alias("built")).distinct()
    return rows.join(built, ["project_id", "sha"], "left").select(
        "project_id", "attr", "sha", "good_build_id", "bad_build_id", F.coalesce("built", F.lit(False)).alias("built"))
