"""Which commit is live per deploy step, and what still waits to be deployed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.operators.commits import commits_between
from buildlens.session import cut_lineage


def live_releases(effects: DataFrame, builds: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project and deploy step the commit of its last successful deploy, since when it is
    live, how many deploys failed after it, and the newest commit built on the default branch."""
    project = projects.select(F.col("id").alias("project_id"), "default_branch")
    built = builds.select(F.col("id").alias("build_id"), "project_id", F.coalesce("effects_commit_sha", "commit_sha").alias("sha"))
    deploys = effects.where("finished_at is not null").select(
        "build_id", F.col("name").alias("effect"), "status", F.struct("finished_at", "id").alias("at")).join(
        built, "build_id").join(project.select("project_id"), "project_id", "left_semi")
    deploys = cut_lineage(deploys.select("project_id", "effect", "status", "at", "sha"))
    live = deploys.where("status = 'succeeded'").groupBy("project_id", "effect").agg(
        F.max(F.struct("at", "sha")).alias("live"))
    failed = deploys.where("status = 'failed'").join(live, ["project_id", "effect"]).where("at > live.at").groupBy(
        "project_id", "effect").agg(F.count("*").alias("failed_since"))
    heads = builds.where("pr_number is null").join(
        project.withColumnRenamed("default_branch", "branch"), ["project_id", "branch"]).groupBy("project_id").agg(
        F.max(F.struct("number", "id", "commit_sha")).getField("commit_sha").alias("head_sha"))
    return live.join(failed, ["project_id", "effect"], "left").join(heads, "project_id", "left").select(
        "project_id", "effect", F.col("live.sha").alias("live_sha"), F.col("live.at.finished_at").alias("live_since"),
        F.coalesce("failed_since", F.lit(0)).alias("failed_since"), "head_sha")


def waiting_commits(live: DataFrame, commit_edges: DataFrame) -> DataFrame:
    """Commits (project_id, effect, sha) in the history of the newest commit but not in that of
    the live one. Steps with the same two commits share one walk."""
    pairs = live.where("live_sha != head_sha").select("project_id", "effect", F.col("live_sha").alias("good"), F.col("head_sha").alias("bad"))
    found = commits_between(pairs.select("project_id", "good", "bad"), commit_edges)
    return pairs.join(found, ["project_id", "good", "bad"]).select("project_id", "effect", "sha")


def release_status(live: DataFrame, waiting: DataFrame) -> DataFrame:
    """live_releases with the number of waiting commits; null where no newest commit is known."""
    counts = waiting.groupBy("project_id", "effect").agg(F.count("*").alias("waiting"))
    return live.join(counts, ["project_id", "effect"], "left").withColumn(
        "waiting", F.when(F.col("head_sha").isNotNull(), F.coalesce("waiting", F.lit(0))))
