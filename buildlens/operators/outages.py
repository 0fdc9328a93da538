"""When infrastructure trouble hit several projects at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.functions import running_last
from buildlens.session import cut_lineage


def spells(times: DataFrame, gap_seconds: int) -> DataFrame:
    """Each distinct time of `times` (finished_at) with started_at, the first time of its
    spell. A spell goes on while the next time comes at most gap_seconds later."""
    # Every time asks for the last one before it, then becomes that for the next.
    asked = times.distinct().select("finished_at", F.explode(F.array(F.lit(0), F.lit(1))).alias("_turn"))
    asked = asked.withColumn("_own", F.when(F.col("_turn") == 1, F.col("finished_at")))
    before = running_last(asked, "_own", [F.col("finished_at"), F.col("_turn")], [], name="_before").where("_turn = 0")
    near = F.unix_micros("finished_at") - F.unix_micros("_before") <= gap_seconds * 1_000_000
    opened = before.select("finished_at", F.when(~F.coalesce(near, F.lit(False)), F.col("finished_at")).alias("_opened"))
    return running_last(opened, "_opened", [F.col("finished_at")], [], name="started_at").select("finished_at", "started_at")


def outage_jobs(failed: DataFrame, builds: DataFrame, gap_seconds: int = 15 * 60) -> DataFrame:
    """Transiently failed jobs of all projects with the outage that broke them.

    failed: rows of failed jobs with transient set. Jobs that finished close together make a
    spell, and a spell that touches two projects or more is an outage, named by started_at.
    """
    of_build = builds.select(F.col("id").alias("build_id"), "project_id")
    hit = cut_lineage(failed.where("transient and finished_at is not null").select("id", "build_id", "attr", "finished_at")
                      .join(of_build, "build_id"))
    placed = cut_lineage(hit.join(spells(hit.select("finished_at"), gap_seconds), "finished_at"))
    shared = placed.groupBy("started_at").agg(F.min("project_id").alias("a"), F.max("project_id").alias("b")).where("a != b")
    return placed.join(shared.select("started_at"), "started_at", "left_semi").select(
        "started_at", "finished_at", "project_id", "build_id", "id", "attr")


def outage_report(jobs: DataFrame) -> DataFrame:
    """One row per outage of outage_jobs: when it began and ended, and how much it broke."""
    # Per build, then per project: an outage that broke everything is counted by many tasks.
    per_build = jobs.groupBy("started_at", "project_id", "build_id").agg(F.count("*").alias("jobs"), F.max("finished_at").alias("ended_at"))
    per_project = per_build.groupBy("started_at", "project_id").agg(
        F.sum("jobs").alias("jobs"), F.count("*").alias("builds"), F.max("ended_at").alias("ended_at"))
    return per_project.groupBy("started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("jobs").alias("jobs"), F.sum("builds").alias("builds"), F.count("*").alias("projects"))
