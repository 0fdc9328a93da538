"""How well the fleet performs: load of the build machines and delivery of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.functions import running_last, running_sum
from buildlens.schemas import ATTR_FAILURES

HOUR = 3_600_000_000  # microseconds


def builder_load(attrs: DataFrame) -> DataFrame:
    """Per system and hour, the seconds that machines spent on jobs (busy_secs) and the most
    jobs that ran at once (peak).

    A job counts in every hour it touches, and no longer at the instant it ends. Jobs
    without both times, or that end no later than they start, are left out; a null system
    is a group of its own.
    """
    runs = attrs.where(F.col("finished_at") > F.col("started_at")).select(
        "system", F.unix_micros("started_at").alias("began"), F.unix_micros("finished_at").alias("ended"))
    touched = F.sequence(F.floor(F.col("began") / HOUR), F.floor((F.col("ended") - 1) / HOUR))
    hours = runs.select("*", F.explode(touched).alias("h"))
    began = F.greatest(F.col("began") - F.col("h") * HOUR, F.lit(0))
    ended = F.least(F.col("ended") - F.col("h") * HOUR, F.lit(HOUR))
    # One job more from its start in the hour on, one less from its end on. Changes of one
    # instant add up first, so the running sum is the number of jobs from that instant on.
    steps = F.array(F.struct(began.alias("at"), F.lit(1).alias("change")),
                    F.struct(ended.alias("at"), F.lit(-1).alias("change")))
    changes = hours.select("system", "h", F.inline(steps)).groupBy("system", "h", "at").agg(F.sum("change").alias("change"))
    running = running_sum(changes, "change", [F.col("at")], ["system", "h"], name="jobs")
    # Ends less starts are the time spent.
    return running.groupBy("system", "h").agg(
        (-F.sum(F.col("change") * F.col("at")) / 1e6).alias("busy_secs"), F.max("jobs").alias("peak")
    ).select("system", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "busy_secs", "peak")


def delivery_performance(builds: DataFrame, effects: DataFrame, effect: str = "deploy") -> DataFrame:
    """Per project and month: deployments, how many failed, the median time from a build's
    creation to its successful deployment (lead_secs), and the median time from a failed
    deployment to the project's next successful one (restore_secs).

    Deployments are finished runs of `effect` that succeeded or failed, in the month they
    finished. Failures that no success has followed have no restore time.
    """
    ended = effects.where((F.col("name") == effect) & F.col("status").isin("succeeded", "failed")
                          & F.col("finished_at").isNotNull())
    runs = ended.select("id", "build_id", "status", F.unix_micros("finished_at").alias("at")).join(
        builds.select(F.col("id").alias("build_id"), "project_id", F.unix_micros("created_at").alias("created")), "build_id")
    passed = F.col("status") == "succeeded"
    # Going back in time, the last success met is the next one after each failure.
    backwards = runs.withColumns({"back": -F.col("at"), "back_id": -F.col("id"), "passed_at": F.when(passed, F.col("at"))})
    known = running_last(backwards, "passed_at", [F.col("back"), F.col("back_id")], ["project_id"], name="restored_at")
    failed = F.count_if(~passed)
    month = F.trunc(F.timestamp_micros("at").cast("date"), "month")
    return known.groupBy("project_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("deployments"), failed.alias("failed"),
        (failed / F.count(F.lit(1))).alias("failure_rate"),
        (F.median(F.when(passed, F.col("at") - F.col("created"))) / 1e6).alias("lead_secs"),
        (F.median(F.when(~passed, F.col("restored_at") - F.col("at"))) / 1e6).alias("restore_secs"))


def machine_time_use(builds: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per project and month, machine time that was useful, and time lost to jobs that failed,
    were cancelled, or repeated a success.

    A run repeats a success if the same job of the same source tree had already succeeded when
    it started. The earliest success of each job and tree tells that, so runs are never paired
    with each other. Each run counts once: cancelled before repeated before failed.
    """
    job = ["project_id", "tree_hash", "attr"]
    of_build = builds.select(F.col("id").alias("build_id"), "project_id", "tree_hash", F.col("status").alias("build_status"))
    runs = attrs.where(F.col("finished_at") > F.col("started_at")).select("build_id", "attr", "status", "started_at", "finished_at").join(of_build, "build_id")
    passed = runs.where((F.col("status") == "succeeded") & F.col("tree_hash").isNotNull()).groupBy(*job).agg(F.min("finished_at").alias("passed_at"))
    use = (F.when((F.col("status") == "cancelled") | (F.col("build_status") == "cancelled"), "cancelled")
           .when(F.col("passed_at") <= F.col("started_at"), "repeated").when(F.col("status").isin(ATTR_FAILURES), "failed").otherwise("useful"))
    timed = runs.join(passed, job, "left").select(
        "project_id", F.trunc("started_at", "month").alias("month"), use.alias("use"),
        (F.unix_micros("finished_at") - F.unix_micros("started_at")).alias("micros"))
    return timed.groupBy("project_id", "month").agg(*[
        (F.sum(F.when(F.col("use") == kind, F.col("micros")).otherwise(0)) / 1e6).alias(f"{kind}_secs")
        for kind in ("useful", "failed", "repeated", "cancelled")])
