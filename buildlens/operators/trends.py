"""Trends over build history: weekly duration percentiles, slowest jobs and the
failure streaks that are still open.

Percentiles are exact. Build durations are taken in whole seconds, so the state
Spark's `percentile` aggregate keeps per group is a count per distinct second: its
size is bounded by the longest build, not by how many builds a project has, and the
aggregate combines map-side before the shuffle. Job medians are taken over at most
`runs` rows per job, picked by a row_number window that Spark limits per partition
before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildlens.operators.history import default_branch_builds
from buildlens.schemas import ATTR_FAILURES

# Job statuses that end a failure streak: built, or already present locally.
ATTR_PASSES = ["succeeded", "skipped_local"]


def _micros(start: str, end: str) -> Column:
    return F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))


def _timed(df: DataFrame) -> DataFrame:
    """Rows with both times set and not running backwards."""
    return df.where(
        F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
        & (F.col("finished_at") >= F.col("started_at"))
    )


def build_duration_trend(projects: DataFrame, builds: DataFrame) -> DataFrame:
    """Per project and week (Monday 00:00 UTC, by creation time): count, median and
    90th percentile duration in whole seconds of finished (succeeded or failed)
    default-branch non-PR builds, and the change of both against the calendar week
    before; the change is null when that week had no such build."""
    finished = _timed(
        default_branch_builds(projects, builds).where(F.col("status").isin("succeeded", "failed"))
    ).select(
        "project_id",
        F.date_trunc("week", "created_at").cast("date").alias("week"),
        F.floor(_micros("started_at", "finished_at") / F.lit(1_000_000)).alias("secs"),
    )
    weekly = finished.groupBy("project_id", "week").agg(
        F.count(F.lit(1)).alias("builds"),
        F.percentile("secs", F.lit(0.5)).alias("median_secs"),
        F.percentile("secs", F.lit(0.9)).alias("p90_secs"),
    )
    # One row per project and week remains, so this window is small even for a
    # project holding most builds.
    before = F.lag(F.struct("week", "median_secs", "p90_secs")).over(
        Window.partitionBy("project_id").orderBy("week")
    )
    adjacent = before["week"] == F.date_sub("week", 7)
    return weekly.withColumn("_before", before).select(
        "project_id", "week", "builds", "median_secs", "p90_secs",
        F.when(adjacent, F.col("median_secs") - F.col("_before.median_secs")).alias("median_change_secs"),
        F.when(adjacent, F.col("p90_secs") - F.col("_before.p90_secs")).alias("p90_change_secs"),
    )


def slowest_attributes(builds: DataFrame, attrs: DataFrame, runs: int = 50, k: int = 10) -> DataFrame:
    """Per project, the k jobs (attributes) with the highest median build time over
    their last `runs` successful builds, newest by finish time (ties by job row id).
    Ranked by median descending, then name."""
    built = _timed(attrs.where(F.col("status") == "succeeded")).select(
        "id", "build_id", "attr", "finished_at",
        _micros("started_at", "finished_at").alias("micros"),
    ).join(builds.select(F.col("id").alias("build_id"), "project_id"), "build_id")
    newest = Window.partitionBy("project_id", "attr").orderBy(
        F.col("finished_at").desc(), F.col("id").desc()
    )
    last = built.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= runs)
    # Medians of whole microseconds are exact in a double; scale to seconds after.
    medians = last.groupBy("project_id", "attr").agg(
        F.count(F.lit(1)).alias("runs"),
        (F.percentile("micros", F.lit(0.5)) / F.lit(1_000_000.0)).alias("median_secs"),
        (F.max("micros") / F.lit(1_000_000.0)).alias("max_secs"),
    )
    slowest = Window.partitionBy("project_id").orderBy(F.col("median_secs").desc(), F.col("attr"))
    return (
        medians.withColumn("rank", F.row_number().over(slowest))
        .where(F.col("rank") <= k)
        .select("project_id", "attr", "rank", "runs", "median_secs", "max_secs")
    )


def failure_streaks(projects: DataFrame, builds: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per project and attribute, the open run of failures on the default branch:
    failed results (any of the four failure statuses) in non-PR default-branch builds
    numbered after the attribute's last pass (succeeded or skipped_local). Gives the
    number of failed builds, the first build of the run (number, id, creation time),
    the newest failed build number and the last passing build number (null if it
    never passed). Attributes whose newest finished result is a pass have no row;
    pending, building and cancelled results neither break nor extend a run."""
    on_branch = default_branch_builds(projects, builds).select(
        F.col("id").alias("build_id"), "project_id", "number", "created_at"
    )
    results = attrs.where(F.col("status").isin(ATTR_PASSES + ATTR_FAILURES)).select(
        "build_id", "attr", F.col("status").isin(ATTR_PASSES).alias("passed")
    ).join(on_branch, "build_id")
    last_pass = results.where("passed").groupBy("project_id", "attr").agg(
        F.max("number").alias("last_pass_number")
    )
    open_failures = (
        results.where(~F.col("passed"))
        .join(last_pass, ["project_id", "attr"], "left")
        .where(F.col("last_pass_number").isNull() | (F.col("number") > F.col("last_pass_number")))
    )
    first = F.min(F.struct("number", "build_id", "created_at"))
    return open_failures.groupBy("project_id", "attr").agg(
        F.count_distinct("build_id").alias("failed_builds"),
        first.alias("_first"),
        F.max("number").alias("latest_number"),
        F.max("last_pass_number").alias("last_pass_number"),
    ).select(
        "project_id", "attr", "failed_builds",
        F.col("_first.number").alias("since_number"),
        F.col("_first.build_id").alias("since_build_id"),
        F.col("_first.created_at").alias("since"),
        "latest_number", "last_pass_number",
    )
