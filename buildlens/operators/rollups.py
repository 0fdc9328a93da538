"""Per-build, per-project and fleet-wide roll-ups of build and job outcomes.

All are grouped aggregations, which Spark runs with a partial (map-side) aggregate
before the shuffle, so a build or project holding a third of all rows costs one
partial row per input partition, not a third of the data in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildlens.functions import duration_secs
from buildlens.schemas import ATTR_FAILURES, ATTR_UNFINISHED, BUILD_UNFINISHED, EFFECT_UNFINISHED


def build_progress(attrs: DataFrame, q: str = "") -> DataFrame:
    """Attribute counts per status for each build; done = total - pending - building."""
    rows = attrs.where(F.col("attr").contains(q)) if q else attrs
    s = F.col("status")
    counts = rows.groupBy("build_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "pending").alias("pending"),
        F.count_if(s == "building").alias("building"),
        F.count_if(s == "succeeded").alias("succeeded"),
        F.count_if(s == "skipped_local").alias("skipped_local"),
        F.count_if(s == "cancelled").alias("cancelled"),
        F.count_if(s.isin(ATTR_FAILURES)).alias("failed"),
    )
    return counts.withColumn("done", F.col("total") - F.col("pending") - F.col("building"))


def fleet_metrics(builds: DataFrame, attrs: DataFrame, projects: DataFrame) -> DataFrame:
    """Fleet-wide gauges as (metric, label, value) rows, with no per-project labels."""
    def by_status(df: DataFrame, metric: str) -> DataFrame:
        return df.groupBy("status").count().select(
            F.lit(metric).alias("metric"), F.col("status").alias("label"),
            F.col("count").cast("double").alias("value"),
        )

    secs = duration_secs("started_at", "finished_at")
    build_totals = builds.agg(
        F.count_if(F.col("status").isin(BUILD_UNFINISHED)).cast("double").alias("unfinished_builds"),
        F.coalesce(F.sum(secs), F.lit(0.0)).alias("duration_seconds_sum"),
        F.count(secs).cast("double").alias("duration_count"),
    )
    project_totals = projects.agg(
        F.count_if(F.col("enabled")).cast("double").alias("projects_enabled"),
        F.count(F.lit(1)).cast("double").alias("projects_total"),
    )
    gauges = build_totals.crossJoin(project_totals)  # two one-row aggregates
    gauge_rows = gauges.unpivot(
        [], ["unfinished_builds", "duration_seconds_sum", "duration_count",
             "projects_enabled", "projects_total"], "metric", "value",
    ).select("metric", F.lit("").alias("label"), "value")
    return reduce(
        DataFrame.unionByName,
        [by_status(builds, "builds_by_status"), by_status(attrs, "attributes_by_status"),
         gauge_rows],
    )


def _attr_flags(attrs: DataFrame) -> DataFrame:
    s = F.col("status")
    return attrs.groupBy("build_id").agg(
        F.bool_or(s.isin(ATTR_UNFINISHED)).alias("_open"),
        F.bool_or(s.isin(ATTR_FAILURES)).alias("_failed"),
        F.bool_or(s == "cancelled").alias("_cancelled"),
    )


def build_verdicts(builds: DataFrame, attrs: DataFrame, now: Column) -> DataFrame:
    """Final status of each build from its attributes.

    Any unfinished attribute leaves the build as it is. Otherwise a failure beats a
    cancellation beats success, and a build without attributes succeeds. Settling
    bumps the generation and stamps finished_at unless one is already set.
    """
    flags = _attr_flags(attrs)
    joined = builds.select(
        F.col("id").alias("build_id"), "status", "status_generation", "finished_at"
    ).join(flags, "build_id", "left")
    settled = ~F.coalesce(F.col("_open"), F.lit(False))
    verdict = (
        F.when(F.coalesce("_failed", F.lit(False)), "failed")
        .when(F.coalesce("_cancelled", F.lit(False)), "cancelled")
        .otherwise("succeeded")
    )
    return joined.select(
        "build_id",
        settled.alias("settled"),
        F.when(settled, verdict).otherwise(F.col("status")).alias("new_status"),
        (F.col("status_generation") + F.when(settled, 1).otherwise(0)).alias("new_generation"),
        F.coalesce(
            F.col("finished_at"), F.when(settled, now.cast("timestamp"))
        ).alias("new_finished_at"),
    )


def status_summaries(builds: DataFrame, attrs: DataFrame) -> DataFrame:
    """What a forge is told about each build's commit: counts, state and description.

    Counting: the four failures count as failed, cancelled as cancelled, and every other
    status (pending included) as succeeded. A failed build with no failed attribute and
    no tree hash is a merge conflict; a cancelled build with no attributes was
    superseded. The evaluation line counts warning groups.
    """
    s = F.col("status")
    counts = attrs.groupBy("build_id").agg(
        F.count_if(s.isin(ATTR_FAILURES)).alias("failed"),
        F.count_if(s == "cancelled").alias("cancelled"),
        F.count_if(~s.isin(ATTR_FAILURES + ["cancelled"])).alias("succeeded"),
    )
    b = builds.select(
        F.col("id").alias("build_id"), "commit_sha", F.col("status").alias("build_status"),
        "tree_hash", "eval_completed", "eval_warnings",
    ).join(counts, "build_id", "left").fillna(0, ["failed", "cancelled", "succeeded"])
    total = F.col("failed") + F.col("cancelled") + F.col("succeeded")
    parts = F.concat_ws(
        ", ",
        F.when(F.col("cancelled") > 0, F.format_string("%d cancelled", "cancelled")),
        F.when(F.col("failed") > 0, F.format_string("%d failed", "failed")),
        F.when(F.col("succeeded") > 0, F.format_string("%d succeeded", "succeeded")),
    )
    state = (
        F.when(F.col("build_status") == "succeeded", "success")
        .when(F.col("build_status") == "cancelled", "error")
        .when(F.col("build_status") == "failed", "failure")
        .otherwise("pending")
    )
    description = (
        F.when(F.col("build_status") == "succeeded",
               F.format_string("%d attributes built", "succeeded"))
        .when(F.col("build_status") == "cancelled",
              F.when(total > 0, parts).otherwise("build cancelled (superseded)"))
        .when(F.col("build_status") == "failed",
              F.when(F.col("failed") > 0,
                     F.format_string("%d of %d attributes failed", "failed", total))
              .when(F.col("tree_hash").isNotNull(), "build failed")
              .otherwise("merge conflict"))
        .otherwise("build in progress")
    )
    n_warnings = F.coalesce(F.size("eval_warnings"), F.lit(0))
    eval_base = (
        F.when(F.col("eval_completed"), "evaluation succeeded")
        .when(F.col("build_status").isin("pending", "evaluating"), "evaluation pending")
        .otherwise("evaluation failed")
    )
    eval_line = F.when(
        n_warnings > 0,
        F.format_string(
            "%s (%d %s)", eval_base, n_warnings,
            F.when(n_warnings == 1, "warning").otherwise("warnings"),
        ),
    ).otherwise(eval_base)
    return b.select(
        "build_id", "commit_sha", "build_status", "failed", "cancelled", "succeeded",
        state.alias("state"), F.substring(description, 1, 255).alias("description"),
        eval_line.alias("eval_description"),
    )


def effect_summaries(effects: DataFrame, builds: DataFrame) -> DataFrame:
    """Counts of failed and succeeded effects per build once none is still running,
    attributed to the commit that triggered them, else the build's commit."""
    s = F.col("status")
    per_build = effects.groupBy("build_id").agg(
        F.bool_or(s.isin(EFFECT_UNFINISHED)).alias("_open"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s == "succeeded").alias("succeeded"),
    ).where(~F.col("_open"))
    return per_build.join(
        builds.select(
            F.col("id").alias("build_id"),
            F.coalesce("effects_commit_sha", "commit_sha").alias("commit_sha"),
        ),
        "build_id",
    ).select("build_id", "commit_sha", "failed", "succeeded")


def daily_build_stats(builds: DataFrame) -> DataFrame:
    """Per project and UTC day of creation: builds by final status and durations."""
    s = F.col("status")
    secs = duration_secs("started_at", "finished_at")
    return builds.groupBy("project_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "succeeded").alias("succeeded"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s == "cancelled").alias("cancelled"),
        F.avg(secs).alias("mean_secs"),
        F.max(secs).alias("max_secs"),
    )


def queue_wait_times(builds: DataFrame) -> DataFrame:
    """Per project and UTC day of creation: waits from creation to start."""
    wait = duration_secs("created_at", "started_at")
    return (
        builds.where(F.col("started_at").isNotNull())
        .groupBy("project_id", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(wait).alias("mean_wait"),
             F.max(wait).alias("max_wait"))
    )


def approx_duration_quantiles(builds: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of succeeded build durations per project.

    percentile_approx keeps a bounded sketch per group and merges sketches across
    partitions; each answer is a real duration whose rank is within n / accuracy of
    the exact one.
    """
    secs = duration_secs("started_at", "finished_at")
    q = F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy)
    return (
        builds.where(
            (F.col("status") == "succeeded") & F.col("started_at").isNotNull()
            & F.col("finished_at").isNotNull()
        )
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("project_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def approx_distinct_commits(builds: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Builds and an estimated count of distinct commits per project (HyperLogLog++
    sketches merged across partitions, relative standard deviation rsd)."""
    return builds.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("builds"),
        F.approx_count_distinct("commit_sha", rsd).cast("bigint").alias("commits"),
    )


def flaky_attributes(builds: DataFrame, attrs: DataFrame) -> DataFrame:
    """Attributes that both failed and succeeded on the same commit of a project."""
    s = F.col("status")
    joined = attrs.where(s.isin("failed", "succeeded")).select("build_id", "attr", "status").join(
        builds.select(F.col("id").alias("build_id"), "project_id", "commit_sha"), "build_id"
    )
    return (
        joined.groupBy("project_id", "commit_sha", "attr")
        .agg(F.count_if(s == "failed").alias("failures"),
             F.count_if(s == "succeeded").alias("successes"))
        .where((F.col("failures") > 0) & (F.col("successes") > 0))
    )


def top_failing_attributes(builds: DataFrame, attrs: DataFrame, k: int = 10) -> DataFrame:
    """Per project, the k attributes with the most failed runs (ties by name)."""
    failures = attrs.where(F.col("status").isin(ATTR_FAILURES)).select("build_id", "attr").join(
        builds.select(F.col("id").alias("build_id"), "project_id"), "build_id"
    ).groupBy("project_id", "attr").agg(F.count(F.lit(1)).alias("failures"))
    w = Window.partitionBy("project_id").orderBy(F.col("failures").desc(), F.col("attr"))
    return (
        failures.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("project_id", "attr", "rank", "failures")
    )


def effect_success_rates(effects: DataFrame, builds: DataFrame) -> DataFrame:
    """Per project and effect name: finished runs, failures and failure rate."""
    finished = effects.where(F.col("status").isin("succeeded", "failed")).select(
        "build_id", "name", "status"
    ).join(builds.select(F.col("id").alias("build_id"), "project_id"), "build_id")
    return (
        finished.groupBy("project_id", "name")
        .agg(F.count(F.lit(1)).alias("runs"),
             F.count_if(F.col("status") == "failed").alias("failed"))
        .withColumn("failure_rate", F.col("failed") / F.col("runs"))
    )
