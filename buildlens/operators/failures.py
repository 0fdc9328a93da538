"""What breaks jobs across all projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.functions import global_row_number
from buildlens.functions.common import clean_terminal
from buildlens.operators.logs import LOG_KEY, normalize_warning

ERROR_LABEL = "error:"


def failure_signatures(attrs: DataFrame, builds: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Failed jobs grouped by their last error message, the most frequent first.

    The message is the last error line of the job's log, or else of its stored error, without
    what varies between occurrences. Jobs without an error line are left out. Each log is
    reduced to that one line before it meets its job, so long logs cost no more than short ones.
    """
    logged = clean_lines.where(F.col("line").contains(ERROR_LABEL)).groupBy(*LOG_KEY).agg(
        F.max_by("line", "line_no").alias("_logged"))
    stored = F.filter(F.split(clean_terminal("error"), "\n"), lambda line: line.contains(ERROR_LABEL))
    of_build = builds.select(F.col("id").alias("build_id"), "project_id", "created_at")
    failed = attrs.where(F.col("status") == "failed").select(*LOG_KEY, F.try_element_at(stored, F.lit(-1)).alias("_stored"))
    told = failed.join(logged, LOG_KEY, "left").withColumn("line", F.coalesce("_logged", "_stored")).where("line is not null")
    _, message = normalize_warning(F.col("line"))
    # One row per message and build first: a message that breaks everything meets no single task.
    per_build = told.groupBy(message.alias("signature"), "build_id").agg(F.count("*").alias("jobs")).join(of_build, "build_id")
    per_project = per_build.groupBy("signature", "project_id").agg(
        F.sum("jobs").alias("jobs"), F.count("*").alias("builds"), F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
    groups = per_project.groupBy("signature").agg(
        F.sum("jobs").alias("jobs"), F.sum("builds").alias("builds"), F.count("*").alias("projects"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return global_row_number(groups, [F.col("jobs").desc(), F.col("signature")]).select(
        "signature", "position", "jobs", "builds", "projects", "first_seen", "last_seen")
