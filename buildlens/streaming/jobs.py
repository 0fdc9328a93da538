"""Evaluator output as a stream: job records arrive at least once and in any order.

Each micro-batch stores its records and the dependencies they name, then spreads failures
through the graph known so far, but only in the builds that the batch touches. Everything
lies in tables with one folder per batch. A batch that is run again after a stop replaces its
own folders and reads only those of earlier batches, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildlens.session import cut_lineage, cut_lineage_counting
from buildlens.sources.eval_lines import parse_records

DERIVATION = ["build_id", "drv_path"]
# What the batches store. blocked tells why a derivation cannot be built: CANCELLED or FAILED.
TABLES = {
    "records": "build_id long, attr string, seq long, drv_path string, system string",
    "links": "build_id long, drv_path string, needed string",
    "blocked": "build_id long, drv_path string, blocked int",
}
# The stronger reason is the greater number.
CANCELLED, FAILED = 1, 2


def derivation_outcomes(attrs: DataFrame) -> DataFrame:
    """Derivations that failed (cached failures too) or were cancelled; a failure wins."""
    failed = F.col("status").isin("failed", "cached_failure")
    ended = attrs.where((failed | (F.col("status") == "cancelled")) & F.col("drv_path").isNotNull())
    return ended.groupBy(*DERIVATION).agg(F.max(F.when(failed, FAILED).otherwise(CANCELLED)).alias("blocked"))


def _stored(spark: SparkSession, path: str, name: str, before: int | None = None) -> DataFrame:
    """Rows that the batches (those before the given one) stored under a name."""
    rows = spark.read.schema(f"{TABLES[name]}, batch_id long").parquet(f"{path}/{name}")
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")


def prepare_intake(spark: SparkSession, path: str) -> None:
    """Empty tables for the first batch to read; existing ones stay as they are."""
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{name}/batch_id=-1")


def spread_blocks(links: DataFrame, blocked: DataFrame) -> DataFrame:
    """All blocked derivations after passing blocks on from needed derivations to those that
    need them, one step per round, until none gets a stronger one."""
    found = frontier = blocked
    while True:
        offered = links.join(frontier.withColumnRenamed("drv_path", "needed"), ["build_id", "needed"]).groupBy(
            *DERIVATION).agg(F.max("blocked").alias("blocked"))
        known = found.withColumnRenamed("blocked", "_known")
        stronger = offered.join(known, DERIVATION, "left").where("_known is null or blocked > _known").drop("_known")
        frontier, more = cut_lineage_counting(stronger, F.lit(True))
        if not more:
            return found
        found = cut_lineage(found.unionByName(frontier).groupBy(*DERIVATION).agg(F.max("blocked").alias("blocked")))


def settle_batch(attrs: DataFrame, path: str) -> Callable[[DataFrame, int], None]:
    """The step that takes in one micro-batch of evaluator lines (for foreachBatch)."""
    outcomes = derivation_outcomes(attrs)

    def step(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession

        def store(name: str, rows: DataFrame) -> DataFrame:
            """Store rows of this batch; returns them with those of earlier batches."""
            folder = f"{path}/{name}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(folder)
            return _stored(spark, path, name, batch_id).unionByName(spark.read.schema(TABLES[name]).parquet(folder))

        parsed = cut_lineage(parse_records(lines).where(F.col("kind").isin("job", "error")).select(
            *DERIVATION, "attr", "seq", "system", "needed"))
        records = store("records", parsed.select("build_id", "attr", "seq", "drv_path", "system").distinct())
        needed = parsed.select(*DERIVATION, F.explode("needed").alias("needed")).where("needed != drv_path").distinct()
        links = store("links", needed)

        builds = parsed.select("build_id").distinct()
        jobs = records.where("drv_path is not null").join(builds, "build_id", "left_semi").select(*DERIVATION).distinct()
        jobs = cut_lineage(jobs.join(outcomes, DERIVATION, "left"))
        # Blocks pass between jobs of the build, and only to those without an outcome.
        waiting = jobs.where("blocked is null").select(*DERIVATION)
        links = cut_lineage(links.distinct().join(waiting, DERIVATION, "left_semi").join(
            jobs.select("build_id", F.col("drv_path").alias("needed")), ["build_id", "needed"], "left_semi"))
        before = _stored(spark, path, "blocked", batch_id).join(waiting, DERIVATION, "left_semi")
        seeds = jobs.where("blocked is not null").unionByName(before).groupBy(*DERIVATION).agg(F.max("blocked").alias("blocked"))
        blocked = spread_blocks(links, cut_lineage(seeds))
        store("blocked", blocked.join(waiting, DERIVATION, "left_semi"))

    return step


def current_jobs(spark: SparkSession, path: str) -> DataFrame:
    """One row per build and attribute from its first record (lowest seq), with its status:
    dependency_failed or cancelled behind a failed or cancelled job, else pending."""
    first = _stored(spark, path, "records").groupBy("build_id", "attr").agg(
        F.min(F.struct("seq", "drv_path", "system")).alias("_first"))
    blocked = _stored(spark, path, "blocked").groupBy(*DERIVATION).agg(F.max("blocked").alias("blocked"))
    status = F.when(F.col("blocked") == FAILED, "dependency_failed").when(F.col("blocked") == CANCELLED, "cancelled")
    return first.select("build_id", "attr", "_first.*").join(blocked, DERIVATION, "left").select(
        "build_id", "attr", "seq", "drv_path", "system", F.coalesce(status, F.lit("pending")).alias("status"))
