"""Build-log jobs over the raw log chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildlens.operators import failures, logs, outages
from buildlens.plans._io import output_dir, write_result
from buildlens.schemas import ATTR_FAILURES
from buildlens.sources.tables import read_tables, spread


def _lines(spark: SparkSession, location: str, statuses: list[str] | None = None) -> DataFrame:
    """Numbered lines of every log, or only of jobs in the given statuses.

    Assembly cuts its lineage (a written table), so a later filter cannot reach below
    it: jobs that read a few failed logs restrict the chunks first and never assemble
    the rest of the fleet's logs.
    """
    t = read_tables(spark, location)
    chunks = t.log_chunks
    if statuses is not None:
        jobs = t.build_attributes.where(F.col("status").isin(statuses)).select(*logs.LOG_KEY)
        chunks = chunks.join(jobs, logs.LOG_KEY, "left_semi")
    return logs.assemble_log_lines(spread(chunks))


def _clean_lines(spark: SparkSession, location: str, statuses: list[str] | None = None) -> DataFrame:
    return logs.clean_log_lines(_lines(spark, location, statuses))


def assemble_log_lines(spark: SparkSession, location: str,
                       output: str | None = None) -> DataFrame:
    """Reassemble chunks into numbered lines and write them as the log_lines table."""
    return write_result(_lines(spark, location), "log_lines", output)


def clean_log_lines(spark: SparkSession, location: str) -> DataFrame:
    return _clean_lines(spark, location)


def render_log_events(spark: SparkSession, location: str) -> DataFrame:
    return logs.render_log_events(_lines(spark, location))


def log_tails(spark: SparkSession, location: str, n: int = 50) -> DataFrame:
    return logs.log_tails(_clean_lines(spark, location), n)


def cap_log_archive(spark: SparkSession, location: str, limit: int = logs.DEFAULT_LOG_LIMIT,
                    output: str | None = None) -> DataFrame:
    """Compact every log to the byte limit, write the compacted chunks (with a
    truncation marker where bytes were dropped) and return the per-log summary."""
    summary, compacted = logs.cap_log_archive(read_tables(spark, location).log_chunks, limit)
    path = output_dir(compacted, "capped_logs", output)
    compacted.write.mode("overwrite").parquet(f"{path}/chunks")
    return write_result(summary, "capped_logs", f"{path}/summary")


def failure_excerpts(spark: SparkSession, location: str, max_lines: int = 8) -> DataFrame:
    t = read_tables(spark, location)
    return logs.failure_excerpts(_lines(spark, location, ATTR_FAILURES), t.build_attributes, max_lines)


def transient_failures(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return logs.transient_failures(t.build_attributes, _clean_lines(spark, location, ["failed"]))


def warning_groups(spark: SparkSession, location: str, max_groups: int = 50) -> DataFrame:
    return logs.warning_groups(_clean_lines(spark, location), max_groups)


def attribute_details(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return logs.attribute_details(t.build_attributes, t.log_chunks)


def failure_report(spark: SparkSession, location: str, tail: int = 50) -> DataFrame:
    t = read_tables(spark, location)
    return logs.failure_report(t.builds, t.build_attributes,
                               _clean_lines(spark, location, ATTR_FAILURES + ["cancelled"]), tail)


def log_archive_compaction(spark: SparkSession, location: str,
                           limit: int = logs.DEFAULT_LOG_LIMIT,
                           output: str | None = None) -> DataFrame:
    """The whole log job: reassemble chunks, render build events, cap each rendered log
    at the byte limit (head, marker, whole final lines), clean the text and write the
    archive of numbered lines, each flagged with its log's truncation.

    The cap counts rendered bytes, one line (with its LF) per write, as they would be
    written by the build.
    """
    rendered = logs.render_log_events(_lines(spark, location))
    as_chunks = rendered.select(
        *logs.LOG_KEY, F.col("line_no").alias("seq"),
        F.encode(F.concat("line", F.lit("\n")), "UTF-8").alias("data"),
    )
    # Each rendered line has a number of its own, so no chunk repeats.
    summary, compacted = logs.cap_log_archive(as_chunks, limit, repeats=False)
    archived = logs.clean_log_lines(logs.assemble_log_lines(compacted, repeats=False)).join(
        summary.select(*logs.LOG_KEY, "truncated"), logs.LOG_KEY
    )
    return write_result(archived, "log_archive", output, partition_by=None)


def failure_signatures(spark: SparkSession, location: str) -> DataFrame:
    """What breaks jobs across all projects: failed jobs by their last error message."""
    t = read_tables(spark, location)
    return failures.failure_signatures(t.build_attributes, t.builds, _clean_lines(spark, location, ["failed"]))


def outage_report(spark: SparkSession, location: str, gap_seconds: int = 15 * 60, output: str | None = None) -> DataFrame:
    """When infrastructure trouble hit several projects at once. The jobs that each outage
    broke are written too, to run them again."""
    t = read_tables(spark, location)
    failed = logs.flag_transient(t.build_attributes, _clean_lines(spark, location, ["failed"]))
    path = output_dir(failed, "outages", output)
    jobs = write_result(outages.outage_jobs(failed, t.builds, gap_seconds), "outages", f"{path}/jobs")
    return write_result(outages.outage_report(jobs), "outages", f"{path}/outages")
