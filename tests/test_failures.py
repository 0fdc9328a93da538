"""Failure signatures on built rows."""

from __future__ import annotations

import datetime as dt

from buildlens import schemas
from buildlens.operators.failures import failure_signatures
from tests.test_restarts import _rows


def test_signatures_count_jobs_by_their_last_error(spark):
    # Made-up failures: the log's last error line counts before the stored error.
    day = lambda d: dt.datetime(2026, 6, d)
    builds = _rows(spark, schemas.BUILDS, [{"id": i, "project_id": p, "created_at": day(d)} for i, p, d in [(1, 1, 5), (2, 1, 3), (3, 2, 9)]])
    jobs = _rows(spark, schemas.BUILD_ATTRIBUTES, [
        {"id": i, "build_id": b, "attr": attr, "status": status, "error": error} for i, (b, attr, status, error) in enumerate([
            (1, "a", "failed", "error: other"), (1, "b", "failed", "x\n\x1b[31merror:\x1b[0m  disk   full\nerror: disk full\nbye"),
            (2, "a", "failed", "error: disk full"), (3, "a", "failed", "error: no such file"), (3, "b", "failed", None),
            (3, "c", "failed", "Error: capital"), (3, "d", "cancelled", "error: disk full"), (9, "a", "failed", "error: disk full")])])
    lines = spark.createDataFrame([
        (1, "a", 1, "error: first"), (1, "a", 2, "error: disk full"), (1, "a", 3, "done"), (3, "b", 1, "warning: w"), (3, "d", 1, "error: x")],
        "build_id long, attr string, line_no long, line string")
    got = sorted(tuple(r) for r in failure_signatures(jobs, builds, lines).collect())
    assert got == [("disk full", 1, 3, 2, 1, day(3), day(5)), ("no such file", 2, 1, 1, 1, day(9), day(9))]


def test_without_failures_there_are_no_signatures(spark):
    none = [spark.createDataFrame([], s) for s in (schemas.BUILD_ATTRIBUTES, schemas.BUILDS)]
    lines = spark.createDataFrame([], "build_id long, attr string, line_no long, line string")
    assert failure_signatures(*none, lines).collect() == []
