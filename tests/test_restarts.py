"""Restart and re-run requests on a few built rows."""

from __future__ import annotations

from buildlens import schemas
from buildlens.operators.maintenance import apply_restarts


def _rows(spark, schema, rows):
    """Rows of a stored table from the columns that matter; all others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows],
                                 schema=schema.__class__([f.__class__(f.name, f.dataType, True) for f in schema]))


def test_requests_of_one_build_add_up(spark):
    # Made-up requests: build 1 has failed jobs and effects restarted, build 2 one job re-run.
    queue = _rows(spark, schemas.WORK_QUEUE, [
        {"id": 1, "kind": "restart", "payload": '{"build_id": 1, "mode": "failed"}'},
        {"id": 2, "kind": "restart", "payload": '{"build_id": 1, "mode": "effects"}'},
        {"id": 3, "kind": "rerun", "payload": '{"build_id": 2, "attr": "b"}'},
    ])
    builds = _rows(spark, schemas.BUILDS, [{"id": i, "project_id": 9, "status": "failed", "effects_started": True} for i in (1, 2, 3)])
    jobs = _rows(spark, schemas.BUILD_ATTRIBUTES, [
        {"id": 10 * build + i, "build_id": build, "attr": attr, "status": status, "drv_path": f"{build}{attr}"}
        for build in (1, 2, 3) for i, (attr, status) in enumerate([("a", "succeeded"), ("b", "failed")])])
    effects = _rows(spark, schemas.BUILD_EFFECTS, [{"id": i, "build_id": i, "name": "deploy", "status": "failed"} for i in (1, 2)])
    cache = _rows(spark, schemas.FAILED_BUILDS, [{"project_id": 9, "derivation": d} for d in ("1b", "2b", "3b")])
    _, new = apply_restarts(queue, builds, jobs, effects, cache, ["x86_64-linux"])
    status = lambda t: {r["id"]: r["status"] for r in new[t].select("id", "status").collect()}
    assert status("builds") == {1: "pending", 2: "pending", 3: "failed"}
    assert status("build_attributes") == {10: "succeeded", 11: "pending", 20: "succeeded", 21: "pending", 30: "succeeded", 31: "failed"}
    assert status("build_effects") == {1: "pending", 2: "failed"}
    assert {r["id"]: r["effects_started"] for r in new["builds"].collect()} == {1: False, 2: True, 3: True}
    assert [r["derivation"] for r in new["failed_builds"].collect()] == ["3b"]
