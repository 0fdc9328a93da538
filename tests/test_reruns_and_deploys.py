"""Re-runs from the queue and from checks, and the start of deploy steps, on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from buildlens import schemas
from buildlens.operators.deployments import start_effects
from buildlens.operators.reruns import apply_reruns, requested_reruns
from tests.test_restarts import _rows


def test_reruns_find_the_build_and_job_meant(spark):
    # Made-up requests. Build 3 is the newest of commit c in project 1, build 4 lies in another one.
    queue = _rows(spark, schemas.WORK_QUEUE, [
        {"id": i, "kind": "rerun", "status": status, "payload": payload} for i, (status, payload) in enumerate([
            ("pending", '{"build_id": 1, "attr": "a"}'), ("pending", '{"build_id": 1, "attr": "missing"}'),
            ("done", '{"build_id": 2}'), ("pending", '{"build_id": 99}')])])
    projects = _rows(spark, schemas.PROJECTS, [
        {"id": 1, "forge": "github", "forge_repo_id": "7"}, {"id": 5, "forge": "github", "forge_repo_id": "7"},
        {"id": 0, "forge": "gitea", "forge_repo_id": "7"}])
    builds = _rows(spark, schemas.BUILDS, [
        {"id": i, "project_id": p, "commit_sha": c, "status": "failed", "error": "e", "effects_started": True}
        for i, p, c in [(1, 1, "b"), (2, 1, "c"), (3, 1, "c"), (4, 5, "c")]])
    jobs = _rows(spark, schemas.BUILD_ATTRIBUTES, [
        {"id": 10 * b + i, "build_id": b, "attr": attr, "status": "failed", "drv_path": f"{b}{attr}"}
        for b in (1, 2, 3, 4) for i, attr in enumerate("ab")])
    effects = _rows(spark, schemas.BUILD_EFFECTS, [{"id": b, "build_id": b, "name": "n", "status": "failed"} for b in (1, 2, 3)])
    cache = _rows(spark, schemas.FAILED_BUILDS, [{"project_id": 1, "derivation": d} for d in ("1a", "1b", "2b", "3a", "3a")])
    checks = _rows(spark, schemas.CHECK_RUNS, [{"project_id": 1, "sha": "c", "name": "ci/b", "attr": "b"}, {"project_id": 1, "sha": "c", "name": "ci"}])

    def asked(clicks):
        events = spark.createDataFrame(clicks, "forge_repo_id string, commit_sha string, name string, build_id long")
        return requested_reruns(queue, events, projects, builds, jobs, checks)

    def found(clicks):
        return sorted((r.build_id, r.attr or "") for r in asked(clicks).collect())

    assert found([]) == [(1, "a")]
    assert found([("7", "c", "ci/b", 2)]) == [(1, "a"), (2, "b")]
    assert found([("7", "c", "ci/b", 4)]) == [(1, "a"), (3, "b")]
    assert found([("7", "c", None, None), ("8", "c", None, None), ("7", "none", None, None)]) == [(1, "a"), (3, "")]

    report, new = apply_reruns(asked([("7", "c", "ci", None)]), builds, jobs, effects, cache)
    assert sorted((r.kind, r.project_id, r.id, r.derivation) for r in report.where("id is not null").collect()) == [
        ("attribute", 1, 10, None), ("attribute", 1, 30, None), ("attribute", 1, 31, None),
        ("build", 1, 1, None), ("build", 1, 3, None), ("effect", 1, 3, None)]
    assert sorted(r.derivation for r in report.where("kind = 'cached_failure'").collect()) == ["1a", "3a"]
    assert {r.id: (r.status, r.error, r.effects_started) for r in new["builds"].collect()} == {
        1: ("pending", None, True), 2: ("failed", "e", True), 3: ("pending", None, False), 4: ("failed", "e", True)}
    assert sorted(r.id for r in new["build_attributes"].where("status = 'pending'").collect()) == [10, 30, 31]
    assert sorted(r.derivation for r in new["failed_builds"].collect()) == ["1b", "2b"]


def test_started_effects_replace_the_known_ones(spark):
    # Made-up builds: 1 defines a and b, 2 defines nothing, 3 was not searched, 4 may not deploy.
    projects = _rows(spark, schemas.PROJECTS, [{"id": 1, "default_branch": "main"}])
    builds = _rows(spark, schemas.BUILDS, [
        {"id": i, "project_id": 1, "branch": branch, "commit_sha": f"c{i}", "status": "succeeded", "effects_started": False}
        for i, branch in [(1, "main"), (2, "main"), (3, "main"), (4, "other")]])
    found = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (2, 4, None), (4, 5, "a")], schemas.DISCOVERED_EFFECTS)
    effects = _rows(spark, schemas.BUILD_EFFECTS, [
        {"id": 10 + i, "build_id": b, "name": n, "status": "failed", "error": "e"} for i, (b, n) in enumerate([(1, "b"), (1, "old"), (2, "a"), (3, "a")])])
    queue = _rows(spark, schemas.WORK_QUEUE, [{"id": 5, "kind": "change", "status": "done"}])
    now = F.lit("2026-07-01").cast("timestamp")
    report, new = start_effects(builds, projects, found, effects, queue, now)
    assert sorted(tuple(r) for r in report.collect()) == [
        (1, "a", "insert", "pending"), (1, "b", "reset", "pending"), (1, "old", "drop", None), (2, "a", "drop", None)]
    stored = {(r.build_id, r.name): (r.id, r.status, r.error) for r in new["build_effects"].collect()}
    assert stored[1, "b"] == (10, "pending", None) and stored[3, "a"] == (13, "failed", "e")
    assert stored[1, "a"][0] > 13 and len(stored) == 3
    assert sorted((r.id, r.kind, r.payload) for r in new["work_queue"].where("id > 5").collect()) == [
        (6, "effect", '{"build_id":1,"name":"a"}'), (7, "effect", '{"build_id":1,"name":"b"}')]
    assert {r.id: (r.effects_started, r.effects_commit_sha) for r in new["builds"].collect()} == {
        1: (True, "c1"), 2: (True, "c2"), 3: (True, "c3"), 4: (False, None)}
    # Run again on its own effects: nothing to insert or drop.
    again, _ = start_effects(builds, projects, found, new["build_effects"], queue, now)
    assert {r.action for r in again.collect()} == {"reset"}
