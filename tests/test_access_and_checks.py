"""Control of builds, discovered effects, forge checks, job pages and machine load on a few
built rows. All names and requests here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from buildlens.operators import access, maintenance, performance
from buildlens.operators.check_runs import sync_check_runs


def test_control_grows_with_authors_and_grants(spark):
    builds = spark.createDataFrame([(1, 7, 3, "ann"), (2, 7, None, None), (3, 7, 4, None)],
                                   "id long, project_id long, pr_number long, pr_author string")
    projects = spark.createDataFrame([(7, "github")], "id long, forge string")
    grants = spark.createDataFrame([("github:bob", 7, True), ("github:cy", 7, False)],
                                   "user string, project_id long, write boolean")

    def rows(**settings):
        found = access.controllable_builds(builds, projects, grants, ["github:root"], **settings).collect()
        return {(r.project_id, r.build_id, r.user, r.via) for r in found}

    closed = {(None, None, "github:root", "admin"), (7, 1, "github:ann", "pr_author"), (7, None, "github:bob", "writer")}
    assert rows() == closed
    assert rows(open_control=True) == closed | {(None, None, "*", "open")}


def test_discovery_adds_drops_and_resets_effects(spark):
    now = dt.datetime(2026, 1, 1)
    effects = spark.createDataFrame(
        [(1, 1, "deploy", "failed", "x", now, now), (2, 1, "gone", "succeeded", None, now, now), (3, 2, "deploy", "failed", "y", now, now)],
        "id long, build_id long, name string, status string, error string, started_at timestamp, finished_at timestamp")
    builds = spark.createDataFrame([(1, False), (2, False)], "id long, effects_started boolean")
    events = spark.createDataFrame(
        [(1, 1, "discover", None, ["deploy", "docs", "docs", "notify"], None, None, None, None, now),
         (2, 1, "start", "notify", None, None, None, None, None, now)],
        "seq long, build_id long, kind string, name string, names array<string>, status string, error string, "
        "branch string, commit_sha string, at timestamp")
    _, after = maintenance.apply_effect_events(effects, builds, events)
    assert sorted((r.build_id, r.name, r.id or 0, r.status, r.error) for r in after.collect()) == [
        (1, "deploy", 1, "pending", None), (1, "docs", 0, "pending", None),
        (1, "notify", 0, "running", None), (2, "deploy", 3, "failed", "y")]


def test_checks_to_report(spark):
    projects = spark.createDataFrame([(1, "github"), (2, "gitea")], "id long, forge string")
    builds = spark.createDataFrame(
        [(10, 1, "c", "failed"), (11, 1, "c", "succeeded"), (12, 1, "d", "building"), (13, 2, "c", "failed"), (14, 1, "e", "cancelled")],
        "id long, project_id long, commit_sha string, status string")
    jobs = spark.createDataFrame(
        [(10, "x.a", "failed"), (11, "x.a", "succeeded"), (11, "x.b", "succeeded"), (11, "x.c", "succeeded"),
         (11, "y.d", "cached_failure"), (11, "x.d", "succeeded"), (11, "w.d", "failed"), (11, "build", "failed"),
         (12, "x.a", "failed"), (13, "x.a", "failed"), (14, "x.a", "pending")],
        "build_id long, attr string, status string")
    stored = spark.createDataFrame([(1, "c", "ci/c", "old", 99, 1.0), (1, "z", "ci/z", "kept", 5, 1.0)],
                                   "project_id long, sha string, name string, attr string, external_id long, timestamp double")
    report, after = sync_check_runs(builds, jobs, projects, stored)
    assert sorted(tuple("-" if v is None else v for v in r) for r in report.collect()) == [
        (1, "c", "ci/a", "x.a", 11, "success", "create", "-"),   # corrects the failure of build 10
        (1, "c", "ci/build", "-", 11, "success", "create", "-"),
        (1, "c", "ci/c", "x.c", 11, "success", "update", 99),    # already shown
        (1, "c", "ci/d", "w.d", 11, "failure", "create", "-"),   # the first failing job of that name
        (1, "e", "ci/build", "-", 14, "cancelled", "create", "-")]
    assert {(r.name, r.attr, r.external_id) for r in after.collect()} == {("ci/c", "x.c", 99), ("ci/z", "kept", 5)}


def test_machine_load(spark):
    def at(hour, minute):
        return dt.datetime(2026, 1, 1, hour, minute)

    jobs = spark.createDataFrame(
        [("x", at(1, 30), at(3, 15)), ("x", at(2, 0), at(2, 10)), ("x", at(2, 10), at(2, 20)), (None, at(1, 0), at(2, 0)),
         ("x", at(5, 0), at(5, 0)), ("x", None, at(5, 0))], "system string, started_at timestamp, finished_at timestamp")
    load = {(r.system, r.hour.hour): (r.busy_secs, r.peak) for r in performance.builder_load(jobs).collect()}
    assert load == {("x", 1): (1800.0, 1), ("x", 2): (4800.0, 2), ("x", 3): (900.0, 1), (None, 1): (3600.0, 1)}
