"""Pull request impact, releases and outages on made-up builds."""

from __future__ import annotations

import datetime as dt
import random

from buildlens import schemas
from buildlens.operators.outages import outage_jobs, outage_report, spells
from buildlens.operators.pulls import pull_request_impact
from buildlens.operators.releases import live_releases, release_status, waiting_commits
from tests.test_restarts import _rows

START = dt.datetime(2026, 6, 1)


def test_impact_compares_with_the_branch_before_the_pull_request(spark):
    def build(i, number, pr=None, branch="main", status="succeeded", evaluated=True):
        return {"id": i, "project_id": 1, "number": number, "pr_number": pr, "branch": branch, "status": status, "eval_completed": evaluated}

    builds = _rows(spark, schemas.BUILDS, [
        build(1, 1), build(2, 2, status="failed"), build(3, 3, status="cancelled"), build(4, 4, evaluated=False), build(5, 5, branch="other"),
        build(6, 6, pr=7), build(7, 7, pr=7), build(8, 8, pr=7, status="running"), build(9, 9), build(10, 10, pr=8, branch="new")])
    results = {1: {"kept": "failed"}, 6: {"early": "succeeded"}, 9: {"late": "succeeded"}, 10: {"alone": "failed"},
               2: {"kept": "succeeded", "breaks": "skipped_local", "heals": "cached_failure", "gone": "failed", "stopped": "succeeded"},
               7: {"kept": "succeeded", "breaks": "dependency_failed", "heals": "succeeded", "fresh": "cancelled", "stopped": "cancelled"}}
    rows = [{"id": 100 * b + i, "build_id": b, "attr": a, "status": s} for b, r in results.items() for i, (a, s) in enumerate(r.items())]
    # Of several rows with one name the highest id counts.
    rows += [{"id": 1, "build_id": 7, "attr": "kept", "status": "failed"}]
    got = {tuple(r) for r in pull_request_impact(builds, _rows(spark, schemas.BUILD_ATTRIBUTES, rows)).collect()}
    assert got == {(1, 7, *r) for r in [
        ("breaks", 7, 2, "broken", "skipped_local", "dependency_failed"), ("heals", 7, 2, "fixed", "cached_failure", "succeeded"),
        ("gone", 7, 2, "removed", "failed", None), ("fresh", 7, 2, "added", None, "cancelled")]}


def test_spells_match_a_plain_walk(spark):
    rng = random.Random(5)
    times = sorted(START + dt.timedelta(seconds=rng.randrange(40_000)) for _ in range(150))
    want, opened, before = {}, None, None
    for t in times:
        opened = t if before is None or (t - before).total_seconds() > 300 else opened
        want[t], before = opened, t
    found = spells(spark.createDataFrame([(t,) for t in times + times[:9]], "finished_at timestamp"), 300)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and dict(got) == want and len(set(want.values())) > 3


def test_release_counts_what_waits(spark):
    # c1 <- c2 <- c3 <- c5 and c2 <- c4 <- c5, a merge; build i has commit ci.
    edges = spark.createDataFrame([(1, "c2", "c1"), (1, "c3", "c2"), (1, "c4", "c2"), (1, "c5", "c3"), (1, "c5", "c4")] * 2,
                                  "project_id long, sha string, parent_sha string")
    projects = _rows(spark, schemas.PROJECTS, [{"id": 1, "default_branch": "main"}, {"id": 2, "default_branch": "main"}])
    builds = _rows(spark, schemas.BUILDS, [{"id": i, "project_id": 1, "number": i, "branch": "main", "commit_sha": f"c{i}"} for i in range(1, 6)]
                   + [{"id": 6, "project_id": 1, "number": 6, "branch": "main", "commit_sha": "pr", "pr_number": 1},
                      {"id": 7, "project_id": 2, "number": 1, "branch": "side", "commit_sha": "x", "effects_commit_sha": "y"}])
    deploys = [(1, "site", "succeeded", 1), (3, "site", "succeeded", 2), (4, "site", "failed", 2), (5, "site", "failed", 3), (1, "site", "failed", 0),
               (5, "docs", "succeeded", 1), (2, "never", "failed", 1), (7, "site", "succeeded", 4), (5, "site", "running", None)]
    effects = _rows(spark, schemas.BUILD_EFFECTS, [
        {"id": i, "build_id": b, "name": n, "status": s, "finished_at": None if d is None else START + dt.timedelta(days=d)}
        for i, (b, n, s, d) in enumerate(deploys)])
    live = live_releases(effects, builds, projects)
    waiting = waiting_commits(live, edges)
    assert sorted(tuple(r) for r in waiting.collect()) == [(1, "site", "c4"), (1, "site", "c5")]
    day = lambda d: START + dt.timedelta(days=d)
    assert sorted(tuple(r) for r in release_status(live, waiting).collect()) == [
        (1, "docs", "c5", day(1), 0, "c5", 0), (1, "site", "c3", day(2), 2, "c5", 2), (2, "site", "y", day(4), 0, None, None)]
