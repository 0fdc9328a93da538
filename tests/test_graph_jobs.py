"""Critical paths, cleanup plans, regression suspects and latest outputs on made-up histories."""

from __future__ import annotations

import random

import pytest

from buildlens.operators import cleanup


def test_cleanup_keeps_what_is_needed(spark):
    attrs = spark.createDataFrame([
        (1, "a", "a.drv", {"out": "a", "doc": None}, "succeeded"), (2, "a", "a2.drv", {"out": "a2"}, "pending"),
        (3, "b", "b.drv", {"out": "b"}, "failed"), (1, "c", "c.drv", {"out": "c"}, "succeeded"), (2, "d", None, None, "building")],
        "build_id long, attr string, drv_path string, outputs map<string,string>, status string")
    # a.drv -> b.drv -> l0 -> ... -> l9 -> b.drv: a long cycle that only the latest result reaches.
    chain = [("a.drv", ["b.drv", "shared"]), ("b.drv", ["l0"]), *[(f"l{i}", [f"l{i + 1}"]) for i in range(9)], ("l9", ["b.drv"]), ("c.drv", ["far"]), ("a2.drv", ["a"])]
    jobs = spark.createDataFrame(chain, "drv_path string, needed array<string>")
    latest = spark.createDataFrame([(1, "a")], "build_id long, attr string")
    paths = ["a", "a.drv", "a2", "a2.drv", "b", "b.drv", "c", "c.drv", "far", "shared", "l9", "other"]
    plan = cleanup.store_cleanup_plan(spark.createDataFrame([(p,) for p in paths], "path string"), attrs, latest, jobs)
    assert {r["path"]: (r["keep"], r["reason"]) for r in plan.collect()} == {
        "a": (True, "latest"), "a.drv": (True, "latest"), "a2": (True, "unfinished"), "a2.drv": (True, "unfinished"),
        **{p: (True, "needed") for p in ("b", "b.drv", "shared", "l9")}, **{p: (False, None) for p in ("c", "c.drv", "far", "other")}}


def test_suspects_are_the_difference_of_two_histories(spark):
    rng = random.Random(6)
    parents = {i: {i - 1, rng.randrange(i)} if i % 4 == 0 else {max(0, i - rng.randrange(1, 4))} for i in range(1, 50)} | {0: set()}

    def history(i):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := parents[todo.pop()] - seen)
            seen |= new
        return seen

    builds = [(i, 1, i, i, "main", None) for i in range(0, 50, 3)] + [(100, 1, 100, 49, "other", None), (101, 1, 101, 49, "main", 5)]
    results, want = [], set()
    for name in "abcdefgh":
        statuses = [(b[0], rng.choice(["succeeded", "failed", "failed", "cancelled", "skipped_local"])) for b in builds[:-2]]
        results += [(len(results) + i, b, name, s) for i, (b, s) in enumerate(statuses)] + [(9000 + len(results), 100, name, "succeeded")]
        judged = [(b, s != "failed") for b, s in statuses if s != "cancelled"]
        good = max((b for b, ok in judged if ok), default=None)
        bad = min((b for b, ok in judged if good is not None and b > good), default=None)
        if bad is not None:
            want |= {(name, f"c{c}", good, bad, c % 3 == 0 or c == 49) for c in history(bad) - history(good)}
    found = cleanup.regression_suspects(
        spark.createDataFrame([(1, "main")], "id long, default_branch string"),
        spark.createDataFrame([(i, p, n, f"c{c}", br, pr) for i, p, n, c, br, pr in builds], "id long, project_id long, number long, commit_sha string, branch string, pr_number long"),
        spark.createDataFrame(results, "id long, build_id long, attr string, status string"),
        spark.createDataFrame([(1, f"c{a}", f"c{b}") for a, ps in parents.items() for b in ps] * 2, "project_id long, sha string, parent_sha string"))
    got = [(r["attr"], r["sha"], r["good_build_id"], r["bad_build_id"], r["built"]) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
