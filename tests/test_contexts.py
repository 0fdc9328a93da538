"""What pull requests and branches follow, against hand-worked rows and a plain model."""

from __future__ import annotations

import random

from buildlens.operators import contexts

CHANGES = "seq long, kind string, forge string, forge_repo_id string, branch string, commit_sha string, pr_number long"
BUILDS = "id long, project_id long, commit_sha string, tree_hash string, status string"


def _contexts(spark, changes, builds, edges, **limits):
    projects = spark.createDataFrame([(1, "github", "10"), (2, "github", "10")], "id long, forge string, forge_repo_id string")
    rows = [(seq, kind, "github", "10", branch, sha, pr) for seq, kind, branch, sha, pr in changes]
    built = spark.createDataFrame(builds, BUILDS)
    events = contexts.context_events(spark.createDataFrame(rows, CHANGES), projects, built)
    graph = spark.createDataFrame([(1, a, b) for a, b in edges], "project_id long, sha string, parent_sha string")
    return built, contexts.shared_build_contexts(built, contexts.follow_contexts(events, graph, **limits))


def test_shared_builds_live_until_no_context_wants_them(spark):
    # Made-up history a <- b <- c <- d: the pull request and the branch share b's tree.
    builds = [(i, 1, sha, f"t{sha}", "building") for i, sha in enumerate("abcd", 1)] + [(9, 1, "z", "tz", "pending"), (10, 1, "b", "tb", "succeeded")]
    edges = [("b", "a"), ("c", "b"), ("d", "c"), ("d", "c")]
    changes = [
        (1, "change", "main", "b", None), (2, "change", "main", "b", 7),
        (3, "pr_closed", "main", "b", 7),                       # the branch still needs b
        (4, "change", "main", "c", 8), (5, "pr_closed", "main", "c", 8), (6, "change", "main", "c", 8),  # closed, reopened
        (7, "change", "main", "d", 9), (8, "change", "main", "a", 9),    # a arrives late and is ignored
        (9, "change", "main", "unbuilt", 9), (10, "change", "main", "z", 11), (11, "change", "main", "a", 11), (12, "pr_closed", "main", "a", 11)]
    built, found = _contexts(spark, changes, builds, edges)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "pr/11", "closed", True), (2, "branch/main", "current", False), (2, "pr/7", "closed", False),
        (3, "pr/8", "current", False), (4, "pr/9", "current", False), (9, "pr/11", "closed", True)]
    rows = {r["build_id"]: (r["current_contexts"], r["contexts"], r["superseded"]) for r in contexts.superseded_builds(built, found).collect()}
    assert rows == {1: (0, 1, True), 2: (1, 2, False), 3: (1, 1, False), 4: (1, 1, False), 9: (0, 1, True)}


def test_random_changes_match_a_sequential_model(spark):
    rng = random.Random(4)
    parents = {i: {i - 1, rng.randrange(i)} if i % 9 == 0 else {i - 1} for i in range(1, 60)} | {0: set(), 60: {20}, 61: {60}}

    def above(i):
        seen, todo = set(), [i]
        while todo:
            todo += (new := parents[todo.pop()] - seen)
            seen |= new
        return seen

    changes = []
    for seq in range(260):
        kind = "pr_closed" if rng.random() < 0.08 else "change"
        changes.append((seq, kind, "main", f"c{min(61, max(0, seq // 5 + rng.randrange(-12, 6)))}", rng.randrange(4)))
    builds = [(i, 1, f"c{i}", f"t{i // 2}", "pending") for i in range(62) if i % 7]
    tree = {sha: t for _, _, sha, t, _ in builds}
    follows, ever = {}, set()
    for _, kind, _, sha, pr in changes:
        at = follows.get(pr)
        if kind == "pr_closed":
            follows[pr] = None
        elif sha in tree and not (at and (tree[at] == tree[sha] or int(sha[1:]) in above(int(at[1:])))):
            follows[pr] = sha
            ever.add((pr, tree[sha]))
    state = lambda pr, t: "closed" if not follows[pr] else "current" if tree[follows[pr]] == t else "moved_on"
    want = {(b, f"pr/{pr}", state(pr, t)) for b, _, _, t, _ in builds for pr, u in ever if t == u}
    edges = [(f"c{a}", f"c{b}") for a, ps in parents.items() for b in ps]
    for limits in ({}, {"context_events": 100}, {"context_events": 10}):  # all at once, some at a time, by joins
        _, found = _contexts(spark, changes, builds, edges, **limits)
        assert {(r["build_id"], r["context"], r["state"]) for r in found.collect()} == want


def test_late_changes_in_their_old_order_take_no_more_jobs(spark):
    # Made-up pushes: the newest commit first, then its whole history in order, as after an outage.
    def follow(n, **limits):
        events = [(1, "branch/main", 0, "change", f"c{n}", f"t{n}")] + [(1, "branch/main", i, "change", f"c{i}", f"t{i}") for i in range(1, n)]
        edges = spark.createDataFrame([(1, f"c{i}", f"c{i - 1}") for i in range(1, n + 1)], "project_id long, sha string, parent_sha string")
        spark.sparkContext.setJobGroup(group := f"late-{n}-{len(limits)}", "")
        found = contexts.follow_contexts(spark.createDataFrame(
            events, "project_id long, context string, seq long, kind string, commit_sha string, tree_hash string"), edges, **limits)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        return [tuple(r) for r in found.collect()], jobs

    rows, few = follow(3)
    assert rows == [(1, "branch/main", 0, "change", "c3", "t3")]
    many_rows, many = follow(12)
    assert many_rows == [(1, "branch/main", 0, "change", "c12", "t12")]
    assert 0 < many <= few
    assert follow(3, context_events=2)[0] == rows
