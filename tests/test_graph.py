"""Graph walks against plain-Python walks, on generated tables and built graphs."""

from __future__ import annotations

import collections
import json

import pyarrow.parquet as pq


def _jobs_model(path):
    """Per build: drv -> needed, from valid-looking job lines (first record per line)."""
    by_build = collections.defaultdict(dict)
    for r in pq.read_table(path).to_pylist():
        try:
            j = json.loads(r["line"])
        except ValueError:
            continue
        if isinstance(j, dict) and isinstance(j.get("drvPath"), str) and "error" not in j:
            needed = set(j.get("neededBuilds") or []) | set(j.get("neededSubstitutes") or [])
            by_build[r["build_id"]].setdefault(j["drvPath"], set()).update(needed)
    return by_build


def _levels(g):
    deps = {n: {d for d in ds if d in g and d != n} for n, ds in g.items()}
    memo, state = {}, {}

    def level(n):
        if n in memo:
            return memo[n]
        if state.get(n) == "visiting":
            return None
        state[n] = "visiting"
        best = 0
        for d in deps[n]:
            x = level(d)
            if x is None:
                best = None
                break
            best = max(best, x + 1)
        state[n] = "done"
        memo[n] = best
        return best

    return {n: level(n) for n in g}


def test_many_pairs_of_commits_are_compared_in_one_pass(spark):
    """A long history with more pairs than one pass follows: in tasks, by joins and by a plain walk."""
    import random

    from buildlens.operators import commits

    rng = random.Random(8)
    # Made-up history: forks and merges at random.
    up = {n: {max(0, n - rng.choice((1, 1, 2, 30))) for _ in range(rng.choice((1, 1, 1, 2)))} for n in range(1, 400)}
    history = {0: {0}}
    for n in range(1, 400):
        history[n] = {n}.union(*(history[p] for p in up[n]))
    edges = spark.createDataFrame([(1, f"c{n}", f"c{p}") for n in up for p in up[n]], "project_id long, sha string, parent_sha string")
    asked = sorted({(rng.randrange(400), rng.randrange(400)) for _ in range(2 * commits.STARTS + 500)})
    asked = [(a, b) for a, b in asked if a != b]
    assert len(asked) > commits.STARTS
    pairs = spark.createDataFrame([(1, f"c{a}", f"c{b}") for a, b in asked], "project_id long, good string, bad string")
    above = {(f"c{a}", f"c{b}") for a, b in asked if a in history[b]}
    between = {(f"c{a}", f"c{b}", f"c{n}") for a, b in asked for n in history[b] - history[a]}
    for limits in ({}, {"task_edges": 0}):
        found = commits.are_ancestors(pairs.toDF("project_id", "commit_sha", "of"), edges, **limits)
        assert sorted((r.commit_sha, r.of) for r in found.collect()) == sorted(above)
        found = commits.commits_between(pairs, edges, **limits)
        assert sorted((r.good, r.bad, r.sha) for r in found.collect()) == sorted(between)
