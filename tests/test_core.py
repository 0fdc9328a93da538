"""Ranking under skew, eval parsing, rules, access fan-out and the change folds."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from buildlens.functions import global_row_number, running_last, running_max
from buildlens.operators import access, maintenance
from buildlens.operators import events as events_op


def test_row_number_with_a_hot_key(spark):
    # One key holds most rows, so it spans several range partitions.
    rows = [(0, i) for i in range(3000)] + [(k, i) for k in range(1, 50) for i in range(5)] + [(None, 1), (None, 0)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = global_row_number(df, [F.col("v")], within=["k"], partitions=8).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.v, r.position))
    for k, pairs in by_key.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(1, len(pairs) + 1)), k
    whole = global_row_number(df, [F.col("k"), F.col("v")], partitions=8).collect()
    assert sorted(r.position for r in whole) == list(range(1, len(rows) + 1))


def test_forward_fill_with_a_hot_key(spark):
    # One key holds most rows and its values are sparse, so fills cross partitions.
    rows = [(0, i, f"v{i}" if i % 97 == 0 and i else None) for i in range(3000)]
    rows += [(k, i, "x" if i == 2 else None) for k in range(1, 40) for i in range(5)] + [(None, 1, None), (None, 2, "n")]
    df = spark.createDataFrame(rows, "k long, o long, v string")
    got = {(r.k, r.o): r.filled for r in
           running_last(df, "v", [F.col("o")], ["k"], name="filled", partitions=8).collect()}
    want, last = {}, {}
    for k, o, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        if v is not None:
            last[k] = v
        want[(k, o)] = last.get(k)
    assert got == want


def test_visibility_uses_most_specific_rule(spark):
    # Made-up users and rules for the test.
    users = spark.createDataFrame([("github", "ann", ["ops"]), ("github", "bob", []), ("gitlab", "cy", [])],
                                  "provider string, username string, groups array<string>")
    projects = spark.createDataFrame(
        [(1, "github", "o", "a", True), (2, "github", "o", "b", True), (3, "github", "p", "c", False)],
        "id long, forge string, owner string, name string, private boolean")
    rules = spark.createDataFrame([("github:o/*", ["github:group:ops", "gitlab:*"]), ("github:o/a", []),
                                   ("*", ["github:bob"])], "key string, rules array<string>")
    grants = spark.createDataFrame([("github:bob", 1, True)], "user string, project_id long, read boolean")
    got = {(r.user, r.project_id, r.via) for r in access.visible_projects(
        users, projects, rules, grants, ["gitlab:cy"]).collect()}
    assert got == {("gitlab:cy", None, "admin"), ("*", 3, "public"), ("github:group:ops", 2, "rule"),
                   ("gitlab:*", 2, "rule"), ("github:bob", 1, "forge")}


def test_attribute_result_fold(spark):
    t0 = dt.datetime(2026, 1, 1)
    attrs = spark.createDataFrame(
        [(1, 1, "a", "pending", {"out": "/old"}, False, None, None, None),
         (2, 1, "b", "succeeded", {"out": "/b"}, False, None, t0, t0)],
        "id long, build_id long, attr string, status string, outputs map<string,string>, cached boolean, "
        "error string, started_at timestamp, finished_at timestamp")
    results = spark.createDataFrame(
        [(1, 1, "a", "start", None, None, False, None, False, t0),
         (2, 1, "a", "complete", "succeeded", {"dev": "/dev"}, True, None, False, t0),
         (3, 1, "b", "start", None, None, False, None, False, t0),
         (4, 1, "b", "complete", "failed", None, False, "x", True, t0)],
        "seq long, build_id long, attr string, kind string, status string, outputs map<string,string>, "
        "cached boolean, error string, if_unfinished boolean, at timestamp")
    got = {r.attr: r for r in maintenance.apply_attribute_results(attrs, results).collect()}
    assert got["a"].status == "succeeded" and got["a"].outputs == {"out": "/old", "dev": "/dev"}
    assert got["a"].cached is True
    assert got["b"].status == "succeeded" and got["b"].outputs == {"out": "/b"}


def test_running_max_with_a_hot_key(spark):
    # One key holds most rows, so earlier partitions carry its maximum forward.
    rows = [(0, i, (i * 7919) % 1000 if i % 5 else None) for i in range(3000)]
    rows += [(k, i, i * k) for k in range(1, 40) for i in range(5)] + [(None, 1, None), (None, 2, 4)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = {(r.k, r.o): r.top for r in
           running_max(df, "v", [F.col("o")], ["k"], name="top", partitions=8).collect()}
    want, best = {}, {}
    for k, o, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        if v is not None:
            best[k] = max(best.get(k, v), v)
        want[(k, o)] = best.get(k)
    assert got == want


def test_match_builds_against_brute_force(spark):
    t0 = dt.datetime(2024, 1, 1)

    def at(minutes):
        return t0 + dt.timedelta(minutes=minutes)

    # Many builds of one tree, a cancelled newest build, a build created at the
    # instant of an event, PR changes and an event whose commit was never built.
    builds = [(i, 1, f"c{i % 3}", "T", "succeeded", at(10 * i), "main", None, None) for i in range(1, 40)]
    builds += [(100, 1, "c9", "T", "cancelled", at(1000), "main", None, None),
               (101, 1, "d1", "U", "running", at(50), "feat", 7, "ann"),
               (102, 1, "d2", "V", "failed", at(60), "topic", None, None),
               (103, 2, "c0", "T", "succeeded", at(5), "main", None, None)]
    events = [(1, 1, "c0", "main", None, None, at(395)), (2, 1, "c1", "main", None, None, at(100)),
              (3, 1, "c2", "main", None, None, at(0)), (4, 1, "d1", "main", None, None, at(70)),
              (5, 1, "d1", "feat", 8, "bob", at(70)), (6, 1, "d1", "feat", 7, None, at(70)),
              (7, 1, "d2", "topic", 9, "cy", at(60)), (8, 1, "zz", "main", None, None, at(70)),
              (9, 2, "c0", "main", None, None, at(4)), (10, 1, "c9", "main", None, None, at(2000))]
    bschema = ("id long, project_id long, commit_sha string, tree_hash string, status string, "
               "created_at timestamp, branch string, pr_number long, pr_author string")
    eschema = ("seq long, project_id long, commit_sha string, branch string, pr_number long, "
               "pr_author string, received_at timestamp")
    got = {r.seq: r for r in events_op.match_builds(
        spark.createDataFrame(events, eschema), spark.createDataFrame(builds, bschema)).collect()}
    trees = {(b[1], b[2]): b[3] for b in builds}
    for seq, project, sha, branch, pr, author, received in events:
        tree = trees.get((project, sha))
        cands = [b for b in builds if b[1] == project and b[3] == tree and b[4] != "cancelled" and b[5] <= received]
        g = got[seq]
        if not cands:
            assert (g.build_id, g.action, g.branch, g.pr_number) == (None, "new", branch, pr), seq
            continue
        b = max(cands, key=lambda b: b[0])
        assert (g.build_id, g.action) == (b[0], "reuse"), seq
        bbranch, bpr, bauthor = b[6], b[7], b[8]
        if bpr is not None and pr != bpr:
            want = (branch if pr is None else bbranch, None, None)
        elif bpr is None and pr is not None and bbranch == branch:
            want = (bbranch, pr, author)
        elif bpr is not None:
            want = (bbranch, bpr, bauthor if bauthor is not None else author)
        else:
            want = (bbranch, bpr, bauthor)
        assert (g.branch, g.pr_number, g.pr_author) == want, seq


def test_build_transitions_fold_against_brute_force(spark):
    t0 = dt.datetime(2024, 1, 1)
    # Made-up transitions: one build with very many, errors that come and go, a
    # start without a time, an evaluation that clears warnings, and an untouched build.
    warn = [("warn", "w", 1)]
    builds = [(1, "pending", None, None, None, warn, True), (2, "pending", "old", None, None, warn, True),
              (3, "running", None, t0, None, None, False), (4, "pending", None, None, None, warn, True)]
    statuses = ["pending", "evaluating", "building", "failed", "building", "succeeded"]
    transitions = [(i, 1, statuses[i % 6], f"e{i}" if i % 7 == 0 else None, t0 + dt.timedelta(seconds=i))
                   for i in range(1, 400)]
    transitions += [(1000, 2, "building", None, None), (1001, 2, "building", None, t0), (1002, 2, "cancelled", None, t0),
                    (2000, 3, "succeeded", "boom", t0 + dt.timedelta(hours=1))]
    bschema = ("id long, status string, error string, started_at timestamp, finished_at timestamp, "
               "eval_warnings array<struct<level:string,message:string,count:long>>, eval_completed boolean")
    effects = spark.createDataFrame([(1, 2, "deploy", "pending")], "id long, build_id long, name string, status string")
    folded, failed = maintenance.apply_build_transitions(
        spark.createDataFrame(builds, bschema), effects,
        spark.createDataFrame(transitions, "seq long, build_id long, status string, error string, at timestamp"))
    got = {r.build_id: r for r in folded.collect()}
    assert set(got) == {1, 2, 3}
    for bid, status, error, started, finished, warnings, completed in builds:
        if bid not in got:
            continue
        for _, _, s, e, at in sorted(t for t in transitions if t[1] == bid):
            error = e if e is not None else error
            if started is None and s != "pending":
                started = at
            finished = at if s in ("succeeded", "failed", "cancelled") else None
            if s == "evaluating":
                warnings, completed = None, False
            status = s
        g = got[bid]
        assert (g.status, g.error, g.started_at, g.finished_at, g.eval_completed) == (
            status, error, started, finished, completed), bid
        assert (g.eval_warnings is None) == (warnings is None), bid
    assert [(r.id, r.status) for r in failed.collect()] == [(1, "failed")]


def test_effect_events_fold_against_brute_force(spark):
    t0 = dt.datetime(2024, 1, 1)

    def at(s):
        return t0 + dt.timedelta(seconds=s)

    # Made-up effect events: many starts and finishes of one effect, a discovery in
    # the middle that drops one effect and resets the others, and a start without a time.
    effects = [(1, 1, "deploy", "succeeded", None, at(0), at(1)), (2, 1, "notify", "failed", "x", at(0), at(1)),
               (3, 1, "gone", "pending", None, None, None), (4, 2, "deploy", "failed", "y", at(5), at(6))]
    events = []
    for i in range(1, 300):
        events.append((i, 1, "start" if i % 3 else "finish", "deploy", None,
                       "succeeded" if i % 2 else "failed", f"e{i}" if i % 5 == 0 else None, at(i)))
    events += [(150, 1, "discover", None, ["deploy", "notify"], None, None, at(150)),
               (151, 1, "start", "notify", None, None, None, None),
               (100, 1, "finish", "notify", None, "failed", "early", at(100)),
               (10, 2, "finish", "deploy", None, "succeeded", None, at(10))]
    rows = [(seq, bid, kind, name, names, status, error, None, None, t) for seq, bid, kind, name, names, status, error, t
            in events]
    eschema = ("seq long, build_id long, kind string, name string, names array<string>, status string, "
               "error string, branch string, commit_sha string, at timestamp")
    fschema = "id long, build_id long, name string, status string, error string, started_at timestamp, finished_at timestamp"
    builds = spark.createDataFrame([(1, False), (2, True)], "id long, effects_started boolean")
    _, updated = maintenance.apply_effect_events(
        spark.createDataFrame(effects, fschema), builds, spark.createDataFrame(rows, eschema))
    got = {r.id: (r.status, r.error, r.started_at, r.finished_at) for r in updated.collect()}
    want = {}
    for eid, bid, name, status, error, started, finished in effects:
        discoveries = sorted(e for e in events if e[1] == bid and e[2] == "discover")
        state = (status, error, started, finished)
        dseq = None
        if discoveries:
            dseq, names = discoveries[-1][0], discoveries[-1][4]
            if name not in names:
                continue
            state = ("pending", None, started, None)
        for seq, _, kind, _, _, st, err, t in sorted(e for e in events if e[1] == bid and e[3] == name):
            if dseq is not None and seq <= dseq:
                continue
            state = ("running", None, t, None) if kind == "start" else (st, err, state[2], t)
        want[eid] = state
    assert got == want


def test_head_changes_and_stale_updates_with_hot_keys(spark):
    t0 = dt.datetime(2024, 1, 1)
    # Made-up polls: one branch polled thousands of times with heads that repeat,
    # failed polls in between, and a few quiet branches.
    polls = [(i, 1, "main", t0 + dt.timedelta(minutes=i), None if i % 11 == 0 else f"h{(i // 7) % 5}")
             for i in range(3000)]
    polls += [(5000 + i, 2, "dev", t0 + dt.timedelta(minutes=i), "x" if i < 2 else "y") for i in range(4)]
    schema = "seq long, project_id long, branch string, observed_at timestamp, commit_sha string"
    got = sorted((r.project_id, r.branch, r.observed_at, r.commit_sha, r.previous_sha) for r in
                 events_op.head_changes(spark.createDataFrame(polls, schema)).collect())
    want, last = [], {}
    for seq, project, branch, at, sha in sorted(polls, key=lambda p: (p[1], p[2], p[3], p[0])):
        if sha is None:
            continue
        prev = last.get((project, branch))
        if prev != sha:
            want.append((project, branch, at, sha, prev))
        last[(project, branch)] = sha
    assert got == sorted(want)

    # One build receives most updates, with generations that go back and forth.
    updates = [(1, i, (i * 37) % 101 if i % 13 else None) for i in range(3000)]
    updates += [(b, 10_000 + b * 10 + i, i % 2) for b in range(2, 30) for i in range(3)]
    kept = sorted((r.build_id, r.seq) for r in events_op.drop_stale_updates(
        spark.createDataFrame(updates, "build_id long, seq long, generation long")).collect())
    want, top = [], {}
    for build, seq, gen in sorted(updates, key=lambda u: (u[0], u[1])):
        best = top.get(build)
        if best is None or (gen is not None and gen >= best):
            want.append((build, seq))
        if gen is not None:
            top[build] = gen if best is None else max(best, gen)
    assert kept == sorted(want)


def test_attribute_result_fold_against_brute_force(spark):
    import random

    rnd = random.Random(7)
    t0 = dt.datetime(2026, 1, 1)
    statuses = [None, "pending", "building", "succeeded", "failed"]
    maps = [None, {}, {"out": "/a"}, {"out": "/b", "dev": "/d"}, {"lib": "/l"}]
    # Made-up jobs: random starting rows and random result sequences, one job with
    # very many results, mixing plain and conditional completions.
    attrs, results, seq = [], [], 0
    for job in range(60):
        attrs.append((job, 1, f"a{job}", rnd.choice(statuses), rnd.choice(maps), rnd.choice([None, True, False]),
                      rnd.choice([None, "old"]), rnd.choice([None, t0]), rnd.choice([None, t0])))
        for _ in range(2000 if job == 0 else rnd.randrange(0, 8)):
            seq += 1
            results.append((seq, 1, f"a{job}", rnd.choice(["start", "complete", "complete"]), rnd.choice(statuses),
                            rnd.choice(maps), rnd.choice([None, True, False]), rnd.choice([None, "e"]),
                            rnd.choice([None, True, False]), t0 + dt.timedelta(seconds=seq)))
    aschema = ("id long, build_id long, attr string, status string, outputs map<string,string>, cached boolean, "
               "error string, started_at timestamp, finished_at timestamp")
    rschema = ("seq long, build_id long, attr string, kind string, status string, outputs map<string,string>, "
               "cached boolean, error string, if_unfinished boolean, at timestamp")
    got = {r.attr: (r.old_status, r.status, r.outputs, r.cached, r.error, r.started_at, r.finished_at) for r in
           maintenance.apply_attribute_results(spark.createDataFrame(attrs, aschema),
                                               spark.createDataFrame(results, rschema)).collect()}
    want = {}
    for _, _, attr, status, outputs, cached, error, started, finished in attrs:
        events = [r for r in results if r[2] == attr]
        if not events:
            continue
        old = status
        for _, _, _, kind, e_status, e_outputs, e_cached, e_error, if_unfinished, at in events:
            done = status is not None and status not in ("pending", "building")
            if kind == "start" and not done:
                status, started = "building", at
            elif kind == "complete" and not (if_unfinished and done):
                if e_outputs is not None:
                    outputs = {**(outputs or {}), **e_outputs}
                status, cached, error, finished = e_status, bool(e_cached), e_error, at
        want[attr] = (old, status, outputs, cached, error, started, finished)
    assert got == want


def test_sized_conf_scales_with_input():
    import pytest

    from buildlens.session import MAX_SHUFFLE_PARTITIONS, TARGET_PARTITION_BYTES, sized_conf

    small = sized_conf(10 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"  # three per core floor
    tib = 1024 ** 4
    one = sized_conf(tib, cores=800)
    assert int(one["spark.sql.shuffle.partitions"]) == tib // TARGET_PARTITION_BYTES
    assert one["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == one["spark.sql.shuffle.partitions"]
    assert one["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)
    huge = sized_conf(100 * tib, cores=8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    # One byte past a partition's worth needs one more partition.
    assert sized_conf(100 * TARGET_PARTITION_BYTES + 1, cores=1)["spark.sql.shuffle.partitions"] == "101"
    with pytest.raises(ValueError):
        sized_conf(1, cores=0)
