"""Streaks, weekly trends and failure notices on small made-up histories, against
plain-Python rules."""

from __future__ import annotations

import datetime as dt
import statistics

from buildlens.operators import trends

PROJECTS = "id long, default_branch string"
BUILDS = ("id long, project_id long, number long, branch string, pr_number long, status string, "
          "created_at timestamp, started_at timestamp, finished_at timestamp")
ATTRS = "id long, build_id long, attr string, status string, started_at timestamp, finished_at timestamp"


def _t(day, minute=0):
    return dt.datetime(2026, 3, 2) + dt.timedelta(days=day, minutes=minute)


def test_failure_streaks(spark):
    projects = spark.createDataFrame([(1, "main"), (2, "main")], PROJECTS)
    builds = spark.createDataFrame([
        (10, 1, 1, "main", None, "succeeded", _t(0), None, None),
        (11, 1, 2, "main", None, "failed", _t(1), None, None),
        (12, 1, 3, "main", None, "failed", _t(2), None, None),
        (13, 1, 4, "dev", None, "succeeded", _t(3), None, None),     # other branch: ignored
        (14, 1, 5, "main", 7, "succeeded", _t(4), None, None),       # PR build: ignored
        (15, 1, 6, "main", None, "failed", _t(5), None, None),
        (20, 2, 1, "main", None, "failed", _t(0), None, None),
        (21, 2, 2, "main", None, "succeeded", _t(1), None, None),
    ], BUILDS)
    rows = [
        # a: passes in 1, fails in 2 and 3, a cancelled result in 6 neither breaks nor extends.
        (1, 10, "a", "succeeded", None, None), (2, 11, "a", "failed", None, None),
        (3, 12, "a", "dependency_failed", None, None), (4, 13, "a", "succeeded", None, None),
        (5, 14, "a", "succeeded", None, None), (6, 15, "a", "cancelled", None, None),
        # b: never passed; fails in 2 and 6, still pending in 3.
        (7, 11, "b", "cached_failure", None, None), (8, 12, "b", "pending", None, None),
        (9, 15, "b", "failed_eval", None, None),
        # c: skipped_local counts as a pass after its failure.
        (10, 11, "c", "failed", None, None), (11, 15, "c", "skipped_local", None, None),
        # project 2: failed, then passed.
        (12, 20, "a", "failed", None, None), (13, 21, "a", "succeeded", None, None),
    ]
    attrs = spark.createDataFrame(rows, ATTRS)
    got = {(r.project_id, r.attr): (r.failed_builds, r.since_number, r.since_build_id, r.since,
                                    r.latest_number, r.last_pass_number)
           for r in trends.failure_streaks(projects, builds, attrs).collect()}
    assert got == {
        (1, "a"): (2, 2, 11, _t(1), 3, 1),
        (1, "b"): (2, 2, 11, _t(1), 6, None),
    }


def test_duration_trend_weeks(spark):
    projects = spark.createDataFrame([(1, "main")], PROJECTS)
    rows, durations = [], {}
    # Weeks 0, 1 and 3 of project 1 (week 2 empty); durations in seconds, fractional
    # seconds dropped.
    for week, secs in [(0, [60.5, 120, 180, 600]), (1, [30, 90.9]), (3, [45])]:
        for i, s in enumerate(secs):
            start = _t(7 * week + i % 5, minute=i)
            bid = 100 * week + i
            rows.append((bid, 1, bid, "main", None, "failed" if i % 2 else "succeeded", start,
                         start, start + dt.timedelta(seconds=s)))
            durations.setdefault(week, []).append(int(s))
    rows.append((999, 1, 999, "main", None, "cancelled", _t(0), _t(0), _t(1)))   # not finished by a verdict
    rows.append((998, 1, 998, "main", None, "succeeded", _t(0), _t(1), _t(0)))   # runs backwards
    got = {r.week: r for r in trends.build_duration_trend(
        projects, spark.createDataFrame(rows, BUILDS)).collect()}
    monday = _t(0).date()

    def p(values, q):
        values = sorted(values)
        pos = (len(values) - 1) * q
        lo, hi = int(pos), min(int(pos) + 1, len(values) - 1)
        return values[lo] + (values[hi] - values[lo]) * (pos - lo)

    assert sorted(got) == [monday, monday + dt.timedelta(7), monday + dt.timedelta(21)]
    for week, values in durations.items():
        r = got[monday + dt.timedelta(7 * week)]
        assert r.builds == len(values)
        assert r.median_secs == statistics.median(values)
        assert abs(r.p90_secs - p(values, 0.9)) < 1e-9
    assert got[monday].median_change_secs is None
    assert got[monday + dt.timedelta(7)].median_change_secs == statistics.median(durations[1]) - statistics.median(durations[0])
    assert got[monday + dt.timedelta(21)].p90_change_secs is None


def test_slowest_attributes_uses_last_runs(spark):
    builds = spark.createDataFrame([(1, 1, 1, "main", None, "succeeded", _t(0), None, None)], BUILDS)
    rows = []
    # "slow" was slow long ago and fast in its last three runs; "steady" is in between.
    for i in range(6):
        secs = 1000 if i < 3 else 10
        rows.append((i, 1, "slow", "succeeded", _t(i), _t(i) + dt.timedelta(seconds=secs)))
    for i in range(3):
        rows.append((10 + i, 1, "steady", "succeeded", _t(i), _t(i) + dt.timedelta(seconds=100)))
    rows.append((20, 1, "steady", "failed", _t(9), _t(9) + dt.timedelta(seconds=5000)))
    got = [(r.attr, r.rank, r.runs, r.median_secs) for r in
           trends.slowest_attributes(builds, spark.createDataFrame(rows, ATTRS), runs=3).orderBy("rank").collect()]
    assert got == [("steady", 1, 3, 100.0), ("slow", 2, 3, 10.0)]


def _notices_model(steps, known, limit):
    """Replay each revision build by build: steps are (commit, build_id, attr, bad)."""
    state = {c: set(a for k, a in known if k == c) for c, _, _, _ in steps}
    for c, a in known:
        state.setdefault(c, set()).add(a)
    notices = set()
    for build in sorted({(c, b) for c, b, _, _ in steps}, key=lambda x: x[1]):
        c, b = build
        rows = sorted((a, bad) for cc, bb, a, bad in steps if (cc, bb) == build)
        fresh = [a for a, bad in rows if bad and a not in state[c]]
        for a, bad in rows:
            if bad and a in state[c]:
                notices.add((c, b, a, "repeat"))
            elif not bad and a in state[c]:
                notices.add((c, b, a, "success"))
                state[c].discard(a)
        for a in fresh[:limit]:
            notices.add((c, b, a, "failure"))
            state[c].add(a)
    return notices, {(c, a) for c, attrs in state.items() for a in attrs}


def test_failure_notices_match_replay(spark):
    import random

    from buildlens.operators import reports

    rng = random.Random(7)
    # Made-up histories: a few revisions, one of them rebuilt many times, with jobs
    # failing in bursts so the small limit overflows and cascades across builds.
    steps, builds, bid = [], [], 0
    for c, n_builds in [("c1", 30), ("c2", 4), ("c3", 1)]:
        for _ in range(n_builds):
            bid += 1
            builds.append((bid, c))
            burst = rng.random() < 0.5
            for a in range(12):
                if rng.random() < 0.8:
                    steps.append((c, bid, f"j{a:02d}", burst or rng.random() < 0.2))
    known = [("c1", "j03"), ("c2", "j07"), ("c4", "j01")]
    b = spark.createDataFrame(builds, "id long, commit_sha string")
    at = spark.createDataFrame([(s[1], s[2], "failed" if s[3] else "succeeded") for s in steps],
                               "build_id long, attr string, status string")
    k = spark.createDataFrame(known, "commit_sha string, attr string")
    for limit in [3, 47]:
        notices, state = reports.failure_notices(b, at, limit, known=k)
        want_notices, want_state = _notices_model(steps, known, limit)
        assert {tuple(r) for r in notices.collect()} == want_notices
        assert {tuple(r) for r in state.collect()} == want_state
