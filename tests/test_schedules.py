"""Schedule resolution and timing against a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from buildlens.operators import schedules as s
from buildlens.sources.tables import read_tables

DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _int(v):
    if isinstance(v, bool):
        raise ValueError
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.strip().lstrip("+-").isdigit():
        return int(v)
    raise ValueError


def model(name, spec):
    try:
        w = json.loads(spec)
        if not isinstance(w, dict):
            raise ValueError
        minute = w.get("minute")
        minute = int(hashlib.sha256(name.encode()).hexdigest(), 16) % 60 if minute is None else _int(minute)
        hour = w.get("hour")
        hours = list(range(24)) if hour is None else [_int(h) for h in hour] if isinstance(hour, list) else [_int(hour)]
        dow = w.get("dayOfWeek")
        weekdays = None if dow is None else [DAYS.index(d) for d in dow]
        dom = w.get("dayOfMonth")
        monthdays = None if dom is None else [_int(d) for d in dom]
        return True, minute, hours, weekdays, monthdays
    except (ValueError, TypeError, AttributeError):
        return False, None, None, None, None


def matches(m, when):
    ok, minute, hours, weekdays, monthdays = m
    return (when.minute == minute and when.hour in hours and (weekdays is None or when.weekday() in weekdays)
            and (monthdays is None or when.day in monthdays))


def next_at(m, now):
    ok, minute, hours, _, _ = m
    if not ok or not 0 <= minute <= 59:
        return None
    start = now.replace(second=0, microsecond=0)
    for d in range(366):
        day = start + dt.timedelta(days=d)
        for h in sorted(h for h in hours if 0 <= h <= 23):
            c = day.replace(hour=h, minute=minute)
            if c > now and matches(m, c):
                return c
    return None


def test_resolve_and_next_match_model(spark, data_dir):
    loc = f"{data_dir}/sf0.01"
    resolved = s.resolve_schedules(read_tables(spark, loc).scheduled_effects)
    now = dt.datetime(2026, 6, 5, 12, 0)
    nxt = {(r.project_id, r.schedule_name, r.effect): r for r in
           s.next_occurrences(resolved, F.lit(now.isoformat(sep=" ")).cast("timestamp")).collect()}
    rows = pq.read_table(f"{loc}/scheduled_effects.parquet").to_pylist()
    assert rows
    for row in rows:
        m = model(row["schedule_name"], row["when_spec"])
        g = nxt[(row["project_id"], row["schedule_name"], row["effect"])]
        assert (g.ok, g.minute, g.hours, g.weekdays, g.monthdays) == m, row
        assert g.next_at == next_at(m, now), row


def test_odd_specs(spark):
    # Made-up specs covering the accepted and rejected shapes.
    specs = ['{}', '{"hour": "7", "minute": "5"}', '{"hour": [1, "2"]}', '{"dayOfWeek": ["Mon", "Funday"]}',
             '{"hour": 1.5}', '{"minute": true}', '[]', 'not json', '{"dayOfMonth": [31], "x": {"y": 1}}',
             '{"hour": null, "dayOfWeek": null}']
    df = spark.createDataFrame([(1, f"n{i}", "e", sp, None) for i, sp in enumerate(specs)],
                               "project_id long, schedule_name string, effect string, when_spec string, "
                               "last_run timestamp")
    got = {r.schedule_name: (r.ok, r.minute, r.hours, r.weekdays, r.monthdays)
           for r in s.resolve_schedules(df).collect()}
    for i, sp in enumerate(specs):
        assert got[f"n{i}"] == model(f"n{i}", sp), sp


def test_due_window(spark):
    df = spark.createDataFrame([(1, "daily", "e", '{"hour": 2, "minute": 30}', None),
                                (2, "daily", "e", '{"hour": 2, "minute": 30}', dt.datetime(2026, 6, 5, 2, 30))],
                               "project_id long, schedule_name string, effect string, when_spec string, "
                               "last_run timestamp")
    resolved = s.resolve_schedules(df)

    def due(now):
        return sorted(r.project_id for r in s.due_schedules(resolved, F.lit(now).cast("timestamp")).collect())

    assert due("2026-06-05 02:33:10") == [1]
    assert due("2026-06-05 02:36:00") == []
    assert due("2026-06-05 02:29:00") == []
def test_reliability_matches_a_look_at_every_minute(spark, data_dir):
    start, end = dt.datetime(2026, 6, 24, 0, 7), dt.datetime(2026, 7, 1, 0, 2)
    for folder in ("sf0.01", "odd"):
        t = read_tables(spark, f"{data_dir}/{folder}")
        got = s.schedule_reliability(s.resolve_schedules(t.scheduled_effects), t.scheduled_effect_runs,
                                     F.lit(str(start)).cast("timestamp"), F.lit(str(end)).cast("timestamp")).collect()
        runs = {}
        for r in t.scheduled_effect_runs.collect():
            runs.setdefault((r.project_id, r.schedule_name, r.effect), []).append((r.started_at, r.id, r.status))
        entries = {(r.project_id, r.schedule_name, r.effect): r.when_spec for r in t.scheduled_effects.collect()}
        assert len(got) == len(entries) > 0
        minutes = [start + dt.timedelta(minutes=i) for i in range(int((end - start).total_seconds() // 60))]
        for row in got:
            key = (row.project_id, row.schedule_name, row.effect)
            rule, own = model(key[1], entries[key]), sorted(runs.get(key, []))
            due = [m for m in minutes if rule[0] and matches(rule, m)]
            missed = [m for m in due if not any(m <= at < m + dt.timedelta(minutes=5) for at, _, _ in own)]
            failed = sum(status == "failed" and start <= at < end for at, _, status in own)
            latest = (own[-1][2], own[-1][0]) if own else (None, None)
            assert tuple(row)[3:] == (len(due), len(missed), max(missed, default=None), failed, *latest), key


def test_reliability_holds_no_table_in_memory(spark, small, capsys):
    t = read_tables(spark, small)
    start, end = (F.lit(at).cast("timestamp") for at in ("2026-06-24", "2026-07-01"))
    s.schedule_reliability(s.resolve_schedules(t.scheduled_effects), t.scheduled_effect_runs, start, end).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan or "SortAggregate" in plan
    assert "Join" not in plan and "Broadcast" not in plan
