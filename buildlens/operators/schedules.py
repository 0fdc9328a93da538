"""Schedule specs: resolution, due checks, next occurrences and replacement.

A spec is JSON with optional minute, hour (an int or a list), dayOfWeek (Mon..Sun)
and dayOfMonth. All times are UTC. Every calculation is a column expression over
the schedule table (array functions over at most 366 days x 24 hours per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weekday names in order, Monday first (Monday is 0).
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# How many minutes back a due check looks (the current minute and the four before).
DUE_WINDOW_MINUTES = 5
# How many calendar days ahead, counting today, the next occurrence is searched.
SEARCH_DAYS = 366

_INT = r"^-?[0-9]+$"
_INT_STRING = r'^"\s*[+-]?[0-9]+\s*"$'

RESOLVED_COLUMNS = ["project_id", "schedule_name", "effect", "ok", "minute", "hours", "weekdays",
                    "monthdays"]


def _json(path: str) -> Column:
    """The JSON text of a spec field; null when the key is absent."""
    return F.to_json(F.try_variant_get("_spec", path, "variant"))


def _is_int(text: Column) -> Column:
    return text.rlike(_INT) | text.rlike(_INT_STRING)


def _as_int(text: Column) -> Column:
    return F.regexp_extract(text, r"([+-]?[0-9]+)", 1).try_cast("int")


def _unset(text: Column) -> Column:
    return text.isNull() | (text == "null")


def _int_list(path: str) -> tuple[Column, Column]:
    """(valid, values) of a field that must be a list of integers."""
    items = F.transform(F.try_variant_get("_spec", path, "array<variant>"), lambda x: F.to_json(x))
    valid = F.coalesce(F.forall(items, lambda x: _is_int(x) & _as_int(x).isNotNull()), F.lit(False))
    return valid, F.transform(items, _as_int)


def name_minute(name: Column) -> Column:
    """SHA-256 of the UTF-8 name read as a big-endian integer, modulo 60: folded one
    hex digit at a time (acc * 16 + digit) mod 60."""
    digits = F.split(F.sha2(name, 256), "")
    return F.aggregate(
        digits, F.lit(0),
        lambda acc, d: (acc * 16 + F.conv(d, 16, 10).cast("int")) % 60,
    ).cast("int")


def resolve_schedules(schedules: DataFrame) -> DataFrame:
    """Concrete minute, hours, weekdays and month days of every spec, with ok false
    (and the fields null) for a spec that is not an object, has a field of the wrong
    type or an unknown weekday name. Strings holding an integer count as integers;
    out-of-range values are kept."""
    spec = schedules.withColumn("_spec", F.try_parse_json("when_spec"))
    is_object = F.coalesce(F.schema_of_variant("_spec").startswith("OBJECT"), F.lit(False))
    minute_t, hour_t = _json("$.minute"), _json("$.hour")
    dow_t, dom_t = _json("$.dayOfWeek"), _json("$.dayOfMonth")
    minute_ok = _unset(minute_t) | (_is_int(minute_t) & _as_int(minute_t).isNotNull())
    hour_list_ok, hour_list = _int_list("$.hour")
    hour_is_list = F.coalesce(hour_t.startswith("["), F.lit(False))
    hour_ok = _unset(hour_t) | F.when(hour_is_list, hour_list_ok).otherwise(
        _is_int(hour_t) & _as_int(hour_t).isNotNull())
    names = F.try_variant_get("_spec", "$.dayOfWeek", "array<variant>")
    names_text = F.transform(names, lambda x: F.to_json(x))
    weekday_map = F.create_map(*[x for i, d in enumerate(WEEKDAYS) for x in (F.lit(f'"{d}"'), F.lit(i))])
    dow_ok = _unset(dow_t) | F.coalesce(
        F.forall(names_text, lambda x: weekday_map[x].isNotNull()), F.lit(False))
    dom_list_ok, dom_list = _int_list("$.dayOfMonth")
    dom_ok = _unset(dom_t) | dom_list_ok
    ok = is_object & F.coalesce(minute_ok & hour_ok & dow_ok & dom_ok, F.lit(False))
    minute = F.when(_unset(minute_t), name_minute(F.col("schedule_name"))).otherwise(_as_int(minute_t))
    hours = F.when(_unset(hour_t), F.sequence(F.lit(0), F.lit(23))).when(
        hour_is_list, hour_list).otherwise(F.array(_as_int(hour_t)))
    weekdays = F.when(~_unset(dow_t), F.transform(names_text, lambda x: weekday_map[x]))
    monthdays = F.when(~_unset(dom_t), dom_list)
    return spec.select(
        "project_id", "schedule_name", "effect", ok.alias("ok"),
        F.when(ok, minute).cast("int").alias("minute"),
        F.when(ok, hours).cast("array<int>").alias("hours"),
        F.when(ok, weekdays).cast("array<int>").alias("weekdays"),
        F.when(ok, monthdays).cast("array<int>").alias("monthdays"),
        "when_spec", "last_run",
    )


def _matches(ts: Column) -> Column:
    """Whether the minute ts matches the resolved fields of the row."""
    day_ok = F.coalesce(F.array_contains("weekdays", F.weekday(ts)), F.col("weekdays").isNull()) & F.coalesce(
        F.array_contains("monthdays", F.dayofmonth(ts)), F.col("monthdays").isNull())
    return (F.minute(ts) == F.col("minute")) & F.array_contains("hours", F.hour(ts)) & day_ok


def due_schedules(resolved: DataFrame, now: Column) -> DataFrame:
    """Entries due at now: the latest matching minute among the current one and the
    four before, when last_run is unset or earlier. Weekday and day of month must both
    match when both are set. Adds new_last_run, the matching minute."""
    start = F.date_trunc("minute", now)
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(DUE_WINDOW_MINUTES - 1)),
        lambda k: start - F.make_dt_interval(mins=k),
    )
    fire_at = F.try_element_at(F.filter(candidates, _matches), F.lit(1))
    rows = resolved.where("ok").withColumn("new_last_run", fire_at)
    return rows.where(
        F.col("new_last_run").isNotNull()
        & (F.col("last_run").isNull() | (F.col("last_run") < F.col("new_last_run")))
    )


def next_occurrences(resolved: DataFrame, now: Column) -> DataFrame:
    """The first matching whole minute strictly after now, searching calendar days
    from today through SEARCH_DAYS days ahead; null when none exists (impossible
    day filters, or an hour or minute out of range)."""
    today = F.to_date(now)
    days = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(SEARCH_DAYS)), lambda d: F.date_add(today, d)),
        lambda day: F.coalesce(F.array_contains("weekdays", F.weekday(day)), F.col("weekdays").isNull())
        & F.coalesce(F.array_contains("monthdays", F.dayofmonth(day)), F.col("monthdays").isNull()),
    )
    hours = F.filter("hours", lambda h: (h >= 0) & (h <= 23))
    valid_minute = (F.col("minute") >= 0) & (F.col("minute") <= 59)
    times = F.flatten(F.transform(days, lambda day: F.filter(
        F.transform(hours, lambda h: F.timestamp_seconds(
            F.unix_date(day).cast("bigint") * 86400 + h * 3600 + F.col("minute") * 60)),
        lambda t: t > now,
    )))
    return resolved.withColumn(
        "next_at", F.when(F.col("ok") & valid_minute, F.array_min(times))
    )


def schedule_overview(resolved: DataFrame, now: Column) -> DataFrame:
    """Each entry with its resolved minute and hours, next occurrence and last run."""
    return next_occurrences(resolved, now).select(
        "project_id", "schedule_name", "effect", "ok", "minute", "hours", "next_at", "last_run"
    )


def canonical_spec(spec: Column) -> Column:
    """A spec as canonical JSON with null fields dropped: parsing into a VARIANT sorts
    object keys, so equal specs written differently compare equal."""
    fields = F.try_variant_get(F.try_parse_json(spec), "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: F.to_json(v) != "null")
    return F.to_json(F.try_parse_json(F.to_json(kept)))


def replace_schedules(current: DataFrame, discovered: DataFrame, refreshed: DataFrame) -> DataFrame:
    """The schedule table after replacing each refreshed project's set.

    discovered: (project_id, schedule_name, effect, when_spec, seq) as found in the
    project's configuration; the first (lowest seq) duplicate of an entry wins.
    refreshed: project_id of every project whose set was re-read, even when it found
    nothing. An entry keeps its last_run only when its spec is unchanged as JSON (key
    order, spacing and null fields ignored); projects not refreshed are untouched.
    """
    key = ["project_id", "schedule_name", "effect"]
    first = discovered.join(refreshed.select("project_id"), "project_id", "left_semi").groupBy(*key).agg(
        F.min_by("when_spec", "seq").alias("when_spec")
    )
    old = current.select(*key, F.col("when_spec").alias("_old_spec"), F.col("last_run").alias("_old_run"))
    replaced = first.join(old, key, "left").select(
        *key, "when_spec",
        F.when(canonical_spec(F.col("when_spec")) == canonical_spec(F.col("_old_spec")), F.col("_old_run"))
        .cast("timestamp").alias("last_run"),
    )
    untouched = current.join(refreshed.select("project_id"), "project_id", "left_anti").select(
        *key, "when_spec", "last_run"
    )
    return untouched.unionByName(replaced)


def schedule_reliability(resolved: DataFrame, runs: DataFrame, start: Column, end: Column) -> DataFrame:
    """Per entry, the runs expected from start to end (excluded) and how many were missed.

    An expected minute is met by a run of the entry that starts in it or in the following
    minutes of the due window. So a run stands for the few minutes it could meet, and these
    are grouped with the expected ones by entry and minute: no run is paired with all expected
    minutes of its entry, and no table of entries is held in memory. failed counts the failed
    runs in the span; the latest run is that of all time.
    """
    key = ["project_id", "schedule_name", "effect"]
    entries = resolved.dropDuplicates(key)
    days = F.sequence(F.to_date(start), F.to_date(end))
    hours = F.filter(F.array_distinct("hours"), lambda h: h.between(0, 23))
    minutes = F.flatten(F.transform(days, lambda day: F.transform(hours, lambda h: F.timestamp_seconds(
        F.unix_date(day).cast("long") * 86400 + h * 3600 + F.col("minute") * 60))))
    due = F.filter(minutes, lambda at: (at >= start) & (at < end) & _matches(at))
    can_run = F.col("ok") & F.col("minute").between(0, 59) & F.concat("schedule_name", "effect").isNotNull() & F.col("project_id").isNotNull()
    # An entry that expects nothing keeps one row, without a minute.
    expected = entries.select(*key, F.explode_outer(F.when(can_run, due)).alias("at"), F.lit(True).alias("listed"), F.lit(False).alias("met"))
    runs = runs.dropna(subset=key)
    started = F.date_trunc("minute", "started_at")
    meets = F.array(*[started - F.make_dt_interval(mins=F.lit(k)) for k in range(DUE_WINDOW_MINUTES)])
    near = (F.col("started_at") >= start) & (F.col("started_at") < end + F.make_dt_interval(mins=F.lit(DUE_WINDOW_MINUTES)))
    met = runs.where(near).select(*key, F.explode(meets).alias("at"), F.lit(False).alias("listed"), F.lit(True).alias("met"))
    minutes = expected.unionByName(met).groupBy(*key, "at").agg(F.max("listed").alias("listed"), F.max("met").alias("met")).where("listed")
    missed = F.col("at").isNotNull() & ~F.col("met")
    kept = minutes.groupBy(*key).agg(
        F.count("at").alias("expected"), F.count_if(missed).alias("missed"), F.max(F.when(missed, F.col("at"))).alias("last_missed_at"))
    in_span = (F.col("started_at") >= start) & (F.col("started_at") < end)
    past = runs.groupBy(*key).agg(
        F.count_if((F.col("status") == "failed") & in_span).alias("failed"), F.max(F.struct("started_at", "id", "status")).alias("_latest"))
    both = kept.withColumn("listed", F.lit(True)).unionByName(past, allowMissingColumns=True).groupBy(*key).agg(
        *[F.max(c).alias(c) for c in ("listed", "expected", "missed", "last_missed_at", "failed", "_latest")])
    return both.where("listed").select(
        *key, "expected", "missed", "last_missed_at", F.coalesce("failed", F.lit(0)).alias("failed"),
        F.col("_latest.status").alias("latest_status"), F.col("_latest.started_at").alias("latest_started_at"))
