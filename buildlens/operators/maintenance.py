"""Table maintenance as pure functions from a snapshot (and a batch of requests) to
the changes and the next snapshot.

Every update is a join of the requests onto the snapshot followed by column
expressions; several requests for one row are reduced by an aggregate first, so a
hot key never fans out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildlens.functions import global_row_number, running_sum
from buildlens.session import cut_lineage
from buildlens.schemas import ATTR_FAILURES, ATTR_UNFINISHED, BUILD_FINISHED, BUILD_UNFINISHED


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def retention_cutoff(now: Column, days: int) -> Column:
    return now - F.make_dt_interval(days=F.lit(days))


def apply_retention(builds: DataFrame, attrs: DataFrame, effects: DataFrame, work_queue: DataFrame,
                    failed_builds: DataFrame, now: Column, days: int = 90) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Expire finished builds and work items that finished strictly before the cutoff,
    and failure-cache entries recorded before it; jobs and effects go with their
    build. Returns (expired (kind, id) rows, kept tables)."""
    cutoff = retention_cutoff(now, days)
    expired_builds = builds.where(
        F.col("status").isin(BUILD_FINISHED) & (F.col("finished_at") < cutoff)
    ).select(F.col("id").alias("build_id"))
    expired_items = work_queue.where(
        F.col("status").isin("done", "failed") & (F.col("finished_at") < cutoff)
    ).select("id")
    kept = {
        "builds": builds.join(expired_builds.withColumnRenamed("build_id", "id"), "id", "left_anti"),
        "build_attributes": attrs.join(expired_builds, "build_id", "left_anti"),
        "build_effects": effects.join(expired_builds, "build_id", "left_anti"),
        "work_queue": work_queue.join(expired_items, "id", "left_anti"),
        "failed_builds": failed_builds.where(
            F.timestamp_seconds(F.col("timestamp")) >= cutoff),
    }
    expired = expired_builds.select(F.lit("build").alias("kind"), F.col("build_id").alias("id")).unionByName(
        expired_items.select(F.lit("work_item").alias("kind"), "id"))
    return expired, kept


def settle_interrupted(effects: DataFrame, work_queue: DataFrame, cutoff: Column, now: Column) -> tuple[DataFrame, dict[str, DataFrame]]:
    """After a stop: running effects started before the cutoff fail (finished now);
    running work items fail when a pending item has the same kind and key (payload
    ignored), else return to pending with no claim. Returns (changes, updated tables)."""
    failing = effects.where((F.col("status") == "running") & (F.col("started_at") < cutoff)).select(
        "id", F.lit(True).alias("_fail"))
    new_effects = effects.join(failing, "id", "left").select(
        *[F.when(F.col("_fail"), F.lit("failed")).otherwise(F.col("status")).alias("status") if c == "status"
          else F.when(F.col("_fail"), now).otherwise(F.col("finished_at")).alias("finished_at") if c == "finished_at"
          else F.col(c) for c in effects.columns])
    twins = work_queue.where(F.col("status") == "pending").select("kind", "dedup_key").distinct().withColumn(
        "_twin", F.lit(True))
    running = work_queue.where(F.col("status") == "running").join(twins, ["kind", "dedup_key"], "left").select(
        "id", F.when(F.col("_twin"), "failed").otherwise("pending").alias("_new"))
    new_queue = work_queue.join(running, "id", "left").select(
        *[F.coalesce(F.col("_new"), F.col("status")).alias("status") if c == "status"
          else F.when(F.col("_new") == "pending", F.lit(None).cast("timestamp")).otherwise(F.col("claimed_at"))
          .alias("claimed_at") if c == "claimed_at"
          else F.when(F.col("_new") == "failed", now).otherwise(F.col("finished_at")).alias("finished_at")
          if c == "finished_at" else F.col(c) for c in work_queue.columns])
    changes = failing.select(F.lit("build_effects").alias("table_name"), "id", F.lit("failed").alias("new_status")
                             ).unionByName(
        running.select(F.lit("work_queue").alias("table_name"), "id", F.col("_new").alias("new_status")))
    return changes, {"build_effects": new_effects, "work_queue": new_queue}


def unblocked_backlog(work_queue: DataFrame) -> DataFrame:
    """Pending items whose key has no running item of any kind, oldest first."""
    running = work_queue.where(F.col("status") == "running").select("dedup_key").distinct()
    ready = work_queue.where(F.col("status") == "pending").join(running, "dedup_key", "left_anti").select(
        "id", "created_at")
    return global_row_number(ready, [F.col("created_at"), F.col("id")]).select("id", "position")


def canonical_json(text: Column) -> Column:
    """JSON text in canonical form (keys sorted, no spacing); text that is not JSON is
    kept as it is."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def dedupe_backlog(work_queue: DataFrame) -> DataFrame:
    """Items in id order as requests: a duplicate when an earlier item with the same
    kind, key and payload (equal as JSON) is pending. Running, done and failed items
    never block. The earliest pending id per request is an aggregate, joined back."""
    keyed = work_queue.withColumn("_payload", canonical_json(F.col("payload")))
    key = ["kind", "dedup_key", "_payload"]
    first_pending = keyed.where(F.col("status") == "pending").groupBy(*key).agg(F.min("id").alias("_first"))
    return keyed.join(first_pending, key, "left").select(
        "id", F.coalesce(F.col("_first") < F.col("id"), F.lit(False)).alias("duplicate"))


def requests(work_queue: DataFrame, kind: str) -> DataFrame:
    return work_queue.where(F.col("kind") == kind).select(
        "id", F.get_json_object("payload", "$.build_id").try_cast("bigint").alias("build_id"),
        F.get_json_object("payload", "$.mode").alias("mode"),
        F.get_json_object("payload", "$.attr").alias("attr"),
    )


def apply_cancellations(work_queue: DataFrame, builds: DataFrame, attrs: DataFrame,
                        now: Column) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Cancel the unfinished builds named by cancel requests (generation + 1, finished
    now) and their unfinished jobs; finished rows stay as they are."""
    named = requests(work_queue, "cancel").select("build_id").distinct()
    hit = builds.where(F.col("status").isin(BUILD_UNFINISHED)).join(
        named.withColumnRenamed("build_id", "id"), "id", "left_semi").select("id", F.lit(True).alias("_c"))
    new_builds = builds.join(hit, "id", "left").select(*[
        F.when(F.col("_c"), "cancelled").otherwise(F.col(c)).alias(c) if c == "status"
        else F.when(F.col("_c"), F.col(c) + 1).otherwise(F.col(c)).alias(c) if c == "status_generation"
        else F.when(F.col("_c"), now).otherwise(F.col(c)).alias(c) if c == "finished_at"
        else F.col(c) for c in builds.columns])
    hit_attrs = attrs.where(F.col("status").isin(ATTR_UNFINISHED)).join(
        hit.select(F.col("id").alias("build_id")), "build_id", "left_semi").select("id", F.lit(True).alias("_c"))
    new_attrs = attrs.join(hit_attrs, "id", "left").select(*[
        F.when(F.col("_c"), "cancelled").otherwise(F.col(c)).alias(c) if c == "status"
        else F.when(F.col("_c"), now).otherwise(F.col(c)).alias(c) if c == "finished_at"
        else F.col(c) for c in attrs.columns])
    changes = hit.select(F.lit("build").alias("kind"), "id", F.lit("cancelled").alias("new_status")).unionByName(
        hit_attrs.select(F.lit("attribute").alias("kind"), "id", F.lit("cancelled").alias("new_status")))
    return changes, {"builds": new_builds, "build_attributes": new_attrs}


def apply_restarts(work_queue: DataFrame, builds: DataFrame, attrs: DataFrame, effects: DataFrame,
                   failed_builds: DataFrame, systems: list[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply all restart requests and queued re-runs; those of one build add up.

    A re-run of a job returns that job and its build to pending and evicts its cached
    failure; a re-run without a job is a full restart. full: the build and all its jobs return to pending, its effects are reset and its
    jobs' derivations leave the project's failure cache. failed: only failed or
    cancelled jobs return to pending (their cached failures are evicted); effects stay.
    effects: only the effects are reset (effects_started cleared). resume: pending jobs
    on unsupported systems are dropped and the build goes on building.
    Returns (changes (table_name, key, change), updated tables).
    """
    asked = requests(work_queue, "restart").where("mode is not null").unionByName(
        requests(work_queue, "rerun").withColumn("mode", F.when(F.col("attr").isNull(), "full").otherwise("job")))
    return restart_builds(asked, builds, attrs, effects, failed_builds, systems)


def restart_builds(asked: DataFrame, builds: DataFrame, attrs: DataFrame, effects: DataFrame,
                   failed_builds: DataFrame, systems: list[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Restart builds as asked (build_id, mode, attr), in the modes of apply_restarts; mode job
    re-runs the one named in attr. Builds that do not exist are left out."""
    modes = ("full", "failed", "effects", "resume", "job")
    asked = asked.join(builds.select(F.col("id").alias("build_id")), "build_id", "left_semi")
    latest = asked.groupBy("build_id").agg(*[F.bool_or(F.col("mode") == m).alias(f"_{m}") for m in modes])
    jobs = asked.where(F.col("mode") == "job").select("build_id", "attr").distinct().withColumn("_named", F.lit(True))
    full, failed, resume = F.col("_full"), F.col("_failed"), F.col("_resume")
    b = builds.join(latest.withColumnRenamed("build_id", "id"), "id", "left")
    requeue = full | failed | F.col("_job")
    new_builds = b.select(*[
        F.when(requeue, "pending").when(resume, "building").otherwise(F.col(c)).alias(c)
        if c == "status"
        else F.when(requeue, F.lit(None)).otherwise(F.col(c)).cast(builds.schema[c].dataType).alias(c)
        if c in ("error", "eval_warnings", "started_at", "finished_at")
        else F.when(full | F.col("_effects"), F.lit(False)).otherwise(F.col(c)).alias(c)
        if c == "effects_started"
        else F.col(c) for c in builds.columns])
    a = attrs.join(latest, "build_id", "left").join(jobs, ["build_id", "attr"], "left")
    targeted = F.coalesce(full | (failed & F.col("status").isin(ATTR_FAILURES + ["cancelled"])) | F.coalesce("_named", F.lit(False)), F.lit(False))
    dropped = F.coalesce(resume, F.lit(False)) & ~targeted & (F.col("status") == "pending") & ~F.coalesce(
        F.col("system").isin(list(systems)), F.lit(False))
    new_attrs = a.where(~dropped).select(*[
        F.when(targeted, "pending").otherwise(F.col(c)).alias(c) if c == "status"
        else F.when(targeted, F.lit(None)).otherwise(F.col(c)).cast(attrs.schema[c].dataType).alias(c)
        if c in ("error", "started_at", "finished_at")
        else F.col(c) for c in attrs.columns])
    evict = a.where(targeted & F.col("drv_path").isNotNull()).join(
        builds.select(F.col("id").alias("build_id"), "project_id"), "build_id").select(
        "project_id", F.col("drv_path").alias("derivation")).distinct()
    new_failed = failed_builds.join(evict, ["project_id", "derivation"], "left_anti")
    e = effects.join(latest, "build_id", "left")
    reset_fx = full | F.col("_effects")
    new_effects = e.select(*[
        F.when(reset_fx, "pending").otherwise(F.col(c)).alias(c) if c == "status"
        else F.when(reset_fx, F.lit(None)).otherwise(F.col(c)).cast(effects.schema[c].dataType).alias(c)
        if c in ("error", "finished_at", "log_path")
        else F.when(reset_fx, F.lit(0)).otherwise(F.col(c)).cast("bigint").alias(c) if c == "log_size"
        else F.when(reset_fx, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "log_truncated"
        else F.col(c) for c in effects.columns])
    changes = _union([
        latest.select(F.lit("builds").alias("table_name"), F.col("build_id").cast("string").alias("key"),
                      F.concat(F.lit("restart:"), F.concat_ws("+", *[F.when(F.col(f"_{m}"), m) for m in modes])).alias("change")),
        a.where(targeted).select(F.lit("build_attributes").alias("table_name"),
                                 F.col("id").cast("string").alias("key"), F.lit("pending").alias("change")),
        a.where(dropped).select(F.lit("build_attributes").alias("table_name"),
                                F.col("id").cast("string").alias("key"), F.lit("deleted").alias("change")),
        e.where(reset_fx).select(F.lit("build_effects").alias("table_name"),
                                 F.col("id").cast("string").alias("key"), F.lit("pending").alias("change")),
        failed_builds.join(evict, ["project_id", "derivation"], "left_semi").select(
            F.lit("failed_builds").alias("table_name"),
            F.concat_ws(":", F.col("project_id").cast("string"), "derivation").alias("key"),
            F.lit("evicted").alias("change")).distinct(),
    ])
    return changes, {"builds": new_builds, "build_attributes": new_attrs, "build_effects": new_effects,
                     "failed_builds": new_failed}


def update_failure_cache(failed_builds: DataFrame, attrs: DataFrame, builds: DataFrame,
                         url_prefix: str = "") -> DataFrame:
    """The failure cache after recording every failed job (outcome failure, with a
    derivation): one entry per (project, derivation), the newest write winning.
    Cached or dependency failures are not new evidence and are not recorded."""
    outcomes = attrs.where((F.col("status") == "failed") & F.col("drv_path").isNotNull()
                           & F.col("finished_at").isNotNull()).join(
        builds.select(F.col("id").alias("build_id"), "project_id"), "build_id").select(
        "project_id", F.col("drv_path").alias("derivation"),
        (F.unix_micros("finished_at") / 1e6).alias("timestamp"),
        F.concat(F.lit(url_prefix), F.lit("/builds/"), F.col("build_id").cast("string"), F.lit("#"),
                 F.col("attr")).alias("url"))
    return failed_builds.select("project_id", "derivation", "timestamp", "url").unionByName(outcomes).groupBy(
        "project_id", "derivation").agg(
        F.max_by(F.struct("timestamp", "url"), "timestamp").alias("_w")).select(
        "project_id", "derivation", "_w.timestamp", "_w.url")


def _finished(status: Column) -> Column:
    return ~status.isin("pending", "building")


def apply_attribute_results(attrs: DataFrame, results: DataFrame) -> DataFrame:
    """Fold job starts and completions into attribute rows, in seq order per job.

    results: (seq, build_id, attr, kind 'start'|'complete', status, outputs, cached,
    error, if_unfinished, at). A start marks an unfinished job building and never
    revives a finished one. A completion overwrites the row unless if_unfinished is
    set and the row is already finished. Output maps merge with the new keys winning;
    a null map keeps the old one. Returns the changed rows.
    """
    # Whether an event applies depends only on the last plain completion before it
    # (which always applies) and on the first conditional completion with a finished
    # status after that one: while the job is unfinished every event applies, up to
    # and including such a completion, and nothing but the next plain completion
    # applies after it. So each job's events are split into segments at plain
    # completions by a range-partitioned running count, each segment gets one
    # summary row, and the final row comes from the last applied events and a
    # per-output-name merge: one job re-run very many times is never one row.
    key = ["build_id", "attr"]
    kind = F.col("kind")
    plain = (kind == "complete") & ~F.coalesce(F.col("if_unfinished"), F.lit(False))
    events = running_sum(
        results.withColumn("_plain", plain).withColumn("_opens", F.col("_plain").cast("int")),
        "_opens", [F.col("seq")], key, name="_seg")
    segments = events.groupBy(*key, "_seg").agg(
        F.max(F.when(F.col("_plain"), F.struct(F.col("status").alias("s")))).alias("_opener"),
        F.min(F.when((kind == "complete") & ~F.col("_plain") & _done(F.col("status")), F.col("seq"))).alias("_kill"))
    first_status = attrs.select(*key, F.col("status").alias("_s0"))
    seg_open = F.when(F.col("_seg") == 0, ~_done(F.col("_s0"))).otherwise(~_done(F.col("_opener.s")))
    applied = kind.isin("start", "complete") & (F.col("_plain") | seg_open & (
        F.col("_kill").isNull() | (F.col("seq") <= F.col("_kill"))))
    marked = cut_lineage(
        events.join(segments, [*key, "_seg"]).join(first_status, key).withColumn("_applied", applied))
    completes = F.col("_applied") & (kind == "complete")
    summary = marked.groupBy(*key).agg(
        F.max(F.when(F.col("_applied"), F.struct("seq", "kind", "status"))).alias("_last"),
        F.max(F.when(completes, F.struct("seq", "status", "cached", "error", "at"))).alias("_last_c"),
        F.max(F.when(F.col("_applied") & (kind == "start"), F.struct("seq", "at"))).alias("_last_s"),
        F.max(completes & F.col("outputs").isNotNull()).alias("_new_map"),
    )
    base = attrs.join(summary, key)
    # Output names: the value of the last applied completion naming it, else the old one.
    named = marked.where(completes & F.col("outputs").isNotNull()).select(
        *key, F.lit(1).alias("_rank"), "seq", F.explode("outputs").alias("_k", "_v"))
    old_named = base.where(F.col("_new_map")).select(
        *key, F.lit(0).alias("_rank"), F.lit(None).cast("long").alias("seq"), F.explode("outputs").alias("_k", "_v"))
    latest = named.unionByName(old_named).groupBy(*key, "_k").agg(
        F.max(F.struct("_rank", "seq", "_v"))["_v"].alias("_v"))
    merged = latest.groupBy(*key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("_k", "_v")))).alias("_merged"))
    out = base.join(merged, key, "left")
    last, last_c, last_s = F.col("_last"), F.col("_last_c"), F.col("_last_s")
    return out.select(
        "id", "build_id", "attr", F.col("status").alias("old_status"),
        F.when(last.isNull(), F.col("status")).when(last["kind"] == "start", F.lit("building"))
        .otherwise(last["status"]).alias("status"),
        F.when(F.coalesce("_new_map", F.lit(False)),
               F.coalesce("_merged", F.create_map().cast("map<string,string>"))).otherwise(F.col("outputs"))
        .alias("outputs"),
        F.when(last_c.isNull(), F.col("cached")).otherwise(F.coalesce(last_c["cached"], F.lit(False))).alias("cached"),
        F.when(last_c.isNull(), F.col("error")).otherwise(last_c["error"]).alias("error"),
        F.when(last_s.isNull(), F.col("started_at")).otherwise(last_s["at"]).alias("started_at"),
        F.when(last_c.isNull(), F.col("finished_at")).otherwise(last_c["at"]).alias("finished_at"),
    )


def _done(status: Column) -> Column:
    return status.isNotNull() & ~status.isin("pending", "building")


def apply_build_transitions(builds: DataFrame, effects: DataFrame, transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold status transitions into builds, in seq order per build.

    transitions: (seq, build_id, status, error, at). The first non-pending status sets
    started_at; only finished statuses carry finished_at; a null error keeps the old
    one; evaluating clears warnings and the completed-eval flag. A build that fails or
    is cancelled fails its pending effects. Returns (changed builds, failed effects).
    """
    # Every field of the folded state depends on one extreme event of the build (the
    # last, the last with an error, the first start, any evaluation), so the fold is a
    # plain aggregate with a map-side partial: a build with very many transitions
    # never has its events gathered into one row.
    ev = F.struct("seq", "status", "error", "at")
    summary = transitions.groupBy("build_id").agg(
        F.max(ev).alias("_last"),
        F.max(F.when(F.col("error").isNotNull(), ev)).alias("_err"),
        F.min(F.when((F.col("status") != "pending") & F.col("at").isNotNull(), ev)).alias("_start"),
        F.max(F.col("status") == "evaluating").alias("_evaluating"),
    )
    base = builds.withColumnRenamed("id", "build_id").join(summary, "build_id")
    evaluated = F.coalesce("_evaluating", F.lit(False))
    folded = base.select(
        "build_id", F.col("status").alias("old_status"),
        F.col("_last.status").alias("status"),
        F.coalesce(F.col("_err.error"), F.col("error")).alias("error"),
        F.coalesce(F.col("started_at"), F.col("_start.at")).alias("started_at"),
        F.when(F.col("_last.status").isin(BUILD_FINISHED), F.col("_last.at"))
        .otherwise(F.lit(None).cast("timestamp")).alias("finished_at"),
        F.when(evaluated, F.lit(None)).otherwise(F.col("eval_warnings")).alias("eval_warnings"),
        F.when(evaluated, F.lit(False)).otherwise(F.col("eval_completed")).alias("eval_completed"),
    )
    stopping = folded.where(F.col("status").isin("failed", "cancelled")).select("build_id")
    failed_effects = effects.where(F.col("status") == "pending").join(stopping, "build_id", "left_semi").select(
        "id", "build_id", "name", F.lit("failed").alias("status"))
    return folded, failed_effects


def apply_effect_events(effects: DataFrame, builds: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Record effect events in seq order: a build's first trigger marks its effects
    started and records the triggering ref (later triggers change nothing); a
    discovery drops effects whose names vanished, resets the rest to pending and adds
    new names as pending effects (with a null id until they are stored); a start marks
    one effect running; a finish records its outcome.

    events: (seq, build_id, kind, name, names, status, error, branch, commit_sha, at).
    Returns (updated builds, updated effects).
    """
    first_trigger = events.where(F.col("kind") == "trigger").groupBy("build_id").agg(
        F.min_by(F.struct("branch", "commit_sha"), "seq").alias("_t"))
    b = builds.join(first_trigger.withColumnRenamed("build_id", "id"), "id", "left")
    new_builds = b.where(F.col("_t").isNotNull() & ~F.col("effects_started")).select(
        "id", F.lit(True).alias("effects_started"), F.col("_t.branch").alias("effects_branch"),
        F.col("_t.commit_sha").alias("effects_commit_sha"))
    discovered = events.where(F.col("kind") == "discover").groupBy("build_id").agg(
        F.max_by("names", "seq").alias("_names"), F.max("seq").alias("_dseq"))
    found = discovered.select("build_id", F.explode(F.array_distinct("_names")).alias("name"))
    new = found.join(effects, ["build_id", "name"], "left_anti")
    e = effects.unionByName(new, allowMissingColumns=True).join(discovered, "build_id", "left")
    kept = e.where(F.col("_names").isNull() | F.array_contains("_names", F.col("name")))
    # Only events after the build's last discovery count, and the state they leave is
    # set by the last of them (a start) or by the last of them and the last start
    # before it (a finish): two partial aggregates per effect, never a gathered list.
    ev = F.struct("seq", "kind", "status", "error", "at")
    per_effect = (
        events.where(F.col("kind").isin("start", "finish"))
        .join(discovered.select("build_id", "_dseq"), "build_id", "left")
        .where(~F.coalesce(F.col("seq") <= F.col("_dseq"), F.lit(False)))
        .groupBy("build_id", "name")
        .agg(F.max(ev).alias("_last"), F.max(F.when(F.col("kind") == "start", ev)).alias("_last_start"))
    )
    joined = kept.join(per_effect, ["build_id", "name"], "left")
    discovered_now = F.col("_names").isNotNull()
    last, last_start = F.col("_last"), F.col("_last_start")
    reset_status = F.when(discovered_now, F.lit("pending")).otherwise(F.col("status"))
    reset_error = F.when(discovered_now, F.lit(None).cast("string")).otherwise(F.col("error"))
    reset_finished = F.when(discovered_now, F.lit(None).cast("timestamp")).otherwise(F.col("finished_at"))
    is_start = last["kind"] == "start"
    updated = joined.select(
        "id", "build_id", "name",
        F.when(last.isNull(), reset_status).when(is_start, F.lit("running"))
        .otherwise(last["status"]).alias("status"),
        F.when(last.isNull(), reset_error).when(is_start, F.lit(None).cast("string"))
        .otherwise(last["error"]).alias("error"),
        F.when(last.isNull(), F.col("started_at")).when(is_start, last["at"])
        .when(last_start.isNotNull(), last_start["at"]).otherwise(F.col("started_at")).alias("started_at"),
        F.when(last.isNull(), reset_finished).when(is_start, F.lit(None).cast("timestamp"))
        .otherwise(last["at"]).alias("finished_at"),
    )
    return new_builds, updated
