"""Change events against build history: build reuse, re-run targets, result fan-out,
head changes, stale updates and the status change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildlens.functions import running_last, running_max
from buildlens.schemas import BUILD_FINISHED, EFFECT_UNFINISHED

# Longest name carried in a change-feed row.
FEED_NAME_CHARS = 256


def commit_trees(builds: DataFrame) -> DataFrame:
    """The tree of each built commit (a commit always has the same tree)."""
    return builds.where(F.col("tree_hash").isNotNull()).groupBy("project_id", "commit_sha").agg(
        F.max("tree_hash").alias("tree_hash"))


def match_builds(events: DataFrame, builds: DataFrame) -> DataFrame:
    """As-of match of admitted change events to the newest non-cancelled build of the
    same project and tree created at or before the event.

    PR identity: a different PR number clears the build's PR identity, and a push then
    takes over its branch; a build without PR identity gains the event's only on the
    same branch; the same PR backfills a missing author. Events without a match need a
    new build. Events and candidate builds of one (project, tree) are put in one time
    order (a build before an event of the same instant), and each event takes the
    running maximum of the builds before it: no event meets more than one build row,
    however often a tree was built.
    """
    ev = events.join(commit_trees(builds), ["project_id", "commit_sha"], "left")
    match = F.struct(F.col("id").alias("_bid"), F.col("branch").alias("_bbranch"),
                     F.col("pr_number").alias("_bpr"), F.col("pr_author").alias("_bauthor"))
    candidates = builds.where((F.col("status") != "cancelled") & F.col("tree_hash").isNotNull()).select(
        "project_id", "tree_hash", F.col("created_at").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("seq"), match.alias("_cand"))
    arrivals = ev.select(
        "project_id", "tree_hash", F.col("received_at").alias("_t"), F.lit(1).alias("_kind"), "seq",
        F.lit(None).cast(candidates.schema["_cand"].dataType).alias("_cand"))
    timeline = running_max(
        candidates.unionByName(arrivals), "_cand",
        [F.col("_t"), F.col("_kind"), F.col("seq"), F.col("_cand._bid")], ["project_id", "tree_hash"], name="_m")
    best = timeline.where(F.col("_kind") == 1).groupBy("seq").agg(F.max("_m").alias("_m"))
    m = ev.join(best, "seq", "left")
    bpr, bbranch, bauthor = F.col("_m._bpr"), F.col("_m._bbranch"), F.col("_m._bauthor")
    matched = F.col("_m._bid").isNotNull()
    different_pr = bpr.isNotNull() & (F.col("pr_number").isNull() | (bpr != F.col("pr_number")))
    same_pr = bpr.isNotNull() & (bpr == F.col("pr_number"))
    gains_pr = bpr.isNull() & F.col("pr_number").isNotNull() & (bbranch == F.col("branch"))
    new_pr = F.when(different_pr, F.lit(None).cast("bigint")).when(gains_pr, F.col("pr_number")).otherwise(bpr)
    new_branch = F.when(different_pr & F.col("pr_number").isNull(), F.col("branch")).otherwise(bbranch)
    new_author = F.when(different_pr, F.lit(None)).when(gains_pr, F.col("pr_author")).when(
        same_pr, F.coalesce(bauthor, F.col("pr_author"))).otherwise(bauthor)
    return m.select(
        "seq", "project_id", "commit_sha", "tree_hash",
        F.col("_m._bid").alias("build_id"),
        F.when(matched, "reuse").otherwise("new").alias("action"),
        F.when(matched, new_branch).otherwise(F.col("branch")).alias("branch"),
        F.when(matched, new_pr).otherwise(F.col("pr_number")).alias("pr_number"),
        F.when(matched, new_author).otherwise(F.col("pr_author")).cast("string").alias("pr_author"),
    )


def resolve_reruns(reruns: DataFrame, projects: DataFrame, builds: DataFrame, attrs: DataFrame) -> DataFrame:
    """Target of each re-run request: the event's build when it belongs to the project,
    else the newest build of the sha. A check naming one of the build's jobs (the job
    whose name ends with the check's last path segment, when exactly one does) targets
    that job, as does a check with exactly a job's name; any other check, like a suite,
    targets the whole build."""
    ev = reruns.join(projects.where(F.col("forge") == "github").select(
        F.col("id").alias("project_id"), "forge_repo_id"), "forge_repo_id")
    own = builds.select(F.col("id").alias("build_id"), F.col("project_id").alias("_own_project"))
    by_id = ev.join(own, "build_id", "left").withColumn(
        "_id_ok", F.col("_own_project") == F.col("project_id"))
    newest = builds.groupBy("project_id", "commit_sha").agg(F.max("id").alias("_newest"))
    target = by_id.join(newest, ["project_id", "commit_sha"], "left").select(
        "seq", "project_id", "name",
        F.when(F.coalesce("_id_ok", F.lit(False)), F.col("build_id")).otherwise(F.col("_newest")).alias("build_id"))
    target = target.where(F.col("build_id").isNotNull())
    suffix = F.regexp_extract("name", r"([^/]+)$", 1)
    named = target.where(F.col("name").isNotNull()).join(attrs.select("build_id", "attr"), "build_id").where(
        (F.col("attr") == F.col("name")) | F.col("attr").endswith(F.concat(F.lit("."), suffix)))
    exact = F.max(F.when(F.col("attr") == F.col("name"), F.col("attr")))
    single = named.groupBy("seq").agg(
        F.coalesce(exact, F.when(F.count(F.lit(1)) == 1, F.min("attr"))).alias("attr")).where("attr is not null")
    return target.join(single, "seq", "left").select(
        "seq", "project_id", "build_id", "attr",
        F.when(F.col("attr").isNotNull(), "attribute").otherwise("build").alias("target"))


def commit_results(matches: DataFrame, builds: DataFrame, attrs: DataFrame, effects: DataFrame) -> DataFrame:
    """Fan each finished build's result, and its finished effects, out to every commit
    whose change event reused that build. The evaluation is cancelled when the build
    was, else passed when the build succeeded or has any job."""
    reused = matches.where(F.col("action") == "reuse").select("seq", "commit_sha", "build_id")
    has_jobs = attrs.groupBy("build_id").agg(F.lit(True).alias("_jobs"))
    fx = effects.where(~F.col("status").isin(EFFECT_UNFINISHED)).groupBy("build_id").agg(
        F.count_if(F.col("status") == "succeeded").alias("effects_succeeded"),
        F.count_if(F.col("status") == "failed").alias("effects_failed"))
    b = builds.where(F.col("status").isin(BUILD_FINISHED)).select(F.col("id").alias("build_id"), "status")
    out = reused.join(b, "build_id").join(has_jobs, "build_id", "left").join(fx, "build_id", "left")
    eval_status = F.when(F.col("status") == "cancelled", "cancelled").when(
        (F.col("status") == "succeeded") | F.coalesce("_jobs", F.lit(False)), "passed").otherwise("failed")
    return out.select("seq", "commit_sha", "build_id", "status", eval_status.alias("eval_status"),
                      F.coalesce("effects_succeeded", F.lit(0)).alias("effects_succeeded"),
                      F.coalesce("effects_failed", F.lit(0)).alias("effects_failed"))


def head_changes(observations: DataFrame) -> DataFrame:
    """Each repository branch's first observed head and every later change; failed
    polls (null head) are ignored.

    The previous head comes from a forward fill over one time order of the branch in
    which every observation asks just before it records its own head, so a branch
    polled very often spans many tasks instead of one window partition.
    """
    ok = observations.where(F.col("commit_sha").isNotNull()).select(
        "project_id", "branch", "observed_at", "seq", "commit_sha")
    asks = ok.select("*", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("_head"))
    heads = ok.select("*", F.lit(1).alias("_kind"), F.col("commit_sha").alias("_head"))
    filled = running_last(asks.unionByName(heads), "_head", [F.col("observed_at"), F.col("seq"), F.col("_kind")],
                          ["project_id", "branch"], name="previous_sha")
    return filled.where((F.col("_kind") == 0) & (
        F.col("previous_sha").isNull() | (F.col("previous_sha") != F.col("commit_sha")))).select(
        "project_id", "branch", "observed_at", "commit_sha", "previous_sha")


def drop_stale_updates(updates: DataFrame) -> DataFrame:
    """Updates in arrival order whose generation is not below the highest generation
    seen before for their build (an equal generation passes).

    An update passes exactly when its generation is the running maximum up to and
    including itself, which a range-partitioned running maximum gives without
    putting one build's updates through one task."""
    top = running_max(updates, "generation", [F.col("seq")], ["build_id"], name="_max")
    return top.where(F.col("_max").isNull() | (F.col("generation") >= F.col("_max"))).drop("_max")


def status_change_feed(builds: DataFrame, attrs: DataFrame, effects: DataFrame) -> DataFrame:
    """The status change feed reconstructed from recorded timestamps: for builds, jobs
    and effects an insert at creation or start, then a change when work started and
    when it finished, in time order; names cut to FEED_NAME_CHARS characters. Repeated
    statuses of one row are emitted once (compared with the row's previous event)."""
    def cut(c: Column) -> Column:
        return F.substring(c, 1, FEED_NAME_CHARS)

    build_events = builds.select(
        F.lit("build").alias("entity"), F.col("id").alias("row_id"), F.col("id").alias("build_id"),
        F.lit(None).cast("string").alias("name"),
        F.array(
            F.struct(F.col("created_at").alias("at"), F.lit("pending").alias("status"), F.lit(0).alias("step")),
            F.struct(F.col("started_at").alias("at"),
                     F.when(F.col("status").isin("evaluating", "building"), F.col("status"))
                     .otherwise(F.lit("building")).alias("status"), F.lit(1).alias("step")),
            F.struct(F.col("finished_at").alias("at"), F.col("status").alias("status"), F.lit(2).alias("step")),
        ).alias("_e"))
    attr_events = attrs.select(
        F.lit("attribute").alias("entity"), F.col("id").alias("row_id"), "build_id", cut(F.col("attr")).alias("name"),
        F.array(
            F.struct(F.col("started_at").alias("at"), F.lit("building").alias("status"), F.lit(1).alias("step")),
            F.struct(F.col("finished_at").alias("at"), F.col("status").alias("status"), F.lit(2).alias("step")),
        ).alias("_e"))
    effect_events = effects.select(
        F.lit("effect").alias("entity"), F.col("id").alias("row_id"), "build_id", cut(F.col("name")).alias("name"),
        F.array(
            F.struct(F.col("started_at").alias("at"), F.lit("running").alias("status"), F.lit(1).alias("step")),
            F.struct(F.col("finished_at").alias("at"), F.col("status").alias("status"), F.lit(2).alias("step")),
        ).alias("_e"))
    events = build_events.unionByName(attr_events).unionByName(effect_events).select(
        "entity", "row_id", "build_id", "name", F.inline("_e")).where(F.col("at").isNotNull())
    w = Window.partitionBy("entity", "row_id").orderBy("at", "step")
    return events.withColumn("_prev", F.lag("status").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("status"))).select(
        "entity", "row_id", "build_id", "name", "status", "at",
        F.when(F.col("_prev").isNull(), "insert").otherwise("update").alias("change"))
