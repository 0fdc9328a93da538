"""What the service shows and posts: display columns, result tables for forge checks
and per-revision failure notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildlens.functions import duration_secs, global_row_number, running_sum
from buildlens.schemas import ATTR_FAILURES
from buildlens.session import cut_lineage, cut_lineage_counting

# Longest error text shown in a list before it is cut.
EXCERPT_CHARS = 600
# Text budget of one result table posted to a forge check.
RESULT_TABLE_BUDGET = 60_000
# New failures reported per revision and report; later ones are not remembered.
NOTICE_LIMIT = 47
# Status order of result tables: the four failures, then the rest.
RESULT_ORDER = ["failed", "failed_eval", "dependency_failed", "cached_failure", "cancelled", "succeeded",
                "skipped_local", "building", "pending"]


def _span(secs: Column) -> Column:
    """Whole seconds as '1h 2m', '3m 4s' or '5s'."""
    s = F.floor(secs).cast("long")
    return (
        F.when(s >= 3600, F.format_string("%dh %dm", F.floor(s / 3600).cast("long"),
                                          F.floor((s % 3600) / 60).cast("long")))
        .when(s >= 60, F.format_string("%dm %ds", F.floor(s / 60).cast("long"), s % 60))
        .otherwise(F.format_string("%ds", s))
    )


def _ago(secs: Column) -> Column:
    """Age in its largest whole unit: '2d ago', '3h ago', '4m ago' or '5s ago'."""
    s = F.floor(secs).cast("long")
    return (
        F.when(s >= 86400, F.format_string("%dd ago", F.floor(s / 86400).cast("long")))
        .when(s >= 3600, F.format_string("%dh ago", F.floor(s / 3600).cast("long")))
        .when(s >= 60, F.format_string("%dm ago", F.floor(s / 60).cast("long")))
        .otherwise(F.format_string("%ds ago", F.greatest(s, F.lit(0))))
    )


def url_quote(text: Column) -> Column:
    """Percent-encoding that keeps letters, digits, '_.-~' and '/' (as for a URL path)."""
    encoded = F.url_encode(text)
    for src, dst in (("+", "%20"), ("%2F", "/"), ("%7E", "~"), ("*", "%2A")):
        encoded = F.replace(encoded, F.lit(src), F.lit(dst))
    return encoded


def report_columns(builds: DataFrame, projects: DataFrame, now: Column) -> DataFrame:
    """Display columns for every build: duration (a running build ends at now), age,
    error excerpt, display name and the forge's commit, PR and branch links."""
    p = projects.select(F.col("id").alias("project_id"), "forge", "owner", F.col("name").alias("_name"),
                        F.regexp_replace("url", r"\.git$", "").alias("_base"))
    b = builds.join(p, "project_id", "left")
    secs = duration_secs(F.col("started_at"), F.coalesce(F.col("finished_at"), now))
    lab = F.col("forge") == "gitlab"
    hub = F.col("forge") == "github"
    commit = F.when(lab, F.format_string("%s/-/commit/%s", "_base", "commit_sha")).otherwise(
        F.format_string("%s/commit/%s", "_base", "commit_sha"))
    pr = F.when(F.col("pr_number").isNotNull(),
                F.when(hub, F.format_string("%s/pull/%d", "_base", "pr_number"))
                .when(lab, F.format_string("%s/-/merge_requests/%d", "_base", "pr_number"))
                .otherwise(F.format_string("%s/pulls/%d", "_base", "pr_number")))
    branch = url_quote(F.col("branch"))
    branch_link = F.when(hub, F.concat(F.col("_base"), F.lit("/tree/"), branch)).when(
        lab, F.concat(F.col("_base"), F.lit("/-/tree/"), branch)).otherwise(
        F.concat(F.col("_base"), F.lit("/src/branch/"), branch))
    err = F.col("error")
    return b.select(
        F.col("id").alias("build_id"),
        secs.alias("duration_secs"),
        F.when(secs.isNull(), F.lit("—")).otherwise(_span(secs)).alias("duration"),
        _ago(duration_secs(F.col("created_at"), now)).alias("age"),
        F.when(err.isNull() | (err == ""), F.lit("")).when(F.length(err) <= EXCERPT_CHARS, err).otherwise(
            F.concat(F.substring(err, 1, EXCERPT_CHARS), F.lit(" …"))).alias("error_excerpt"),
        F.when(F.col("owner") == "pull_based", F.col("_name")).otherwise(
            F.concat_ws("/", "owner", "_name")).alias("display_name"),
        commit.alias("commit_url"), pr.alias("pr_url"), branch_link.alias("branch_url"),
    )


def result_tables(attrs: DataFrame, budget: int = RESULT_TABLE_BUDGET) -> DataFrame:
    """Per build, job rows in result order (the four failures as listed, cancelled,
    succeeded, skipped_local, building, pending, anything else; then name), cut where
    the running length of the table rows passes the budget. Each kept row carries how
    many rows of its build were left out."""
    order = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in RESULT_ORDER]), F.col("status")),
                       F.lit(len(RESULT_ORDER) + 1))
    rows = attrs.select("build_id", "attr", "status", order.alias("_o"),
                        F.length(F.format_string("| %s | %s |\n", "attr", "status")).alias("_len"))
    ranked = global_row_number(rows, [F.col("_o"), F.col("attr")], within=["build_id"])
    sized = running_sum(ranked, "_len", [F.col("position")], ["build_id"], name="_total")
    kept = sized.where(F.col("_total") <= budget)
    counts = sized.groupBy("build_id").agg(F.count_if(F.col("_total") > budget).alias("omitted"))
    return kept.join(counts, "build_id").select("build_id", "position", "attr", "status", "omitted")


def failure_notices(builds: DataFrame, attrs: DataFrame, limit: int = NOTICE_LIMIT,
                    known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per revision (commit), replay its builds in id order against the set of
    failures already reported for it.

    A failed or cancelled job not yet known is a new failure; the first `limit` new
    failures of a report (by name) are posted and remembered, the rest are neither.
    A known failure posts again for free. A known failure that now passes posts a
    success notice and is forgotten. Returns (notices, remembered failures).

    No build-by-build replay: each (revision, job) history splits into runs of
    failures ended by a pass. A step of a run is a new failure exactly when every
    earlier step of the run was a new failure left unposted (and the run does not
    start from a known failure). Which new failures go unposted is settled by a
    fixpoint: start from "all posted", rank each build's new failures, mark those past
    the limit, and repeat while that set grows. It only grows, so the loop ends; it
    takes as many rounds as the limit's overflow cascades from build to build (one
    when no build has more than `limit` new failures), however many builds a revision
    has. Running counts are range-partitioned, so a hot revision or job spans many
    tasks.
    """
    bad = ATTR_FAILURES + ["cancelled"]
    steps = attrs.select("build_id", "attr", F.col("status").isin(bad).alias("_bad")).join(
        builds.select(F.col("id").alias("build_id"), "commit_sha"), "build_id"
    )
    # Jobs of a revision that never failed there give no notice: only the others are replayed.
    told = steps.where("_bad").select("commit_sha", "attr")
    initial = None if known is None else known.select("commit_sha", "attr").distinct().withColumn("_init", F.lit(True))
    if initial is not None:
        told = told.unionByName(initial.drop("_init"))
    steps = steps.join(told.distinct(), ["commit_sha", "attr"], "left_semi").groupBy("commit_sha", "build_id", "attr").agg(
        F.bool_or("_bad").alias("_bad"))
    if initial is not None:
        steps = steps.join(initial, ["commit_sha", "attr"], "left")
    else:
        steps = steps.withColumn("_init", F.lit(None).cast("boolean"))
    # _run: passes so far, this step included; failures after r passes form run r.
    steps = running_sum(
        steps.withColumn("_pass", (~F.col("_bad")).cast("long")), "_pass", [F.col("build_id")],
        ["commit_sha", "attr"], name="_run",
    ).withColumn("_open", (F.col("_run") == 0) & F.coalesce("_init", F.lit(False)))
    current, unposted = cut_lineage(steps.withColumn("_u", F.lit(False))), 0
    while True:
        counted = running_sum(
            current.withColumn("_kept", (F.col("_bad") & ~F.col("_u")).cast("long")), "_kept",
            [F.col("build_id")], ["commit_sha", "attr", "_run"], name="_kept_through",
        ).withColumn(
            "_new", F.col("_bad") & ~F.col("_open") & (F.col("_kept_through") == F.col("_kept"))
        )
        counted = cut_lineage(counted.drop("_u", "_kept", "_kept_through"))
        ranked = global_row_number(counted.where("_new"), [F.col("attr")], name="_n", within=["build_id"])
        rest = counted.where(~F.col("_new")).withColumn("_n", F.lit(None).cast("long"))
        nxt, count = cut_lineage_counting(
            ranked.unionByName(rest).withColumn("_u", F.coalesce(F.col("_n") > limit, F.lit(False))),
            F.col("_u"),
        )
        if count == unposted:
            break
        current, unposted = nxt.drop("_new", "_n"), count
    final = nxt
    key = ["commit_sha", "attr"]
    run_ends = final.where("_bad").groupBy(*key, "_run").agg(F.bool_or(~F.col("_u")).alias("_known"))
    failures = final.where(F.col("_new") & ~F.col("_u")).select(
        "commit_sha", "build_id", "attr", F.lit("failure").alias("notice"))
    repeats = final.where(F.col("_bad") & ~F.col("_new")).select(
        "commit_sha", "build_id", "attr", F.lit("repeat").alias("notice"))
    before = run_ends.select(*key, (F.col("_run") + 1).alias("_run"), F.col("_known").alias("_was"))
    cleared = final.where(~F.col("_bad")).join(before, [*key, "_run"], "left").where(
        F.coalesce("_was", (F.col("_run") == 1) & F.coalesce("_init", F.lit(False)))
    ).select("commit_sha", "build_id", "attr", F.lit("success").alias("notice"))
    notices = failures.unionByName(repeats).unionByName(cleared)
    last = final.groupBy(*key).agg(F.max("_run").alias("_run"))
    state = last.join(run_ends, [*key, "_run"]).where("_known").select(*key)
    if initial is not None:
        state = state.unionByName(initial.join(last, key, "left_anti").select(*key))
    return notices, state
