"""Repository listings and heads from forges, project upserts, build numbering and
log-folder housekeeping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildlens.functions import global_row_number

# Fallback default branch when a listing names none.
DEFAULT_BRANCH = "main"
# Log folders younger than this are left alone: their build may still be recorded.
ORPHAN_MIN_AGE_SECONDS = 3600


def _get(path: str, dtype: str = "string") -> Column:
    return F.try_variant_get("_v", path, dtype)


def normalize_repos(listings: DataFrame) -> DataFrame:
    """Repository listings of the three forges, (seq, forge, body JSON), in one schema.

    The default branch falls back to 'main'. On GitLab the owner is the path before
    the last slash and anything not public is private; GitHub and Gitea carry an owner
    login and a private flag.
    """
    v = listings.withColumn("_v", F.try_parse_json("body"))
    lab = F.col("forge") == "gitlab"
    path = _get("$.path_with_namespace")
    owner = F.when(lab, F.regexp_extract(path, r"^(.*)/[^/]*$", 1)).otherwise(_get("$.owner.login"))
    name = F.when(lab, F.regexp_extract(path, r"([^/]*)$", 1)).otherwise(_get("$.name"))
    private = F.when(lab, F.coalesce(_get("$.visibility") != "public", F.lit(True))).otherwise(
        F.coalesce(_get("$.private", "boolean"), F.lit(False)))
    url = F.when(lab, _get("$.http_url_to_repo")).otherwise(_get("$.clone_url"))
    topics = F.coalesce(F.when(lab, _get("$.topics", "array<string>")).otherwise(_get("$.topics", "array<string>")),
                        F.array().cast("array<string>"))
    return v.where(F.col("_v").isNotNull()).select(
        "seq", "forge", _get("$.id").alias("forge_repo_id"), owner.alias("owner"), name.alias("repo"),
        F.coalesce(_get("$.default_branch"), F.lit(DEFAULT_BRANCH)).alias("default_branch"),
        url.alias("clone_url"), private.alias("private"), topics.alias("topics"))


def normalize_heads(listings: DataFrame, projects: DataFrame) -> DataFrame:
    """Heads worth building: each project's default-branch head, plus open PRs updated
    at or after the project's reconcile watermark (all of them without a watermark).
    listings: (project_id, branch, commit_sha, pr_number, pr_author, base_sha,
    updated_at); PR rows carry the base branch."""
    p = projects.select(F.col("id").alias("project_id"), "default_branch", "reconcile_watermark")
    rows = listings.join(p, "project_id")
    default_head = F.col("pr_number").isNull() & (F.col("branch") == F.col("default_branch"))
    fresh_pr = F.col("pr_number").isNotNull() & (
        F.col("reconcile_watermark").isNull() | (F.col("updated_at") >= F.col("reconcile_watermark")))
    return rows.where(default_head | fresh_pr).select(
        "project_id", "branch", "commit_sha", "pr_number", "pr_author", "base_sha", "updated_at")


def advance_watermarks(projects: DataFrame, heads: DataFrame) -> DataFrame:
    """Per project, the newest PR update seen; the watermark never moves backwards."""
    newest = heads.where(F.col("pr_number").isNotNull()).groupBy("project_id").agg(
        F.max("updated_at").alias("_newest"))
    return projects.select(F.col("id").alias("project_id"), "reconcile_watermark").join(
        newest, "project_id", "left").select(
        "project_id", F.col("reconcile_watermark").alias("old_watermark"),
        F.greatest("reconcile_watermark", "_newest").alias("new_watermark"))


def unbuilt_heads(heads: DataFrame, builds: DataFrame, projects: DataFrame) -> DataFrame:
    """Heads with no build of any status for their commit. A project without any
    non-cancelled build gets only its default-branch head."""
    built = builds.select("project_id", "commit_sha").distinct()
    active = builds.where(F.col("status") != "cancelled").select("project_id").distinct()
    open_heads = heads.join(built, ["project_id", "commit_sha"], "left_anti")
    with_history = open_heads.join(active, "project_id", "left_semi")
    defaults = projects.select(F.col("id").alias("project_id"), "default_branch")
    fresh = open_heads.join(active, "project_id", "left_anti").join(defaults, "project_id").where(
        F.col("pr_number").isNull() & (F.col("branch") == F.col("default_branch"))).drop("default_branch")
    return with_history.unionByName(fresh)


def sync_projects(projects: DataFrame, repos: DataFrame, topics: list[str], now: Column,
                  first_import: bool = False, polled: bool = False) -> DataFrame:
    """Upsert normalized repos into projects on (forge, forge_repo_id); the last row of
    a batch wins. Existing rows keep enabled, and updated_at moves only when a field
    really changed. New repos start disabled, except polled ones and, on the first
    import, those carrying one of the topics. Nothing is deleted."""
    latest = repos.groupBy("forge", "forge_repo_id").agg(
        F.max_by(F.struct("owner", "repo", "default_branch", "clone_url", "private", "topics"), "seq").alias("_r"))
    merged = projects.join(latest, ["forge", "forge_repo_id"], "full")
    r = F.col("_r")
    exists = F.col("id").isNotNull()
    listed = r.isNotNull()
    changed = listed & (
        ~F.col("owner").eqNullSafe(r["owner"]) | ~F.col("name").eqNullSafe(r["repo"])
        | ~F.col("default_branch").eqNullSafe(r["default_branch"]) | ~F.col("url").eqNullSafe(r["clone_url"])
        | ~F.col("private").eqNullSafe(r["private"]))
    topic_hit = F.exists(F.coalesce(r["topics"], F.array().cast("array<string>")),
                         lambda t: t.isin(list(topics))) if topics else F.lit(False)
    new_enabled = F.lit(polled) | (F.lit(first_import) & topic_hit)
    out = merged.select(
        "id", "forge", "forge_repo_id",
        F.when(listed, r["owner"]).otherwise(F.col("owner")).alias("owner"),
        F.when(listed, r["repo"]).otherwise(F.col("name")).alias("name"),
        F.when(listed, r["default_branch"]).otherwise(F.col("default_branch")).alias("default_branch"),
        F.when(listed, r["clone_url"]).otherwise(F.col("url")).alias("url"),
        F.when(listed, r["private"]).otherwise(F.col("private")).alias("private"),
        F.when(exists, F.col("enabled")).otherwise(new_enabled).alias("enabled"),
        F.coalesce("next_build_number", F.lit(1)).cast("bigint").alias("next_build_number"),
        F.coalesce("created_at", now).alias("created_at"),
        F.when(~exists | changed, now).otherwise(F.col("updated_at")).alias("updated_at"),
        "reconcile_watermark",
        F.when(~exists, F.lit("inserted")).when(changed, F.lit("updated")).otherwise(F.lit("unchanged"))
        .alias("change"),
    )
    # New rows take ids after the current maximum (one scalar), in (forge, repo id) order.
    first_free = projects.agg(F.max("id")).first()[0] or 0
    new = global_row_number(out.where(F.col("id").isNull()).drop("id"),
                            [F.col("forge"), F.col("forge_repo_id")], name="_n")
    return out.where(F.col("id").isNotNull()).unionByName(
        new.withColumn("id", F.col("_n") + F.lit(first_free)).drop("_n"))


def number_builds(requests: DataFrame, projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Consecutive numbers for new builds from each project's counter, in request
    order; a merge conflict becomes an already failed build without a tree hash.
    Returns (numbered builds, advanced counters)."""
    ranked = global_row_number(requests, [F.col("seq")], name="_k", within=["project_id"])
    counters = projects.select(F.col("id").alias("project_id"), "next_build_number")
    numbered = ranked.join(counters, "project_id").select(
        "seq", "project_id", "branch", "commit_sha", "pr_number",
        (F.col("next_build_number") + F.col("_k") - 1).alias("number"),
        F.when(F.col("merge_conflict"), "failed").otherwise("pending").alias("status"),
        F.when(F.col("merge_conflict"), F.lit(None).cast("string")).otherwise(F.col("tree_hash")).alias("tree_hash"),
    )
    advanced = ranked.groupBy("project_id").agg(F.count(F.lit(1)).alias("_n")).join(
        counters, "project_id").select("project_id", (F.col("next_build_number") + F.col("_n")).alias(
            "next_build_number"))
    return numbered, advanced


def orphan_logs(listing: DataFrame, builds: DataFrame, now: Column,
                min_age_seconds: int = ORPHAN_MIN_AGE_SECONDS) -> DataFrame:
    """Log folders named by a build id, at least min_age_seconds old, whose build is
    gone. Lists them; deletes nothing."""
    numbered = listing.select("name", "modified_at", F.col("name").try_cast("bigint").alias("build_id")).where(
        F.col("build_id").isNotNull() & F.col("name").rlike("^[0-9]+$")
        & (F.col("modified_at") <= now - F.make_dt_interval(secs=F.lit(min_age_seconds))))
    return numbered.join(builds.select(F.col("id").alias("build_id")), "build_id", "left_anti").select(
        "name", "build_id", "modified_at")
