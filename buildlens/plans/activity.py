"""Jobs relating change events to build history, and what the service reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildlens.operators import contexts, events, pulls, releases, reports, repos
from buildlens.operators.policy import admit_changes
from buildlens.plans._io import output_dir, write_result
from buildlens.plans.defaults import DEFAULT_NOW
from buildlens.session import cut_lineage
from buildlens.sources import deliveries as d
from buildlens.sources.tables import read_tables, spread


def _decoded(spark: SparkSession, location: str) -> DataFrame:
    """Decoded deliveries, stored once so every event extractor reads a plain column."""
    return cut_lineage(d.decode_deliveries(spread(read_tables(spark, location).deliveries)))


def admitted_events(spark: SparkSession, location: str) -> DataFrame:
    """Admitted change events with their project and receipt time."""
    t = read_tables(spark, location)
    decoded = _decoded(spark, location)
    changes = d.push_events(decoded).unionByName(d.pr_events(decoded), allowMissingColumns=True)
    admitted = admit_changes(changes, t.projects, [])
    return admitted.join(changes.select("seq", "pr_author"), "seq").join(
        decoded.select("seq", "received_at"), "seq")


def match_builds(spark: SparkSession, location: str) -> DataFrame:
    return events.match_builds(admitted_events(spark, location), read_tables(spark, location).builds)


def resolve_reruns(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return events.resolve_reruns(d.rerun_events(_decoded(spark, location)), t.projects, t.builds,
                                 t.build_attributes)


def commit_results(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    matches = events.match_builds(admitted_events(spark, location), t.builds)
    return events.commit_results(matches, t.builds, t.build_attributes, t.build_effects)


def shared_build_contexts(spark: SparkSession, location: str) -> DataFrame:
    """Which pull requests and branches share each unfinished build, and whether one still
    wants it."""
    t, decoded = read_tables(spark, location), _decoded(spark, location)
    changes = d.push_events(decoded).unionByName(d.pr_events(decoded), allowMissingColumns=True)
    followed = contexts.follow_contexts(contexts.context_events(changes, t.projects, t.builds), t.commit_edges)
    return contexts.shared_build_contexts(t.builds, followed)


def superseded_builds(spark: SparkSession, location: str) -> DataFrame:
    return contexts.superseded_builds(read_tables(spark, location).builds, shared_build_contexts(spark, location))


def head_observations(spark: SparkSession, location: str) -> DataFrame:
    """Branch heads as observed in archived pushes (one observation per push)."""
    t = read_tables(spark, location)
    decoded = _decoded(spark, location)
    pushes = d.push_events(decoded).join(decoded.select("seq", "received_at"), "seq")
    return pushes.join(t.projects.select(F.col("id").alias("project_id"), "forge", "forge_repo_id"),
                       ["forge", "forge_repo_id"]).select(
        "seq", "project_id", "branch", F.col("received_at").alias("observed_at"), "commit_sha")


def head_changes(spark: SparkSession, location: str) -> DataFrame:
    return events.head_changes(head_observations(spark, location))


def head_listings(spark: SparkSession, location: str) -> DataFrame:
    """Branch and open-PR heads as last seen in the webhook archive: the newest push
    per branch, and per PR its newest change unless a later close ended it."""
    t = read_tables(spark, location)
    decoded = _decoded(spark, location)
    proj = t.projects.select(F.col("id").alias("project_id"), "forge", "forge_repo_id")
    pushes = d.push_events(decoded).join(decoded.select("seq", "received_at"), "seq").join(
        proj, ["forge", "forge_repo_id"])
    branch_heads = pushes.groupBy("project_id", "branch").agg(
        F.max_by(F.struct("commit_sha", "received_at"), "seq").alias("_h")).select(
        "project_id", "branch", F.col("_h.commit_sha").alias("commit_sha"),
        F.lit(None).cast("bigint").alias("pr_number"), F.lit(None).cast("string").alias("pr_author"),
        F.lit(None).cast("string").alias("base_sha"), F.col("_h.received_at").alias("updated_at"))
    prs = d.pr_events(decoded).join(decoded.select("seq", "received_at"), "seq").join(
        proj, ["forge", "forge_repo_id"])
    last = prs.groupBy("project_id", "pr_number").agg(
        F.max_by(F.struct("kind", "branch", "commit_sha", "pr_author", "base_sha", "received_at"), "seq").alias("_p"))
    open_prs = last.where(F.col("_p.kind") == "change").select(
        "project_id", F.col("_p.branch").alias("branch"), F.col("_p.commit_sha").alias("commit_sha"), "pr_number",
        F.col("_p.pr_author").alias("pr_author"), F.col("_p.base_sha").alias("base_sha"),
        F.col("_p.received_at").alias("updated_at"))
    return branch_heads.unionByName(open_prs)


def normalize_heads(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return repos.normalize_heads(head_listings(spark, location), t.projects)


def advance_watermarks(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return repos.advance_watermarks(t.projects, repos.normalize_heads(head_listings(spark, location), t.projects))


def unbuilt_heads(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    heads = repos.normalize_heads(head_listings(spark, location), t.projects)
    return repos.unbuilt_heads(heads, t.builds, t.projects)


def number_builds(spark: SparkSession, location: str) -> DataFrame:
    """Number the builds that pending change requests in the work queue will create."""
    t = read_tables(spark, location)
    wq = t.work_queue.where((F.col("kind") == "change") & (F.col("status") == "pending"))
    requests = wq.select(
        F.col("id").alias("seq"),
        F.get_json_object("payload", "$.project_id").try_cast("bigint").alias("project_id"),
        F.get_json_object("payload", "$.branch").alias("branch"),
        F.get_json_object("payload", "$.commit_sha").alias("commit_sha"),
        F.get_json_object("payload", "$.pr_number").try_cast("bigint").alias("pr_number"),
        F.lit(None).cast("string").alias("tree_hash"), F.lit(False).alias("merge_conflict"),
    ).where(F.col("project_id").isNotNull())
    numbered, _ = repos.number_builds(requests, t.projects)
    return numbered


def status_change_feed(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return events.status_change_feed(t.builds, t.build_attributes, t.build_effects)


def report_columns(spark: SparkSession, location: str, now: str = DEFAULT_NOW) -> DataFrame:
    t = read_tables(spark, location)
    return reports.report_columns(t.builds, t.projects, F.lit(now).cast("timestamp"))


def result_tables(spark: SparkSession, location: str, budget: int = reports.RESULT_TABLE_BUDGET) -> DataFrame:
    return reports.result_tables(read_tables(spark, location).build_attributes, budget)


def failure_notices(spark: SparkSession, location: str, limit: int = reports.NOTICE_LIMIT) -> DataFrame:
    t = read_tables(spark, location)
    notices, _ = reports.failure_notices(t.builds, t.build_attributes, limit)
    return notices


def pull_request_impact(spark: SparkSession, location: str) -> DataFrame:
    """What merging each pull request would break, fix, add or remove."""
    t = read_tables(spark, location)
    return pulls.pull_request_impact(t.builds, t.build_attributes)


def release_status(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Which commit of each project is live per deploy step. The commits that still wait are
    written too."""
    t = read_tables(spark, location)
    live = cut_lineage(releases.live_releases(t.build_effects, t.builds, t.projects))
    path = output_dir(live, "releases", output)
    waiting = write_result(releases.waiting_commits(live, t.commit_edges), "releases", f"{path}/waiting")
    return write_result(releases.release_status(live, waiting), "releases", f"{path}/status")
