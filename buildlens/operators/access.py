"""Who may see which projects and control which builds.

Fan-out to "every user" or "every project" is kept as wildcard rows (user '*', or a
null project or build), never as a cross join: an admin is one row, a public project
is one row, a provider-wide rule is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# GitLab access levels that allow pushing and administering.
GITLAB_WRITE_LEVEL = 30
GITLAB_ADMIN_LEVEL = 40


def repo_grants(listings: DataFrame, projects: DataFrame) -> DataFrame:
    """Per user and repository: read when listed; write and admin from the push and
    admin flags, or on GitLab from the higher of the project and group access level."""
    level = F.greatest(F.coalesce("project_access", F.lit(0)), F.coalesce("group_access", F.lit(0)))
    lab = F.col("forge") == "gitlab"
    rows = listings.select(
        "forge", "forge_repo_id", "user",
        F.lit(True).alias("read"),
        F.when(lab, level >= GITLAB_WRITE_LEVEL).otherwise(F.coalesce("push", F.lit(False))).alias("write"),
        F.when(lab, level >= GITLAB_ADMIN_LEVEL).otherwise(F.coalesce("admin", F.lit(False))).alias("admin"),
    ).groupBy("forge", "forge_repo_id", "user").agg(
        F.bool_or("read").alias("read"), F.bool_or("write").alias("write"), F.bool_or("admin").alias("admin"))
    return rows.join(projects.select(F.col("id").alias("project_id"), "forge", "forge_repo_id"),
                     ["forge", "forge_repo_id"]).select("user", "project_id", "read", "write", "admin")


def _qualified(provider: str = "provider", name: str = "username"):
    return F.concat_ws(":", provider, name)


def visible_projects(users: DataFrame, projects: DataFrame, rules: DataFrame, grants: DataFrame,
                     admins: list[str]) -> DataFrame:
    """(user, project_id, via) rows of what each user may see.

    Admins see everything (one row, project null). Public projects are visible to all
    (user '*'). A private project is visible through the most specific viewer rule key
    that exists for it ('forge:owner/name', then 'forge:owner/*', then '*'), even when
    that key's list is empty; rules name 'provider:user', 'provider:*' (a provider-wide
    row, user 'provider:*') or 'provider:group:name' (one row for the whole group, under
    that name, however many members it has). Forge read grants add the rest.
    """
    qualified = users.select(_qualified().alias("user"), "provider", "username")
    admin_rows = qualified.where(F.col("user").isin(list(admins))).select(
        "user", F.lit(None).cast("bigint").alias("project_id"), F.lit("admin").alias("via"))
    public = projects.where(~F.col("private")).select(
        F.lit("*").alias("user"), F.col("id").alias("project_id"), F.lit("public").alias("via"))
    private = projects.where(F.col("private")).select(
        F.col("id").alias("project_id"),
        F.format_string("%s:%s/%s", "forge", "owner", "name").alias("_k1"),
        F.format_string("%s:%s/*", "forge", "owner").alias("_k2"))
    # Rule keys grow with owners and projects, so no broadcast is forced here: adaptive
    # execution broadcasts this side only after measuring it below the threshold.
    r = rules.select("key", "rules")
    # The catch-all key is one configuration value; it becomes a literal, not a join.
    star = [list(row["rules"] or []) for row in rules.where(F.col("key") == "*").select("rules").collect()]
    fallback = F.array(*[F.lit(x) for x in star[0]]).cast("array<string>") if star else F.lit(None).cast(
        "array<string>")
    scoped = private.join(r.withColumnRenamed("key", "_k1").withColumnRenamed("rules", "_r1"), "_k1", "left") \
        .join(r.withColumnRenamed("key", "_k2").withColumnRenamed("rules", "_r2"), "_k2", "left") \
        .select("project_id", F.coalesce("_r1", "_r2", fallback).alias("_rules"))
    parsed = scoped.select("project_id", F.explode("_rules").alias("rule")).select(
        "project_id", "rule",
        F.regexp_extract("rule", r"^(.*):([^:]*)$", 1).alias("_left"),
        F.regexp_extract("rule", r"^(.*):([^:]*)$", 2).alias("_rest"))
    group_rule = F.col("_left").endswith(":group")
    by_user = parsed.where(~group_rule & (F.col("_rest") != "*") & (F.col("_left") != "")).join(
        qualified.select("user", F.col("provider").alias("_left"), F.col("username").alias("_rest")),
        ["_left", "_rest"]).select("user", "project_id", F.lit("rule").alias("via"))
    by_provider = parsed.where(~group_rule & (F.col("_rest") == "*") & (F.col("_left") != "")).select(
        F.concat(F.col("_left"), F.lit(":*")).alias("user"), "project_id", F.lit("rule").alias("via"))
    by_group = parsed.where(group_rule).select(
        F.concat_ws(":", "_left", "_rest").alias("user"), "project_id", F.lit("rule").alias("via"))
    forge = grants.where("read").join(private.select("project_id"), "project_id", "left_semi").select(
        "user", "project_id", F.lit("forge").alias("via"))
    return admin_rows.unionByName(public).unionByName(by_user).unionByName(by_provider).unionByName(
        by_group).unionByName(forge).distinct()


def controllable_builds(builds: DataFrame, projects: DataFrame, grants: DataFrame, admins: list[str],
                        open_control: bool = False) -> DataFrame:
    """(project_id, build_id, user, via) rows of who may restart or cancel builds. A null
    build stands for all builds of the project, a null project for all builds at all.

    The PR author of a build controls that build, writers of a repository all its builds,
    and admins everything; with open control everyone does (user '*'). So the rows grow
    with authors and grants, not with builds times writers."""
    spark = builds.sparkSession
    everywhere = [(None, None, a, "admin") for a in admins] + ([(None, None, "*", "open")] if open_control else [])
    rows = spark.createDataFrame(everywhere, "project_id bigint, build_id bigint, user string, via string")
    authored = builds.where(F.col("pr_number").isNotNull() & F.col("pr_author").isNotNull()).select(
        "project_id", F.col("id").alias("build_id"), "pr_author")
    authors = authored.join(projects.select(F.col("id").alias("project_id"), "forge"), "project_id").select(
        "project_id", "build_id", _qualified("forge", "pr_author").alias("user"), F.lit("pr_author").alias("via"))
    writers = grants.where("write").select(
        "project_id", F.lit(None).cast("bigint").alias("build_id"), "user", F.lit("writer").alias("via"))
    return rows.unionByName(authors).unionByName(writers).distinct()
