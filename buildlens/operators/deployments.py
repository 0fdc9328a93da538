"""Starting the deploy steps (effects) of builds that may deploy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildlens.functions import global_row_number
from buildlens.operators.policy import deployable_changes
from buildlens.session import cut_lineage


def start_effects(builds: DataFrame, projects: DataFrame, discovered: DataFrame, effects: DataFrame,
                  work_queue: DataFrame, now: Column) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replace the effects of every deployable build by those its source now defines.

    Effects new to a build are inserted, known ones reset, and those no longer defined dropped;
    inserted and reset ones are queued. A build whose search found none (a null name) loses all
    its effects; one that was not searched keeps them. All these builds count as started, for
    the commit, branch and PR they were built for. Returns one row per build and effect, and the
    updated tables.
    """
    key = ["build_id", "name"]
    ready = cut_lineage(deployable_changes(builds, projects))
    found = discovered.join(ready, "build_id", "left_semi").select(*key).distinct()
    known = effects.join(found, "build_id", "left_semi").groupBy(*key).agg(F.min("id").alias("id"))
    defined = found.where("name is not null").withColumn("defined", F.lit(True))
    action = F.when(F.col("id").isNull(), "insert").when(F.col("defined"), "reset").otherwise("drop")
    steps = cut_lineage(defined.join(known, key, "full").select(*key, "id", action.alias("action")))

    # New rows are numbered on from the highest ids in use.
    last_effect, last_item = (t.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for t in (effects, work_queue))
    queued = cut_lineage(global_row_number(steps.where("action != 'drop'"), [F.col(c) for c in key]))
    started = queued.select(
        F.coalesce("id", F.col("position") + last_effect).alias("id"), *key, F.lit("pending").alias("status"),
        F.lit(0).cast("long").alias("log_size"), F.lit(False).alias("log_truncated"), now.alias("started_at"))
    items = queued.select(
        (F.col("position") + last_item).alias("id"), F.lit("effect").alias("kind"), F.concat_ws(":", F.lit("effect"), *key).alias("dedup_key"),
        F.to_json(F.struct(*key)).alias("payload"), F.lit("pending").alias("status"), now.alias("created_at"))
    marked = builds.join(ready.select(F.col("build_id").alias("id"), F.lit(True).alias("_ready")), "id", "left")
    taken = {"effects_started": F.lit(True), "effects_commit_sha": F.col("commit_sha"), "effects_branch": F.col("branch"),
             "effects_pr_number": F.col("pr_number")}
    tables = {
        "builds": marked.select(*[F.when(F.col("_ready"), taken[c]).otherwise(F.col(c)).alias(c) if c in taken else c for c in builds.columns]),
        "build_effects": effects.join(found, "build_id", "left_anti").unionByName(started, allowMissingColumns=True),
        "work_queue": work_queue.unionByName(items, allowMissingColumns=True),
    }
    return steps.select(*key, "action", F.when(F.col("action") != "drop", "pending").alias("new_status")), tables
