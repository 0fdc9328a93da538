"""What each pull request and branch follows, and which unfinished builds it still wants.

A context is a pull request or a branch of a project. It follows the tree of its newest
change. Builds are shared: one build serves every context that follows its tree, so it is
superseded only when none of them does any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buildlens.functions import running_last
from buildlens.operators.commits import TASK_EDGES, TASK_STEPS, History, are_ancestors
from buildlens.schemas import BUILD_UNFINISHED
from buildlens.session import cut_lineage, cut_lineage_counting

CONTEXT = ["project_id", "context"]
PAIR = ["project_id", "followed", "commit_sha"]
FOLLOWED = [*CONTEXT, "seq", "kind", "commit_sha", "tree_hash"]
# Events whose commits are compared with each other at once; a longer context is judged by joins.
CONTEXT_EVENTS = 32_768


def context_events(changes: DataFrame, projects: DataFrame, builds: DataFrame) -> DataFrame:
    """Changes and closings by context, with the tree of the commit: that of its latest build
    in the project. Changes without a tree, and events of unknown projects, are left out."""
    known = projects.groupBy("forge", "forge_repo_id").agg(F.min("id").alias("project_id"))
    trees = builds.where("tree_hash is not null").groupBy("project_id", "commit_sha").agg(F.max_by("tree_hash", "id").alias("tree_hash"))
    context = F.when(F.col("pr_number").isNotNull(), F.concat(F.lit("pr/"), F.col("pr_number").cast("string"))).otherwise(
        F.concat(F.lit("branch/"), "branch"))
    events = changes.join(known, ["forge", "forge_repo_id"]).select("project_id", context.alias("context"), "seq", "kind", "commit_sha")
    return events.join(trees, ["project_id", "commit_sha"], "left").where("kind = 'pr_closed' or tree_hash is not null")


def _follow_by_joins(events: DataFrame, commit_edges: DataFrame) -> DataFrame:
    """The rows of _replay for projects of any size.

    What a change is compared with depends on the changes before it, so all are first taken as
    counting and judged by the last one that counts; this repeats until no verdict changes. Each
    round settles at least the next event of every context, and usually all of them. Each pair of
    commits is compared once.
    """
    is_change = F.col("kind") == "change"
    state = F.struct(F.when(is_change, F.col("commit_sha")).alias("commit_sha"), F.when(is_change, F.col("tree_hash")).alias("tree_hash"))
    events = cut_lineage(events.withColumns({"counts": F.lit(True), "_own": state}))
    judged = above = cut_lineage(events.sparkSession.createDataFrame([], "project_id long, followed string, commit_sha string"))
    while True:
        asks = events.select("*", F.lit(0).alias("_kind"), F.lit(None).cast(events.schema["_own"].dataType).alias("_state"))
        tells = events.where("counts").select("*", F.lit(1).alias("_kind"), F.col("_own").alias("_state"))
        states = running_last(asks.unionByName(tells), "_state", [F.col("seq"), F.col("_kind")], CONTEXT, "_before").where("_kind = 0").drop("_kind", "_state")
        same = F.coalesce(F.col("_before.tree_hash") == F.col("tree_hash"), F.lit(False))
        states = cut_lineage(states.withColumns({"followed": F.col("_before.commit_sha"), "_same": same}).drop("_before"))
        asked = states.where("kind = 'change' and not _same and followed != commit_sha").select(*PAIR).distinct()
        asked, new = cut_lineage_counting(asked.join(judged, PAIR, "left_anti"), F.lit(True))
        if new:
            judged = judged.unionByName(asked)
            above = above.unionByName(cut_lineage(are_ancestors(asked.withColumnRenamed("followed", "of"), commit_edges)).withColumnRenamed("of", "followed"))
        late = states.join(above.withColumn("_late", F.lit(True)), PAIR, "left")
        verdict = ~is_change | ~(F.col("_same") | F.coalesce("_late", F.lit(False)))
        events, changed = cut_lineage_counting(
            late.select(*CONTEXT, "seq", "kind", "commit_sha", "tree_hash", "_own", verdict.alias("counts"), F.col("counts").alias("_last")), F.col("counts") != F.col("_last"))
        events = events.drop("_last")
        if not changed:
            return events.where("counts").drop("counts", "_own")


def _replay(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[pa.RecordBatch]:
    """The events of one project that change what their context follows, from its edges and
    events as follow_contexts deals them. Contexts of at_once events are taken together."""
    rows = pa.Table.from_batches(batches)
    history = History(iter(rows.select(["project_id", "sha", "parent_sha", "asked"]).to_batches()))
    events = rows.filter(rows["asked"])
    commits = [sha for _, sha in history.pairs]
    columns = [events[c].to_pylist() for c in ("context", "seq", "kind", "tree_hash")]
    order = pc.sort_indices(events, [("context", "ascending"), ("seq", "ascending")], null_placement="at_start").to_pylist()
    contexts = [list(own) for _, own in groupby(order, key=lambda i: columns[0][i])]
    counting = []
    while contexts:
        some = [contexts.pop()]
        n = len(some[0])
        while contexts and n + len(contexts[-1]) <= at_once:
            some.append(contexts.pop())
            n += len(some[-1])
        holds = history.descent(commits[i] for own in some if len(own) > 1 for i in own if columns[2][i] == "change")
        for own in some:
            followed = None
            # Events with the same seq are all judged by what came before them.
            for _, together in groupby(own, key=lambda i: columns[1][i]):
                before = followed
                for i in together:
                    change = columns[2][i] == "change"
                    if change and before is not None and (
                            columns[3][i] == columns[3][before] or commits[i] != commits[before] and holds(commits[i], commits[before])):
                        continue
                    counting.append(i)
                    followed = i if change else None
    yield from events.take(pa.array(counting, pa.int64())).select(
        [*CONTEXT, "seq", "kind", "sha", "tree_hash"]).rename_columns(FOLLOWED).combine_chunks().to_batches()


def follow_contexts(events: DataFrame, commit_edges: DataFrame, task_edges: int = TASK_EDGES, task_steps: int = TASK_STEPS,
                    context_events: int = CONTEXT_EVENTS) -> DataFrame:
    """The events that change what their context follows.

    A closing ends it. A change counts unless the context already follows its tree, or its
    commit is a proper ancestor of the followed one (it arrived late). Each project's events are
    replayed in order in one pass, next to its history. Where these are too large for one task,
    they are judged in rounds of joins.
    """
    edges = commit_edges.select("project_id", "sha", "parent_sha").dropna().where("sha != parent_sha").distinct()
    events = events.select("project_id", "context", "seq", "kind", F.col("commit_sha").alias("sha"), "tree_hash", F.lit(True).alias("asked"))
    rows = cut_lineage(events.unionByName(edges.withColumn("asked", F.lit(False)), allowMissingColumns=True))
    sizes = rows.groupBy(*CONTEXT).agg(F.count_if(~F.col("asked")).alias("edges"), F.count_if("asked").alias("events")).groupBy("project_id").agg(
        F.sum("edges").alias("edges"), F.sum("events").alias("events"), F.max("events").alias("longest"))
    sizes = sizes.where("events > 0")
    too_large = (F.col("edges") > task_edges) | (F.col("edges") * F.col("events") > task_steps) | (F.col("longest") > context_events)
    dealt, found = cut_lineage_counting(sizes.select("project_id", too_large.alias("large")), F.col("large"))
    small = rows.join(dealt.where("not large"), "project_id", "left_semi")
    schema = T.StructType([T.StructField(name, rows.schema["sha" if name == "commit_sha" else name].dataType) for name in FOLLOWED])

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _replay(batches, context_events)

    followed = small.groupBy("project_id").applyInArrow(replay, schema)
    if found:
        rest = cut_lineage(rows.join(dealt.where("large"), "project_id", "left_semi"))
        followed = followed.unionByName(_follow_by_joins(
            rest.where("asked").withColumnRenamed("sha", "commit_sha").select(*FOLLOWED), rest.where("not asked").select("project_id", "sha", "parent_sha")))
    return cut_lineage(followed)


def shared_build_contexts(builds: DataFrame, followed: DataFrame) -> DataFrame:
    """Each unfinished build with every context that ever followed its tree: current if it
    still does, closed if it follows nothing, else moved_on. superseded: none is current."""
    now = followed.groupBy(*CONTEXT).agg(F.max_by(F.struct("tree_hash", "kind"), "seq").alias("_now"))
    ever = followed.where("kind = 'change'").select(*CONTEXT, "tree_hash").distinct().join(now, CONTEXT)
    state = F.when(F.col("_now.kind") == "pr_closed", "closed").when(F.col("_now.tree_hash") == F.col("tree_hash"), "current").otherwise("moved_on")
    running = builds.where(F.col("status").isin(BUILD_UNFINISHED) & F.col("tree_hash").isNotNull()).select(F.col("id").alias("build_id"), "project_id", "tree_hash")
    rows = cut_lineage(running.join(ever.select(*CONTEXT, "tree_hash", state.alias("state")), ["project_id", "tree_hash"]))
    wanted = rows.groupBy("build_id").agg((F.count_if(F.col("state") == "current") == 0).alias("superseded"))
    return rows.join(wanted, "build_id").select("build_id", "context", "state", "superseded")


def superseded_builds(builds: DataFrame, contexts: DataFrame) -> DataFrame:
    """Every unfinished build with the number of contexts that want or wanted it, and whether
    it is superseded. A build that no context ever followed is not: something else asked for it."""
    found = contexts.groupBy("build_id").agg(
        F.count_if(F.col("state") == "current").alias("current_contexts"), F.count("*").alias("contexts"), F.first("superseded").alias("superseded"))
    running = builds.where(F.col("status").isin(BUILD_UNFINISHED)).select(F.col("id").alias("build_id"), "project_id")
    return running.join(found, "build_id", "left").fillna(0, ["current_contexts", "contexts"]).fillna(False, ["superseded"])
