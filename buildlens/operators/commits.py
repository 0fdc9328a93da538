"""Commit histories, and how two commits of a project relate.

Histories of bounded size are compared project by project inside tasks. Every commit carries one
bit per start that reaches it, and hands its bits to its parents, so thousands of histories are
followed in one pass over the commits.

Larger histories are compared by joins, so no project has to fit into one task. They are cut
into paths on which each commit is a parent of the next. A commit has a place: its path, and how
far up it stands there. Whoever reaches a commit reaches all of its path below, so a whole history
is one number per path, not a row per commit, and whether a commit belongs to it is a comparison.

The paths follow the larger side of each fork, so a walk to the first commit changes its path
about log2(commits) times, and once more per merge on its way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.session import cut_lineage, cut_lineage_counting

COMMIT = ["project_id", "sha"]
# Path changes followed in one job.
HOPS = 4
# Largest history compared in one task: its edges, and its edges times the pairs asked for.
TASK_EDGES, TASK_STEPS = 2_000_000, 10 ** 12
# Pairs followed in one pass over a history, and rows returned at once.
STARTS, TASK_ROWS = 2048, 100_000


class CommitPaths(NamedTuple):
    """places: project_id, sha, path, at. links: a commit on `path` at `at` has a parent on
    another path, `to_path`, at `to_at`."""

    places: DataFrame
    links: DataFrame


def _fourfold(state: DataFrame, column: str, *carried: str) -> DataFrame:
    """Three further steps along `column`, an id: _1 to _3 hold what the rows met have there, and
    the carried columns come likewise (at_1 to at_3)."""
    steps = state
    for k in range(1, 4):
        met = state.select(F.col("id").alias("_on"), F.col(column).alias(f"_{k}"), *[F.col(c).alias(f"{c}_{k}") for c in carried])
        steps = steps.join(met, F.col(column if k == 1 else f"_{k - 1}") == F.col("_on"), "left").drop("_on")
    return steps


def _descendants(tree: DataFrame, commits: int) -> tuple[DataFrame, int, bool]:
    """For a forest (id, up; null at its roots) the size of the tree above each commit, in rounds
    that each look four times as far. Also how many rounds it took, and whether it ended: it does
    not where broken data loops, and then `up` is a commit of a loop."""
    state, rounds, left = tree.withColumn("size", F.lit(1).cast("long")), 0, 1
    while left and 4 ** rounds <= 4 * commits:
        steps = _fourfold(state, "up")
        adds = [F.struct(F.col(at).alias("id"), F.lit(None).cast("long").alias("up"), "size") for at in ("up", "_1", "_2")]
        rows = steps.select(F.explode(F.array(F.struct("id", F.col("_3").alias("up"), "size"), *adds)).alias("r")).select("r.*")
        state, left = cut_lineage_counting(
            rows.where("id is not null").groupBy("id").agg(F.max("up").alias("up"), F.sum("size").alias("size")), F.col("up").isNotNull())
        rounds += 1
    return state, rounds, not left


def commit_paths(commit_edges: DataFrame) -> CommitPaths:
    """The paths of all projects' commits. Repeated edges count once."""
    edges = cut_lineage(commit_edges.select(*COMMIT, "parent_sha").dropna().distinct())
    ids, commits = cut_lineage_counting(
        edges.select(*COMMIT).unionByName(edges.select("project_id", F.col("parent_sha").alias("sha"))).distinct().withColumn(
            "id", F.monotonically_increasing_id()), F.lit(True))
    parents = cut_lineage(edges.join(ids, COMMIT).join(
        ids.select("project_id", F.col("sha").alias("parent_sha"), F.col("id").alias("parent")), ["project_id", "parent_sha"]).select(
        "id", "parent").where("id != parent"))
    tree = cut_lineage(ids.select("id").join(parents.groupBy("id").agg(F.min("parent").alias("up")), "id", "left"))
    sizes, rounds, ended = _descendants(tree, commits)
    if not ended:
        # Every loop has a commit with a smaller id than its parent's: the tree is cut there.
        loops = sizes.where("up is not null").select(F.col("up").alias("id")).distinct().withColumn("_loop", F.lit(True))
        up = F.when(F.col("_loop").isNull() | (F.col("id") > F.col("up")), F.col("up"))
        tree = cut_lineage(tree.join(loops, "id", "left").select("id", up.alias("up")))
        sizes, rounds, _ = _descendants(tree, commits)
    larger = tree.where("up is not null").join(sizes.select("id", "size"), "id").groupBy("up").agg(F.max(F.struct("size", "id"))["id"].alias("id"))
    below = F.col("up").isNotNull()
    state = cut_lineage(ids.select("id").join(larger, "id", "left").select(
        "id", F.coalesce("up", "id").alias("path"), below.cast("long").alias("at")))
    for _ in range(rounds):
        state = cut_lineage(_fourfold(state, "path", "at").select(
            "id", F.col("_3").alias("path"), (F.col("at") + F.col("at_1") + F.col("at_2") + F.col("at_3")).alias("at")))
    to = state.select(F.col("id").alias("parent"), F.col("path").alias("to_path"), F.col("at").alias("to_at"))
    links = parents.join(state, "id").join(to, "parent").where("path != to_path or at < to_at").select("path", "at", "to_path", "to_at")
    return CommitPaths(cut_lineage(ids.join(state, "id").select(*COMMIT, "path", "at")), cut_lineage(links))


def reached_paths(starts: DataFrame, links: DataFrame) -> DataFrame:
    """How far up each path the history of each start (start, path, at) begins. A start may have
    several places."""
    key = ["start", "path"]
    frontier = cut_lineage(starts.groupBy(*key).agg(F.max("at").alias("at")))
    reach = [frontier]
    links = links.select("path", F.col("at").alias("_from"), "to_path", "to_at")
    while True:
        at, found = frontier, []
        for hop in range(HOPS):
            at = at.join(links, "path").where("_from <= at").groupBy("start", F.col("to_path").alias("path")).agg(F.max("to_at").alias("at"))
            found.append(at.withColumn("left", F.lit(HOPS - 1 - hop)))
        # Of equal places the one found first counts: what lies behind it was followed furthest.
        best = reduce(DataFrame.unionByName, found).groupBy(*key).agg(F.max(F.struct("at", "left")).alias("_b")).select(*key, "_b.*")
        known = reduce(DataFrame.unionByName, reach).withColumnRenamed("at", "_known")
        new = best.join(known.groupBy(*key).agg(F.max("_known").alias("_known")), key, "left").where("_known is null or _known < at").drop("_known")
        new, open_ends = cut_lineage_counting(new, F.col("left") == 0)
        reach.append(new.drop("left"))
        if not open_ends:
            return cut_lineage(reduce(DataFrame.unionByName, reach).groupBy(*key).agg(F.max("at").alias("at")))
        frontier = new.where("left = 0").drop("left")


def _circles(first: list[int], parents: list[int]) -> list[int]:
    """A number per commit, shared by commits that reach each other, as broken data may have it.
    Whatever else a commit reaches has a smaller number. first: where each one's parents begin."""
    circle, seen, count = [-1] * (len(first) - 1), [0] * (len(first) - 1), 0
    at, visits, opened, tops = list(first), 0, [], []
    for start in range(len(circle)):
        walk = [] if seen[start] else [start]
        while walk:
            k = walk[-1]
            if not seen[k]:
                visits += 1
                seen[k] = visits
                opened.append(k)
                tops.append(k)
            if at[k] < first[k + 1]:
                p = parents[at[k]]
                at[k] += 1
                if not seen[p]:
                    walk.append(p)
                while circle[p] < 0 < seen[p] < seen[tops[-1]]:
                    tops.pop()
            else:
                walk.pop()
                if tops[-1] == k:
                    tops.pop()
                    while circle[k] < 0:
                        circle[opened.pop()] = count
                    count += 1
    return circle


def _grouped(keys: np.ndarray, values: np.ndarray, n: int) -> tuple[list[int], list[int]]:
    """The values by key, and where those of each key from 0 to n begin."""
    return np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=n))]).tolist(), values[np.argsort(keys, kind="stable")].tolist()


class History:
    """One project's commits as numbers, from rows as compare_histories deals them."""

    def __init__(self, batches: Iterator[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(batches)
        both = pa.chunked_array([*rows["sha"].chunks, *rows["parent_sha"].chunks]).combine_chunks().dictionary_encode()
        self.project, self.names = rows["project_id"][0].as_py(), both.dictionary
        codes, asked = both.indices.fill_null(-1).to_numpy(), rows["asked"].to_numpy()
        sha, parent = codes[:len(rows)], codes[len(rows):]
        self.pairs = list(zip(parent[asked].tolist(), sha[asked].tolist()))
        sha, parent = sha[~asked], parent[~asked]
        self.circle = _circles(*_grouped(sha, parent, len(self.names)))
        circle = np.array(self.circle)
        self.size = int(circle.max()) + 1
        self.member_first, self.members = _grouped(circle, np.arange(len(circle)), self.size)
        links = np.unique(np.stack([circle[sha], circle[parent]]), axis=1)
        links = links[:, links[0] != links[1]]
        self.first, self.parents = _grouped(*links, self.size)

    def reached(self, starts: dict[int, int]) -> Iterator[tuple[list[int], int]]:
        """Every commit in the history of a start, with the bits of all starts that reach it.
        Commits come newest first; those that reach each other come together."""
        bits = [0] * self.size
        for k, own in starts.items():
            bits[self.circle[k]] |= own
        for c in range(self.size - 1, -1, -1):
            if own := bits[c]:
                bits[c] = 0
                for p in self.parents[self.first[c]:self.first[c + 1]]:
                    bits[p] |= own
                yield self.members[self.member_first[c]:self.member_first[c + 1]], own

    def descent(self, commits: Iterable[int]) -> Callable[[int, int], bool]:
        """A test for any two of the commits: does the history of the second hold the first?"""
        place = {k: i for i, k in enumerate(dict.fromkeys(commits))}
        tips, below = list(place), []
        for i in range(0, len(tips), 2 * STARTS):
            reached = self.reached({tip: 1 << k for k, tip in enumerate(tips[i:i + 2 * STARTS])})
            below.append({sha: bits for some, bits in reached for sha in some if sha in place})

        def holds(sha: int, tip: int) -> bool:
            part, k = divmod(place[tip], 2 * STARTS)
            return bool(below[part].get(sha, 0) >> k & 1)

        return holds

    def rows(self, found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = [self.names.take(pa.array([None if k < 0 else k for k in column], pa.int64())) for column in zip(*found)]
        return pa.RecordBatch.from_arrays([pa.array([self.project] * len(found), pa.int64()), *columns], ["project_id", "good", "bad", "sha"])


def _places(bits: int) -> Iterator[int]:
    while bits:
        last = bits & -bits
        yield last.bit_length() - 1
        bits ^= last


def _list_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair the commits that bad reaches and good does not."""
    history, found = History(batches), []
    for i in range(0, len(history.pairs), STARTS):
        pairs, starts = history.pairs[i:i + STARTS], defaultdict(int)
        for k, (good, bad) in enumerate(pairs):
            starts[bad] |= 1 << k
            if good >= 0:
                starts[good] |= 1 << (k + STARTS)
        for commits, bits in history.reached(starts):
            for k in _places(bits & ~(bits >> STARTS) & ((1 << STARTS) - 1)):
                found += [(*pairs[k], sha) for sha in commits]
                if len(found) > TASK_ROWS:
                    yield history.rows(found)
                    found = []
    if found:
        yield history.rows(found)


def _keep_ancestors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose good commit is in the history of the bad one (again as sha)."""
    history, asked = History(batches), defaultdict(list)
    for good, bad in history.pairs:
        asked[bad].append(good)
    tips = list(asked)
    for i in range(0, len(tips), 2 * STARTS):
        some, wanted = tips[i:i + 2 * STARTS], defaultdict(int)
        for k, bad in enumerate(some):
            for good in asked[bad]:
                wanted[good] |= 1 << k
        reached = history.reached({bad: 1 << k for k, bad in enumerate(some)})
        found = [(sha, some[k], sha) for commits, bits in reached for sha in commits if sha in wanted for k in _places(bits & wanted[sha])]
        if found:
            yield history.rows(found)


def walk_histories(tips: DataFrame, commit_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The places of all commits, and how far up each path the history of every tip
    (project_id, sha) begins: (project_id, start, path, at)."""
    paths = commit_paths(commit_edges)
    tips = cut_lineage(tips.join(paths.places, COMMIT))
    start = F.struct("path", "at").alias("start")
    reach = reached_paths(tips.select(start, "path", "at"), paths.links)
    reach = tips.select("project_id", F.col("sha").alias("_sha"), start).join(reach, "start")
    return paths.places, cut_lineage(reach.select("project_id", F.col("_sha").alias("start"), "path", "at"))


def _between_by_joins(pairs: DataFrame, commit_edges: DataFrame) -> DataFrame:
    """The rows of _list_between for histories of any size."""
    key = ["project_id", "good", "bad"]
    places, reach = walk_histories(pairs.select("project_id", F.explode(F.array("good", "bad")).alias("sha")).dropna().distinct(), commit_edges)
    top = pairs.join(reach.withColumnRenamed("start", "bad"), ["project_id", "bad"])
    known = reach.select("project_id", F.col("start").alias("good"), "path", F.col("at").alias("_known"))
    more = top.join(known, ["project_id", "good", "path"], "left").withColumn("_from", F.coalesce(F.col("_known") + 1, F.lit(0))).where("_from <= at")
    found = more.select(*key, "path", F.explode(F.sequence("_from", "at")).alias("at")).join(places, ["project_id", "path", "at"])
    unknown = pairs.join(places.select("project_id", F.col("sha").alias("bad")), ["project_id", "bad"], "left_anti")
    return found.select(*key, "sha").unionByName(unknown.select(*key, F.col("bad").alias("sha")))


def _ancestors_by_joins(pairs: DataFrame, commit_edges: DataFrame) -> DataFrame:
    """The rows of _keep_ancestors for histories of any size."""
    places, reach = walk_histories(pairs.select("project_id", F.col("bad").alias("sha")).distinct(), commit_edges)
    asked = pairs.join(places.withColumnRenamed("sha", "good"), ["project_id", "good"])
    reach = reach.select("project_id", F.col("start").alias("bad"), "path", F.col("at").alias("_top"))
    return asked.join(reach, ["project_id", "bad", "path"]).where("at <= _top").select("project_id", "good", "bad", F.col("good").alias("sha"))


def compare_histories(pairs: DataFrame, commit_edges: DataFrame, in_task: Callable, by_joins: Callable,
                      task_edges: int = TASK_EDGES, task_steps: int = TASK_STEPS) -> DataFrame:
    """What in_task finds for the pairs (project_id, good, bad) of each project, or by_joins where
    its history is too large for one task."""
    edges = commit_edges.select(*COMMIT, "parent_sha").dropna().where("sha != parent_sha").distinct().withColumn("asked", F.lit(False))
    pairs = pairs.select("project_id", F.col("bad").alias("sha"), F.col("good").alias("parent_sha"), F.lit(True).alias("asked")).dropna(subset=COMMIT).distinct()
    rows = cut_lineage(edges.join(pairs.select("project_id").distinct(), "project_id", "left_semi").unionByName(pairs))
    n_edges, n_pairs = F.count_if(~F.col("asked")), F.count_if("asked")
    large, found = cut_lineage_counting(rows.groupBy("project_id").agg(n_edges.alias("edges"), n_pairs.alias("pairs")).where(
        (F.col("edges") > task_edges) | (F.col("edges") * F.col("pairs") > task_steps)).select("project_id"), F.lit(True))
    small = rows.join(large, "project_id", "left_anti") if found else rows
    answers = small.groupBy("project_id").applyInArrow(in_task, "project_id long, good string, bad string, sha string")
    if found:
        rest = rows.join(large, "project_id", "left_semi")
        asked = cut_lineage(rest.where("asked").select("project_id", F.col("parent_sha").alias("good"), F.col("sha").alias("bad")))
        answers = answers.unionByName(by_joins(asked, rest.where("not asked")))
    return cut_lineage(answers)


def ancestors(starts: DataFrame, commit_edges: DataFrame, **limits: int) -> DataFrame:
    """All proper ancestors of each start commit: (project_id, start, sha) rows."""
    pairs = starts.select("project_id", F.lit(None).cast("string").alias("good"), F.col("start").alias("bad"))
    rows = compare_histories(pairs, commit_edges, _list_between, _between_by_joins, **limits)
    return rows.where("sha != bad").select("project_id", F.col("bad").alias("start"), "sha")


def are_ancestors(pairs: DataFrame, commit_edges: DataFrame, **limits: int) -> DataFrame:
    """The pairs (project_id, commit_sha, of) where commit_sha is a proper ancestor of `of`."""
    pairs = pairs.where("commit_sha != of").select("project_id", F.col("commit_sha").alias("good"), F.col("of").alias("bad"))
    rows = compare_histories(pairs, commit_edges, _keep_ancestors, _ancestors_by_joins, **limits)
    return rows.select("project_id", F.col("good").alias("commit_sha"), F.col("bad").alias("of"))


def commits_between(pairs: DataFrame, commit_edges: DataFrame, **limits: int) -> DataFrame:
    """For pairs (project_id, good, bad) of different commits, the commits (sha) that bad has in
    its history, itself included, and good has not. Only these are listed one by one."""
    return compare_histories(pairs, commit_edges, _list_between, _between_by_joins, **limits)


def commit_ancestry(builds: DataFrame, commit_edges: DataFrame) -> DataFrame:
    """Whether each build's commit is a proper ancestor of its project's newest build
    (highest number); unknown commits and the head itself are not stale."""
    heads = builds.groupBy("project_id").agg(F.max_by("commit_sha", "number").alias("of"))
    pairs = builds.select("project_id", "commit_sha").distinct().join(heads, "project_id")
    stale = are_ancestors(pairs, commit_edges).select("project_id", "commit_sha", F.lit(True).alias("stale"))
    return builds.select(F.col("id").alias("build_id"), "project_id", "commit_sha").join(
        stale, ["project_id", "commit_sha"], "left").select("build_id", F.coalesce("stale", F.lit(False)).alias("stale"))
