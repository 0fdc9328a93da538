"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

Two sets can only be similar enough if they share one of their first elements, in any order
that holds for all sets. The order used here puts rare shingles first, so passages that many
documents share open no lists. Two relations between sets spare most comparisons:

- Lists are skipped by position: if the first shared shingle stands at places i and j, all
  before it differ, and beyond a certain place the pair cannot reach the threshold any more.
- Answers are derived from a similar set's: equal sets are joined once, and a list's members
  are first compared with its leader, the member with the fewest shingles of its own. What is
  similar to the leader has the leader's group as its answer. Only the remaining members meet
  each other, and only those of different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildlens.llm.batches import in_groups
from buildlens.llm.components import connected_components
from buildlens.llm.shingles import set_id, shingle_sets
from buildlens.session import cut_lineage

# A pair with the threshold's similarity has no common shingle among its first 24 with a
# probability of 0.25 ** 24, far less than that of equal 64-bit hashes. Documents with many
# frequent shingles, whose order isn't random, are listed by their whole prefix instead.
PLACES = 24
FREQUENT_SHARE = 0.2
# Frequent shingles known to every task: 16 MB. The order decides what is fast, not what is
# right, so shingles beyond these count as rare.
FREQUENT = 1_000_000
LOCALLY_FREQUENT, SHINGLES_AT_ONCE = 3, 2_000_000


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a task share, sorted, and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            often = n >= LOCALLY_FREQUENT
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often].astype(np.int64))], ["shingle", "n"])

        for batch in batches:
            for _, texts in in_groups(batch, chars=500_000):
                held += shingle_sets(texts, words)
                if sum(map(len, held)) > SHINGLES_AT_ONCE:
                    yield counted()
        yield counted()

    top = (docs.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    shingle = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], top["n"].to_numpy()[order]


def _may_reach(n: Column, i: Column, m: Column, j: Column) -> Column:
    """Whether sets of n and m shingles whose first common one is at places i and j can have
    75 % in common: 100 * common >= 75 * (n + m - common)."""
    return 7 * F.least(n - i, m - j) >= 3 * (n + m)


def join_near_duplicates(docs: DataFrame, words: int = 5, places: int | None = PLACES) -> DataFrame:
    """Per document n_shingles and component_id, the smallest doc_id of its group.

    Documents link when the sets of their runs of `words` words (A-Z as a-z) have a Jaccard
    similarity of 0.75 or more; a group is all that links reach. A document without words
    is its own group. docs needs doc_id and text; other columns are ignored. Repeated rows
    each get their row; texts that only rows without doc_id have link with nothing. places=None
    lists every set by its whole prefix, at about four times the shuffled data.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, words))

    def first_places(shingles: np.ndarray) -> np.ndarray:
        """The prefix of a set: what similar sets must share one of, rare shingles first."""
        known, often = frequent.value
        n = len(shingles)
        prefix = n - (3 * n + 3) // 4 + 1
        if len(known):
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            count = np.where(known[at] == shingles, often[at], 0)
            shingles = shingles[np.argsort(count, kind="stable")]
            if np.count_nonzero(count) > FREQUENT_SHARE * n:
                return shingles[:prefix]
        return shingles[:min(prefix, places or prefix)]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in in_groups(batch, chars=500_000):
                sets = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([first_places(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "set_id", "n", "first"])

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in in_groups(batch, chars=500_000):
                sets = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays([
                    pa.array([set_id(s) for s in sets], pa.int64()),
                    pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "shingles"])

    summary = cut_lineage(docs.mapInArrow(summarise, "doc_id long, set_id long, n long, first array<long>"))
    sets = summary.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("first").alias("first"))
    places = sets.where("doc_id is not null").select("set_id", "n", F.posexplode("first").alias("place", "shingle"))
    lists = (
        places.groupBy("shingle")
        .agg(F.count("*").alias("members"), F.min(F.struct((F.col("place") / F.col("n")).alias("own"), "set_id", "n", "place")).alias("leader"))
        .where("members > 1")
    )
    listed = cut_lineage(places.join(lists, "shingle"))

    # Whole sets of the documents that may have a partner.
    wanted = summary.join(listed.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    stored = cut_lineage(docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text")
                         .mapInArrow(whole_sets, "set_id long, shingles binary"))
    # Only rows that repeat a doc_id can store a set twice. Sets are large, so the others stay
    # where they are.
    twice = cut_lineage(stored.groupBy("set_id").count().where("count > 1").select("set_id"))
    stored = stored.join(twice, "set_id", "left_anti").unionByName(stored.join(twice, "set_id", "left_semi").dropDuplicates(["set_id"]))

    @F.pandas_udf("boolean")
    def similar(a, b):
        import pandas as pd

        def one(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * common >= 75 * (len(x) + len(y) - common)
        return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=bool)

    def links(pairs: DataFrame) -> DataFrame:
        """The similar ones of distinct pairs (a, b)."""
        left = stored.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
        right = stored.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
        return cut_lineage(pairs.join(left, "a").join(right, "b").where(similar("x", "y")).select("a", "b"))

    leader = F.col("leader")
    with_leader = listed.where((F.col("set_id") != leader["set_id"]) & _may_reach(F.col("n"), F.col("place"), leader["n"], leader["place"]))
    first_links = links(with_leader.select(F.col("set_id").alias("a"), leader["set_id"].alias("b")).distinct())
    groups = connected_components(first_links)

    # What a leader's answer leaves open: pairs of a list that are in different groups. In
    # a long list, one of the two is not in the leader's group.
    grouped = (
        listed.join(groups.select(F.col("node").alias("set_id"), F.col("component").alias("own_group")), "set_id", "left")
        .withColumn("own_group", F.coalesce("own_group", "set_id"))
        .join(groups.select(F.col("node").alias("_leader"), F.col("component").alias("_group")), leader["set_id"] == F.col("_leader"), "left")
        .withColumn("apart", F.col("own_group") != F.coalesce("_group", leader["set_id"]))
        .select("shingle", "set_id", "n", "place", "own_group", "apart", "members")
    )
    grouped = cut_lineage(grouped)
    open_side = grouped.where("apart").select("shingle", *[F.col(c).alias(f"_{c}") for c in ("set_id", "n", "place", "own_group")])
    open_pairs = grouped.join(open_side, "shingle").where(
        (F.col("own_group") != F.col("_own_group")) & (~F.col("apart") | (F.col("set_id") < F.col("_set_id")))
        & _may_reach(F.col("n"), F.col("place"), F.col("_n"), F.col("_place")))
    pairs = open_pairs.select(F.least("set_id", "_set_id").alias("a"), F.greatest("set_id", "_set_id").alias("b")).distinct()
    groups = connected_components(first_links.unionByName(links(pairs)))

    ids = sets.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    ids = ids.withColumn("component", F.coalesce("component", "set_id"))
    smallest = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answer = ids.join(smallest, "component").select("set_id", "component_id")
    return summary.join(answer, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
