"""Find documents that contain passages of benchmark items, even with words exchanged.

Spaced seeds: a fixed mask selects some of the tokens of a short window and ignores the
others, so a copy with another word at an ignored place keeps its hash. Hashes of all windows
of documents and items meet in an equi-join; each hit fixes how the two texts lie on each
other, and the tokens around it are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildlens.session import cut_lineage

# Tokens of a window that count (1) and that may differ (0). Together the masks hit every
# passage that the rule below accepts, wherever its changed tokens are.
MASKS = ("11111", "111011", "1101011", "1111001")
# Items with fewer tokens match nothing.
LEAST_TOKENS = 7
# A passage is found where `MATCHED` of `AROUND` aligned tokens are equal; items with fewer
# tokens need the same share of all theirs.
AROUND, MATCHED = 15, 12
# Seeds of the benchmark up to which they are sent to every task: about 60 MB. Beyond that
# both sides are shuffled by hash.
BROADCAST_SEEDS = 2_000_000


def tokens_of(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for null."""
    parts = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def _seeds(texts: DataFrame) -> DataFrame:
    """Per window of the column tokens and per mask, its place and the seed: the hash of the
    tokens that the mask selects. Other columns stay.

    Windows are numbered first and hashed in a plain projection, so that Spark compiles the
    whole step. Texts too short for a window give one row with a seed that equals none.
    """
    # At a text's end the longer masks select fewer tokens; what they hit is judged like the rest.
    n, span, w = len(MASKS), min(map(len, MASKS)), F.col("tokens")
    # The outer form keeps Spark from adding a filter that would split each text again.
    numbers = F.explode_outer(F.when(F.size(w) >= span, F.sequence(F.lit(0), n * (F.size(w) - span + 1) - 1)))
    place = F.col("place")
    by_mask = [F.xxhash64(F.lit(number), *[F.get(w, place + j) for j, on in enumerate(mask) if on == "1"])
               for number, mask in enumerate(MASKS)]
    seed = by_mask[0]
    for number, other in enumerate(by_mask[1:], 1):
        seed = F.when(F.col("number") % n == number, other).otherwise(seed)
    rest = [c for c in texts.columns if c != "tokens"]
    return (texts.select("*", numbers.alias("number"))
            .select(*rest, "tokens", "number", F.floor(F.col("number") / n).cast("int").alias("place"))
            .select(*rest, "place", seed.alias("seed")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, start, matched, compared) of documents that hold a passage of a
    benchmark item: from token `start` on, `matched` of `compared` aligned tokens are equal.

    docs needs doc_id and text, benchmark item_id and text; other columns are ignored. Null
    and empty texts, and items under seven tokens, match nothing. A document has one row per
    item, for its best place; repeated rows count once.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select("item_id", tokens_of(F.col("text")).alias("item")).where(F.size("item") >= LEAST_TOKENS)
    seeds = cut_lineage(_seeds(items.withColumnRenamed("item", "tokens")).withColumnRenamed("place", "item_place"))
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    windows = _seeds(docs.select("_key", tokens_of(F.col("text")).alias("tokens")))
    # How far the item's first token lies from the document's: equal for all hits of one copy.
    hits = cut_lineage(windows.join(seeds, "seed").select("_key", "item_id", (F.col("place") - F.col("item_place")).alias("start")).distinct())

    def equal_around(pair: Column) -> Column:
        """The most equal tokens in any run of AROUND aligned ones."""
        return F.array_max(F.transform(F.sequence(F.lit(0), F.greatest(F.size(pair) - AROUND, F.lit(0))),
                                       lambda i: F.size(F.filter(F.slice(pair, i + 1, AROUND), lambda same: same))))

    placed = (
        hits.join(docs, "_key").join(items, "item_id")
        .select("doc_id", "item_id", "start", "item", tokens_of(F.col("text")).alias("w"))
        .select("doc_id", "item_id", "start", F.transform(F.array("w"), lambda w: F.transform(
            F.col("item"), lambda t, i: F.coalesce(F.when(i + F.col("start") >= 0, F.get(w, i + F.col("start")) == t), F.lit(False))))[0].alias("same"))
        .select("doc_id", "item_id", "start", F.transform(F.array("same"), equal_around)[0].alias("matched"),
                F.least(F.size("same"), F.lit(AROUND)).alias("compared"))
    )
    best = F.max(F.struct("matched", (-F.col("start")).alias("before"), "compared"))
    # All hits of an item compare as many tokens, so the best one decides. Judged before the
    # grouping, the condition would move into the joins, which don't have all its columns yet.
    return (placed.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .where(F.col("best.matched") * AROUND >= F.col("best.compared") * MATCHED)
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.matched", "best.compared"))
