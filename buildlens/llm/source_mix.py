"""Mix documents of several sources so that each source gives its share of the words.

A source's share follows its weight, but no document is taken more than a few times, so what
a small source cannot give goes to the others. Within a source, documents are taken in the
order of a hash, up to a threshold where its words are reached. The threshold is found in a
histogram: words are summed by source and leading bits of the hash, the range where the
running sum passes the budget is the boundary, and only that range is divided further. No row
is sorted, a larger budget always holds the documents of a smaller one, and reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buildlens.functions import global_row_number
from buildlens.session import cut_lineage, cut_lineage_counting

WORD = r"[^\x20\x09-\x0D]+"
# Bits of the hash that one histogram resolves: at most 4096 sums per source.
BITS = 12


def share_by_weight(sources: DataFrame, repeats: int) -> DataFrame:
    """Adds `target`, the words that each source gives: all words together, shared by `weight`,
    at most `repeats` times the source's own. What is above goes to the others by weight until
    none is above."""
    most, weight = repeats * F.col("source_size"), F.col("weight")
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share, before = (total or 0) / (weights or 1), None
    while share != before:
        full, left = sources.agg(F.sum(F.when(most < share * weight, most)), F.sum(F.when(most >= share * weight, weight))).first()
        before, share = share, (total - (full or 0)) / left if left else share
    return sources.withColumn("target", F.least(most.cast("double"), F.lit(float(share)) * weight))


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For budgets (source, room): the hash `limit` below which documents are taken whole, the
    words `cut` still missing there, and the words `tied` of the documents with just that hash."""
    source = F.col("source").eqNullSafe(F.col("_source"))
    current, found = budgets.select(F.col("source").alias("_source"), "room", F.lit(0).cast("long").alias("range")), []
    shift = 64
    while True:
        inside = F.shiftright("place", shift) == F.col("range") if shift < 64 else F.lit(True)
        shift = max(0, shift - BITS)
        parts = (sized.join(current, source & inside)
                 .groupBy("_source", "room", F.shiftright("place", shift).alias("range"))
                 .agg(F.sum("size").alias("tied"), F.min("place").alias("limit"), F.max("place").alias("last")))
        upto = F.sum("tied").over(Window.partitionBy("_source").orderBy("range"))
        parts = parts.withColumn("cut", F.col("room") - upto + F.col("tied")).where("cut >= 0 and cut < tied")
        is_open = (F.col("limit") != F.col("last")) & (F.col("cut") > 0)
        parts, left = cut_lineage_counting(parts.withColumn("open", is_open), F.col("open"))
        found.append(parts.where("not open").select("_source", "limit", "cut", "tied"))
        if not left:
            return reduce(DataFrame.unionByName, found)
        current = parts.where("open").select("_source", F.col("cut").alias("room"), "range")


def mix_sources(docs: DataFrame, weight: str, repeats: int = 3) -> DataFrame:
    """Per document doc_id, source, size (its words), source_size, target (the words that its
    source gives) and taken (the words taken of it, repeats counted).

    weight is an SQL expression that may use `source` and `position` (from 1, in code point
    order, null last). docs needs doc_id, text and source; other columns are ignored. Null texts
    have no words and null is a source of its own. Every document of a source is taken equally often or once more; the one
    at the threshold is cut so that the target is met to the word. Repeated rows share that cut.
    An empty table gives no rows.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size"), F.xxhash64("doc_id", "text").alias("place")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = global_row_number(sources, [F.col("source").asc_nulls_last()]).withColumn("weight", F.expr(weight).cast("double"))
    wanted = F.round("target").cast("long")
    shares = cut_lineage(
        share_by_weight(cut_lineage(sources), repeats)
        .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0))
        .withColumn("room", wanted - F.col("copies") * F.col("source_size")))
    limits = _thresholds(sized, shares.where("room > 0"))
    plan = cut_lineage(shares.join(limits, F.col("source").eqNullSafe(F.col("_source")), "left")
                       .select(F.col("source").alias("_source"), "source_size", "target", "copies", "limit", "cut", "tied"))
    size = F.col("size")
    at_limit = F.when(F.col("tied") == size, F.col("cut")).otherwise(F.floor(size * (F.col("cut") / F.col("tied"))))
    more = F.when(F.col("place") < F.col("limit"), size).when(F.col("place") == F.col("limit"), at_limit).otherwise(0)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * size + more).cast("long").alias("taken"), "source")
