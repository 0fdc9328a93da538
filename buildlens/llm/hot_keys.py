"""Joins by a key that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.session import cut_lineage

# The rows of one key are dealt into parts of at most one in SHARE of all rows.
SHARE = 1000


def join_counted(rows: DataFrame, single: DataFrame, key: str, count: str, how: str = "inner") -> DataFrame:
    """Inner or left join of rows to `single`, which has one row per key and in `count` the number of
    rows that have it.

    A key with more than one in SHARE of the counted rows is dealt into parts, and its single
    row is repeated for each of them, so that no task meets all rows of a common key. There
    are fewer than SHARE such keys whatever the size of the data, so they can be broadcast.
    Rows without a key have no partner. rows must not have the columns _part and _parts.
    """
    single = cut_lineage(single)
    total = single.agg(F.sum(count)).first()[0] or 1
    dealt = single.withColumn("_parts", F.ceil(F.col(count) * SHARE / total))
    hot = F.broadcast(dealt.where("_parts > 1").select(key, "_parts"))
    part = F.coalesce(F.pmod(F.xxhash64(*rows.columns), "_parts"), F.lit(0))
    copies = dealt.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    return rows.join(hot, key, "left").withColumn("_part", part).drop("_parts").join(copies, [key, "_part"], how).drop("_part")
