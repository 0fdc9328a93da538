"""Row numbers over a whole table, or per group, without one task per group.

A window with no PARTITION BY moves every row into one task, and a window partitioned
by a hot key moves all of that key's rows into one task. Instead we range-partition on
(group, order), so a large group spans several balanced partitions, number rows inside
each partition, and add the number of rows of the same group in earlier partitions.
The per-(partition, group) counts are a small table: one row per group per partition.

The numbered rows are materialised once in the shared checkpoint folder, so the rows
and the counts are guaranteed to come from the same range partitioning (range bounds
are sampled, and a recomputation over differently ordered input could move them).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildlens.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "position",
                      within: list[str] | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in the given order, over all of df or per group.

    within: grouping columns; numbering restarts at 1 for each group.
    The order must be total within a group (end it with a unique column) for the
    result to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(within or [])
    sort = [F.col(k) for k in keys] + list(order)
    ranged = cut_lineage(
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
    )
    stats = ranged.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.select(
        "_part", *[F.col(k).alias(f"_k_{k}") for k in keys], "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    if not keys:
        # One row per partition: bounded by the partition count, safe to broadcast.
        stats = F.broadcast(stats)
    cond = reduce(
        lambda a, b: a & b,
        [ranged["_part"] == stats["_part"]]
        + [ranged[k].eqNullSafe(stats[f"_k_{k}"]) for k in keys],
    )
    return (
        ranged.join(stats, cond)
        .withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1))
        .drop("_mid", "_local", "_offset", "_first", *[f"_k_{k}" for k in keys])
        .drop(stats["_part"]).drop("_part")
    )


def running_sum(df: DataFrame, value: str, order: list[Column], within: list[str],
                name: str = "running", total: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add the running sum of `value` (this row included) in the given order per group,
    and optionally the group's total, without a window over a whole group.

    Rows are range-partitioned on (group, order); each partition sums its own rows per
    group, and the sums of earlier partitions of the same group come from a small
    table with one row per (partition, group).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(within)
    sort = [F.col(k) for k in keys] + list(order)
    ranged = cut_lineage(
        df.repartitionByRange(n, *sort).withColumn("_part", F.spark_partition_id())
    )
    local = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.withColumn("_local", F.sum(value).over(local))
    stats = ranged.groupBy("_part", *keys).agg(F.sum(value).alias("_t"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    stats = stats.select(
        F.col("_part").alias("_s_part"), *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_t").over(whole).alias("_group_total"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col("_part") == F.col("_s_part")] + [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys],
    )
    out = with_local.join(stats, cond).withColumn(name, F.col("_offset") + F.col("_local"))
    if total:
        out = out.withColumn(total, F.col("_group_total"))
    return out.drop("_part", "_s_part", "_local", "_offset", "_group_total", *[f"_k_{k}" for k in keys])


def running_last(df: DataFrame, value: str, order: list[Column], within: list[str],
                 name: str = "last_value", partitions: int | None = None) -> DataFrame:
    """Add the last non-null `value` at or before each row in the given order per
    group (a forward fill), without a window over a whole group.

    Rows are range-partitioned on (group, order); each partition fills its own rows,
    and a row with nothing before it in its partition takes the last value of the
    earlier partitions of its group, from a small table with one row per
    (partition, group). The order must be total within a group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(within)
    sort = [F.col(k) for k in keys] + list(order)
    ranged = cut_lineage(
        df.repartitionByRange(n, *sort).withColumn("_part", F.spark_partition_id())
    )
    local = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.withColumn("_local", F.last(value, ignorenulls=True).over(local))
    ordering = F.struct(*order)
    stats = ranged.groupBy("_part", *keys).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), ordering)).alias("_v")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        F.col("_part").alias("_s_part"), *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.last("_v", ignorenulls=True).over(earlier).alias("_carry"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col("_part") == F.col("_s_part")] + [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys],
    )
    out = with_local.join(stats, cond).withColumn(name, F.coalesce("_local", "_carry"))
    return out.drop("_part", "_s_part", "_local", "_carry", *[f"_k_{k}" for k in keys])


def running_max(df: DataFrame, value: str, order: list[Column], within: list[str],
                name: str = "running_max", partitions: int | None = None) -> DataFrame:
    """Add the largest `value` at or before each row in the given order per group
    (nulls ignored; structs compare field by field), without a window over a whole
    group: range partitions take their own running maximum, and the maximum of the
    earlier partitions of the same group comes from a small table with one row per
    (partition, group). Rows tied in the order may see each other's values."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(within)
    sort = [F.col(k) for k in keys] + list(order)
    ranged = cut_lineage(
        df.repartitionByRange(n, *sort).withColumn("_part", F.spark_partition_id())
    )
    local = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.withColumn("_local", F.max(value).over(local))
    stats = ranged.groupBy("_part", *keys).agg(F.max(value).alias("_v"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        F.col("_part").alias("_s_part"), *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.max("_v").over(earlier).alias("_carry"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col("_part") == F.col("_s_part")] + [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys],
    )
    out = with_local.join(stats, cond).withColumn(name, F.greatest("_local", "_carry"))
    return out.drop("_part", "_s_part", "_local", "_carry", *[f"_k_{k}" for k in keys])
