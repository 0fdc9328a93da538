"""Joins by common keys against a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from buildlens.llm.hot_keys import SHARE, join_counted


def test_common_keys_join_like_others(spark):
    # Key 0 has a third of all rows; some keys are single, some rows have none.
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 == 1, None).otherwise(F.col("id") % 4000)
    rows = spark.range(30_000).select(key.alias("key"), "id")
    single = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    want = sorted(map(tuple, rows.join(single, "key").collect()))
    found = join_counted(rows, single, "key", "n")
    assert found.columns == ["key", "id", "n", "first"]
    assert sorted(map(tuple, found.collect())) == want and len(want) > 20_000
    left = join_counted(rows, single, "key", "n", "left")
    assert left.count() == 30_000 and sorted(map(tuple, left.where("n is not null").collect())) == want


def test_parts_of_a_common_key_are_small(spark):
    rows = spark.range(50_000).select(F.lit(7).alias("key"), "id")
    single = rows.groupBy("key").agg(F.count("*").alias("n"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in join_counted(rows, single, "key", "n").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 50_000 and len(sizes) > 1 and max(sizes) < 25_000 and SHARE > len(sizes)


def test_nothing_to_join(spark):
    rows = spark.range(5).select(F.col("id").alias("key"), "id")
    single = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    assert join_counted(rows, single, "key", "n").collect() == []
