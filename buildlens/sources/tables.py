"""Reading the stored CI tables with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buildlens import schemas


class Tables:
    """Lazy access to the stored tables of one location, read with declared schemas.

    A table is read on first use; reading is cheap (a scan plan), and Catalyst prunes
    columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return self[name]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def read_tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


def table_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows read, and rows that break a required column or a declared key.

    A row is invalid when a required column is null or when any declared key of the
    table occurs more than once (every row sharing that key counts). Key duplicates are
    found with a window count per key, which Spark computes as a shuffle on the key;
    rows invalid for several reasons count once.
    """
    parts = []
    for name, df in tables.items():
        required = schemas.REQUIRED.get(name, [])
        bad = F.lit(False)
        for column in required:
            bad = bad | F.col(column).isNull()
        checked = df
        for i, key in enumerate(schemas.KEYS.get(name, [])):
            # Duplicated keys: a partial (map-side) count per key, then a join of the
            # few repeated keys back onto the rows. Counting first keeps a hot key from
            # sending all its rows through one task before the join.
            flag = f"_dup{i}"
            repeated = (
                df.groupBy(*key).count().where(F.col("count") > 1)
                .select(*key, F.lit(True).alias(flag))
            )
            checked = checked.join(repeated, key, "left")
            bad = bad | F.coalesce(F.col(flag), F.lit(False))
        parts.append(
            checked.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(bad).alias("rows_invalid"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_invalid")
        )
    return reduce(DataFrame.unionByName, parts)


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast df's columns to a declared schema, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster before CPU-heavy per-row work when its files give
    fewer partitions than the cluster has cores (a few large row groups, say). Scans
    that are already wide are left as they are, so big inputs pay no extra shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
