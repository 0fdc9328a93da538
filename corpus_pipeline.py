"""From raw documents to packed training windows.

Each stage takes (spark, docs, location) and returns a DataFrame; it sees all that the stage
before it kept. All but the last return the columns of docs. `run` applies them in order and
writes each result to the shared checkpoint folder, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildlens.llm.decontamination import find_benchmark_passages
from buildlens.llm.packing import pack_documents
from buildlens.llm.quality import judge_quality
from buildlens.llm.secret_scan import scan_secrets
from buildlens.llm.set_join import join_near_duplicates
from buildlens.session import cut_lineage


def _whole(docs: DataFrame) -> DataFrame:
    """doc_id, text, a key that is never null (doc_id may be null or stand for several texts),
    and the whole row as `document`, whose columns so never meet those of an operator."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("document"))


def keep_prose(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(_whole(docs).select("text", "document")).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id; a row
    without doc_id comes last. Of repeated rows one stays."""
    rows = _whole(docs)
    groups = join_near_duplicates(rows.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id").distinct()
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    first = rows.select("key", "doc_id").distinct().join(groups, "key").groupBy("component_id").agg(F.min(place)["key"].alias("key"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    benchmark, rows = spark.read.parquet(f"{location}/benchmark.parquet"), _whole(docs)
    found = find_benchmark_passages(rows.select(F.col("key").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("key")).distinct()
    return rows.join(found, "key", "left_anti").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and n_chars counted anew."""
    found = scan_secrets(_whole(docs), keep=["text", "document"])
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        n_chars = F.col("document.n_chars")
        changed["n_chars"] = F.when(F.col("masked") == F.col("text"), n_chars).otherwise(F.length("masked")).cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Pieces of all documents in 2048-token windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_prose),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, location))
    return docs
