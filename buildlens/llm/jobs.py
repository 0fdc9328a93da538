"""The corpus operators applied to a folder of tables.

Each job takes (spark, location), where location holds documents.parquet and the other
tables it names, and returns one row per document, page or piece with its production
settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildlens.llm.decontamination import find_benchmark_passages
from buildlens.llm.languages import fit_languages, held_out, predict_languages
from buildlens.llm.lexical_search import search_documents
from buildlens.llm.packing import pack_documents
from buildlens.llm.prefix_tokens import count_tokens
from buildlens.llm.quality import judge_quality
from buildlens.llm.repeated_bytes import remove_repeated_bytes
from buildlens.llm.secret_scan import scan_secrets
from buildlens.llm.sentence_spans import remove_repeated_spans
from buildlens.llm.set_join import join_near_duplicates
from buildlens.llm.source_mix import mix_sources
from buildlens.llm.url_rules import judge_urls


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def packed_windows(spark: SparkSession, location: str) -> DataFrame:
    """All documents as pieces of 2048-token training windows."""
    return pack_documents(_documents(spark, location), _tokenizer("word_bpe_49k.json"))


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Token count of every document, and where it passes 512 tokens."""
    counts = count_tokens(_documents(spark, location), _tokenizer("byte_bpe_50k.json"), keep_steps=False)
    return counts.drop("token_steps")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters of them."""
    docs = _documents(spark, location)
    models = fit_languages(docs.where("doc_id is not null").where(~held_out(docs["doc_id"])))
    found = predict_languages(docs, models)
    return found.withColumn("held_out", held_out(found["doc_id"]))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(_documents(spark, location)).drop("masked")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge_quality(_documents(spark, location).select("doc_id", "text")).drop("text")


# Rules of page_verdicts: host, path, verdict.
PAGE_RULES = """VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules (host, path, verdict)"""


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    return judge_urls(spark.read.parquet(f"{location}/pages.parquet"), spark.sql(f"SELECT * FROM {PAGE_RULES}"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return join_near_duplicates(_documents(spark, location))


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_benchmark_passages(_documents(spark, location), spark.read.parquet(f"{location}/benchmark.parquet"))


def repeated_strings(spark: SparkSession, location: str) -> DataFrame:
    """What remains of every document without 200-byte strings found elsewhere."""
    found = remove_repeated_bytes(_documents(spark, location))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def repeated_sentences(spark: SparkSession, location: str) -> DataFrame:
    """What remains of every document without spans of sentences found earlier."""
    return remove_repeated_spans(_documents(spark, location))


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """How many words a training mix takes of every document. Sources weigh 1, 2, 3 in turn."""
    return mix_sources(_documents(spark, location), weight="1 + (position - 1) % 3")


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(_documents(spark, location), spark.read.parquet(f"{location}/benchmark.parquet"))
