"""Judge URLs by rules on hosts and paths.

Each URL is expanded into expressions: every suffix of its host with every prefix of its
path that a rule could have. Expressions and rules meet in an equi-join on the first four
bytes of their SHA-256 digests; the full digests confirm a match, and of all rules that fit
the longest one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 8  # hexadecimal digits that are joined on: four bytes


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without "://"."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), path).cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Per page (page_id, url) its host, path, deciding rule and verdict.

    rules has host, path (with its leading slash) and verdict. A rule fits its host and all
    subdomains if the URL's path starts with its own. The longest host wins, then the longest
    path; of equal rules with different verdicts, block wins. Without a rule, rule is null
    and the verdict is `otherwise`. Other columns of pages are ignored; repeated pages keep
    their rows, and every page gets exactly one.
    """
    rules = rules.select(
        F.lower("host").alias("_rule_host"), F.col("path").alias("_rule_path"), F.col("verdict").alias("_rule_verdict")
    ).withColumn("_full", _digest(F.col("_rule_host"), F.col("_rule_path")))
    # A path is only cut where some rule's path ends: a few different lengths.
    lengths = sorted(r[0] for r in rules.select(F.length("_rule_path")).distinct().collect())
    host, path = url_parts(F.col("url"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: _digest(h, p))))
    expanded = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_expression", F.explode_outer(expressions))
    )
    matched = expanded.join(
        rules, (F.substring("_expression", 1, SHORT) == F.substring("_full", 1, SHORT)) & (F.col("_expression") == F.col("_full")), "left")
    best = F.max(F.when(F.col("_full").isNotNull(), F.struct(
        F.length("_rule_host").alias("h"), F.length("_rule_path").alias("p"), (F.col("_rule_verdict") == "block").alias("b"),
        F.concat("_rule_host", "_rule_path").alias("rule"), F.col("_rule_verdict").alias("verdict"))))
    # A row's expressions lie in one partition, so each leaves it as a single partial row.
    return (
        matched.groupBy("_row").agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("_best"))
        .select("page_id", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"))
    )
