"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.session import cut_lineage, cut_lineage_counting


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of links (a, b): component is the smallest node
    that links reach.

    Every round each node takes the smallest label among its neighbours and then that label's
    own label, so labels travel twice as far each time; it ends when none has changed. Labels
    are written to the shared checkpoint folder every round.
    """
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"))
    changed = 1
    while changed:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("before"), F.least("component", "near").alias("low"))
        further = labels.select(F.col("node").alias("low"), F.col("component").alias("further"))
        labels, changed = cut_lineage_counting(
            lower.join(further, "low").select("node", "before", F.least("low", "further").alias("component")), F.col("component") != F.col("before"))
        labels = labels.drop("before")
    return labels
