"""Conversations as a tree of shared beginnings: what a prefix cache would save.

Every beginning of a conversation has a digest, the running sum of its turns' hashes. Most
beginnings belong to one conversation only, and a count-min sketch proves it for nearly all of
them: where a cell holds a single count, the digest occurs once. From there on a conversation
is its own branch and is emitted where it stands. Only beginnings that may be shared are
shuffled and grouped exactly.

Sums over a node's subtree are taken along conversations: each node's own figures lie with its
smallest member, are summed up from the end of that conversation, and then added per node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildlens.functions import global_row_number, running_sum
from buildlens.session import cut_lineage

NODE = ["depth", "digest"]
NO_ENDS = hashlib.sha256(b"").hexdigest()
# The sketch has two rows of cells, eight cells per beginning in each while that stays within
# 2 ** 27 (a bitmap of 32 MB). With more beginnings fewer are proven single, and more shuffled.
CELLS_PER_BEGINNING, MOST_CELLS = 8, 1 << 27
BITS_PER_BUCKET = 32768
# Ends of one node that are joined to one text before they are hashed in order.
IDS_AT_ONCE = 4096
# Nodes with more than this share of all nodes as children: fewer than 1000.
WIDE_SHARE = 0.001


def _beginnings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """All beginnings: conv_id, depth, digest, parent (the digest one turn before), n_bytes of
    the last text. Depth 0 is the beginning without turns, which every conversation has."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("_a"),
        F.xxhash64(text, role, F.lit(1)).alias("_b"), F.octet_length(text).cast("long").alias("n_bytes"))
    placed = global_row_number(hashed, [F.col("turn").asc_nulls_first(), F.col("_a"), F.col("_b")], "depth", ["conv_id"])
    # 96 bits per turn, which depend on its place, so that equal sums mean equal beginnings.
    high, low = F.xxhash64("depth", "_a", "_b"), F.xxhash64("_b", "depth", "_a").bitwiseAND(F.lit(0xFFFFFFFF))
    own = (high.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low.cast("decimal(10,0)")).cast("decimal(38,0)")
    summed = running_sum(placed.select("conv_id", "depth", "n_bytes", own.alias("_own")), "_own", [F.col("depth")], ["conv_id"], "digest")
    digest = F.col("digest").cast("decimal(38,0)")
    later = summed.select("conv_id", "depth", digest.alias("digest"), (digest - F.col("_own")).cast("decimal(38,0)").alias("parent"), "n_bytes")
    ids = hashed.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    roots = ids.distinct().selectExpr("conv_id", "0L depth", "cast(0 as decimal(38,0)) digest", "cast(null as decimal(38,0)) parent", "0L n_bytes")
    return cut_lineage(later.unionByName(roots))


def _cells(depth: Column, digest: Column, width: int) -> list[Column]:
    """The cell of a beginning in each row of the sketch."""
    return [F.pmod(F.xxhash64(depth, digest, F.lit(row)), F.lit(width)) + row * width for row in range(2)]


def _may_be_shared(beginnings: DataFrame):
    """A function of (depth, digest) that is false only where the sketch proves that one
    conversation alone begins so."""
    width = BITS_PER_BUCKET
    while width < min(MOST_CELLS, CELLS_PER_BEGINNING * beginnings.count()):
        width *= 2
    cell = F.explode(F.array(*_cells(F.col("depth"), F.col("digest"), width))).alias("cell")
    several = beginnings.where("depth > 0").select(cell).groupBy("cell").count().where("count > 1").select((F.col("cell") + 1).alias("cell"))
    buckets = several.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect()
    bits = np.zeros((2 * width // BITS_PER_BUCKET, BITS_PER_BUCKET // 8), np.uint8)
    for bucket, some in buckets:
        bits[bucket - 1] = np.frombuffer(some, np.uint8)
    sketch = beginnings.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def several_in_both(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b, bits = a.to_numpy(), b.to_numpy(), sketch.value
        return pd.Series((bits[a >> 3] >> (a & 7) & bits[b >> 3] >> (b & 7) & 1).astype(bool))

    return lambda depth, digest: several_in_both(*_cells(depth, digest, width))


def _ends(rows: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the conversations (conv_id) that end there, in order. The ids
    of a node are joined piece by piece; one task then reads its pieces and keeps only the hash."""
    placed = global_row_number(rows.select(*NODE, "conv_id"), [F.col("conv_id")], "place", NODE)
    pieces = placed.groupBy(*NODE, F.floor((F.col("place") - 1) / IDS_AT_ONCE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for depth, digest, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if (depth, digest) != node:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (depth, digest), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield packed(done)
        yield packed([(*node, state.hexdigest())] if node else [])

    def packed(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.decimal128(38, 0), pa.string()))], [*NODE, "ends_sha256"])

    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(hashed, "depth long, digest decimal(38,0), ends_sha256 string")


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning: conv_id (its smallest conversation), depth, parent_conv_id,
    n_convs (conversations that begin so), n_children, n_leaves (childless nodes below it or
    itself), saved_bytes (text that need not be stored again, in its subtree) and ends_sha256
    (hash of the comma-joined ids of those that end there).

    turns needs conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    number, null first; equal numbers have a fixed order of their own, and repeated rows count
    as turns. Null roles and texts are empty. Rows without conv_id are left out. conversations
    may name further conversations (conv_id) that have no turns. Without conversations there
    are no rows, else always the node of depth 0.
    """
    beginnings = _beginnings(turns, conversations)
    shared = _may_be_shared(beginnings)
    depth, digest = F.col("depth"), F.col("digest")
    last = beginnings.groupBy("conv_id").agg(F.max("depth").alias("depth")).withColumn("last", F.lit(True))
    rows = beginnings.join(last, ["conv_id", "depth"], "left").withColumns(
        {"last": F.coalesce("last", F.lit(False)), "_single": F.when((depth == 0) | shared(depth, digest), 0).otherwise(1)})
    # A branch begins where the sketch first proves a beginning single, though it may fail to
    # prove some of the later ones.
    rows = running_sum(rows, "_single", [depth], ["conv_id"], "_singles")
    rows = cut_lineage(rows.withColumns({"open": F.col("_singles") == 0, "below_open": F.col("_singles") <= F.col("_single")}).drop("_single", "_singles"))
    own_end = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_ENDS)
    next_turn = F.when(F.col("last"), 0).otherwise(1).cast("long")
    branches = rows.where("not below_open").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"), next_turn.alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_bytes"), own_end.alias("ends_sha256"))

    # Nodes that may be shared, grouped, and the first node of each branch.
    rows = rows.where("below_open")
    firsts = rows.where("not open").select(*NODE, "parent", "conv_id", F.lit(1).cast("long").alias("n_convs"), "n_bytes", next_turn.alias("_next"), own_end.alias("_end"))
    groups = rows.where("open").groupBy(*NODE).agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes"))
    nodes = groups.withColumns({"_next": F.lit(None).cast("long"), "_end": F.lit(None).cast("string")}).unionByName(firsts)
    nodes = cut_lineage(nodes)
    children = nodes.where("depth > 0").groupBy((depth - 1).alias("depth"), F.col("parent").alias("digest")).agg(F.count("*").alias("_children"))
    nodes = cut_lineage(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("_next", "_children", F.lit(0))).drop("_children"))

    # Subtree sums: a branch has one leaf, wherever it ends.
    is_leaf = F.when(F.col("_next").isNotNull() | (F.col("n_children") == 0), 1).otherwise(0)
    figures = nodes.select("conv_id", "depth", is_leaf.cast("long").alias("_leaf"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("_saved"))
    along = rows.select("conv_id", *NODE).join(figures, ["conv_id", "depth"], "left").fillna(0, ["_leaf", "_saved"])
    for figure in ("_leaf", "_saved"):
        along = running_sum(along, figure, [F.col("depth").desc()], ["conv_id"], f"{figure}_below")
    sums = along.groupBy(*NODE).agg(F.sum("_leaf_below").alias("n_leaves"), F.sum("_saved_below").alias("saved_bytes"))
    nodes = cut_lineage(nodes.join(sums, NODE).join(_ends(rows.where("open and last")), NODE, "left"))

    # A node with very many children would hold up one task; there are few of them.
    parents = nodes.select((depth + 1).alias("depth"), digest.alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    wide = F.col("n_children") > WIDE_SHARE * nodes.count()
    near = nodes.join(F.broadcast(parents.where(wide).drop("n_children")), ["depth", "parent"], "left")
    far = near.where("parent_conv_id is null").drop("parent_conv_id").join(parents.where(~wide).drop("n_children"), ["depth", "parent"], "left")
    linked = near.where("parent_conv_id is not null").unionByName(far)
    return linked.withColumn("ends_sha256", F.coalesce("ends_sha256", "_end", F.lit(NO_ENDS))).select(branches.columns).unionByName(branches)
